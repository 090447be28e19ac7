"""Rating probabilities from an adjacent-categories logit model (Agresti, "Analysis of Ordinal Categorical Data").

Each rating class has its own intercept. Features affect all ten classes through three contrasts: linear
(location), quadratic (spread), and half versus whole stars. The log likelihood is concave and has a few
dozen parameters, so Newton's method needs only a few aggregation passes over the ratings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest

from halfstar.functions.expressions import dot, double, named_exprs, stack_sql
from halfstar.functions.ratings import RATING_MIDPOINT, RATING_STEPS, round_to_half_star
from halfstar.models.effects import MOVIE, EffectsModel
from halfstar.models.liking import OWN, effect_features, fit_feature_effects
from halfstar.operators.joins import lookup_join
from halfstar.operators.sums import sum_arrays
from halfstar.storage.scratch import materialize
from halfstar.storage.store import Store, Version

_CENTRED = np.array(RATING_STEPS) - RATING_MIDPOINT
CONTRASTS = np.column_stack([_CENTRED, _CENTRED**2, np.array(RATING_STEPS) % 1 > 0])
# Logits are clipped to at most this far below the largest, so no class has zero probability.
LARGEST_GAP = 30.0
# Training stops when the next step would improve the per-rating log likelihood by less than this.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class OrdinalModel:
    """Effect tables, per-user half-star counts (``habits``), and a feature-by-class matrix of ``weights``.

    ``losses`` holds the penalised mean log loss after each training step.
    """

    effects: EffectsModel
    habits: DataFrame
    weights: Sequence[Sequence[float]]
    losses: Sequence[float]

    def predict(self, requests: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Return one row per request and ``stars`` value with its probability ``p``. Unseen keys count as average."""
        features = _feature_expressions(self.effects, own_rating_removed=False)
        feature_cols = [f"_x{i}" for i in range(len(features))]
        class_indices = range(len(RATING_STEPS))
        rows = _attach_effects_and_user_stats(
            requests, catalogue, self.effects, self.habits
        )
        rows = rows.select(
            *requests.columns,
            *named_exprs(**dict(zip(feature_cols, features, strict=True))),
        )
        logits = {
            f"_z{i}": dot([double(row[i]) for row in self.weights], feature_cols)
            for i in class_indices
        }
        rows = rows.select(*requests.columns, *named_exprs(**logits)).withColumn(
            "_top", greatest(*logits)
        )
        exp_logits = {
            name: expr(f"exp(greatest({name} - _top, {double(-LARGEST_GAP)}))")
            for name in logits
        }
        rows = rows.withColumns(exp_logits).withColumn(
            "_all", expr(" + ".join(exp_logits))
        )
        prob_exprs = (
            f"{double(stars)}, {name} / _all"
            for stars, name in zip(RATING_STEPS, exp_logits, strict=True)
        )
        return rows.selectExpr(*requests.columns, stack_sql("stars, p", prob_exprs))

    def save(self, store: Store, name: str = "model") -> Version:
        """Publish the model atomically."""
        info = {
            **self.effects.describe(),
            "weights": self.weights,
            "losses": self.losses,
        }
        return store.publish(name, {**self.effects.tables, "habits": self.habits}, info)

    @classmethod
    def load(cls, version: Version) -> OrdinalModel:
        """Load a saved model."""
        return cls(
            EffectsModel.load(version),
            version.table("habits"),
            version.info["weights"],
            version.info["losses"],
        )


def train_ordinal(
    ratings: DataFrame,
    catalogue: DataFrame,
    penalty: float = 3.0,
    catalogue_penalty: float = 20.0,
) -> OrdinalModel:
    """Train the ordinal model on all ratings, each rounded to the nearest half star.

    Uses the features and penalties of :mod:`halfstar.models.liking`, plus user and movie shrinkage factors
    and the user's log odds of giving a half star. Each feature excludes the row's own rating (leave-one-out).
    """
    effects = fit_feature_effects(ratings, catalogue, penalty, catalogue_penalty)
    ratings = ratings.withColumn("stars", round_to_half_star())
    half_star_counts = materialize(
        ratings.groupBy("user_id").agg(*named_exprs(halves="count_if(stars % 1 > 0)"))
    )
    features = {
        f"x{i}": sql
        for i, sql in enumerate(_feature_expressions(effects, own_rating_removed=True))
    }
    examples = _attach_effects_and_user_stats(
        ratings, catalogue, effects, half_star_counts
    ).select(*named_exprs(value="int(2 * stars) - 1", **features))
    weights, losses = fit_ordinal_weights(materialize(examples))
    return OrdinalModel(effects, half_star_counts, weights.tolist(), losses)


def fit_ordinal_weights(examples: DataFrame) -> tuple[np.ndarray, list[float]]:
    """Minimise the log loss plus half the squared L2 norm of the parameters, using Newton's method with step halving.

    :param examples: the zero-based class index ``value``, a constant 1, and then the other features.
    :return: a row of weights per feature, and the loss per example after each step.
    """
    num_classes = len(RATING_STEPS)
    num_features = len(examples.columns) - 1
    intercept_basis = np.eye(num_features * num_classes, num_classes)
    basis = np.hstack(
        [intercept_basis, np.kron(np.eye(num_features)[:, 1:], CONTRASTS)]
    )
    num_params = basis.shape[1]

    def evaluate_objective(
        parameters: np.ndarray,
    ) -> tuple[float, float, np.ndarray, np.ndarray]:
        kernel = _make_newton_kernel(
            (basis @ parameters).reshape(num_features, num_classes), basis
        )
        (num_rows, loss), gradient, hessian = np.split(
            sum_arrays(examples, kernel, 2 + num_params + num_params**2),
            [2, 2 + num_params],
        )
        penalised_loss = loss + parameters @ parameters / 2
        return (
            max(num_rows, 1),
            penalised_loss,
            gradient + parameters,
            hessian.reshape(num_params, num_params) + np.eye(num_params),
        )

    parameters, step, losses, expected_gain = (
        np.zeros(num_params),
        np.zeros(num_params),
        [],
        np.inf,
    )
    while expected_gain > TOLERANCE:
        num_rows, loss, gradient, hessian = evaluate_objective(parameters - step)
        if losses and loss / num_rows > losses[-1]:
            step, expected_gain = step / 2, expected_gain / 2
        else:
            parameters, step = parameters - step, np.linalg.solve(hessian, gradient)
            expected_gain = gradient @ step / (2 * num_rows)
            losses.append(float(loss / num_rows))
    return (basis @ (parameters - step)).reshape(num_features, num_classes), losses


def _make_newton_kernel(
    weights: np.ndarray, basis: np.ndarray
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Build a function that returns a batch's row count, loss, gradient and Hessian at ``weights`` as one flat array.

    Class probabilities are projected onto the three contrasts before being multiplied by the features, so
    the cost per example is quadratic in the number of parameters rather than in the number of weights.
    """
    (num_features, num_classes), num_params = weights.shape, basis.shape[1]
    (row_idx, col_idx), class_idx = (
        np.triu_indices(num_features),
        np.arange(num_classes)[:, None],
    )

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        labels = batch.column(0).to_numpy()
        x = np.stack(batch.columns[1:])
        probs = weights.T @ x
        probs -= probs.max(axis=0)
        label_logit_sum = probs[labels, np.arange(len(labels))].sum()
        sum_exp = np.exp(probs, out=probs).sum(axis=0)
        probs /= sum_exp

        moments = np.column_stack(
            [probs @ (x[a] * x[b]) for a, b in zip(row_idx, col_idx, strict=True)]
        )
        class_moments = np.zeros((num_features, num_classes, num_features, num_classes))
        class_moments[row_idx, class_idx, col_idx, class_idx] = class_moments[
            col_idx, class_idx, row_idx, class_idx
        ] = moments
        expected = np.empty((num_params, len(labels)))
        contrast_means = CONTRASTS.T @ probs
        np.multiply(x[0], probs, out=expected[:num_classes])
        np.multiply(
            x[1:, None],
            contrast_means,
            out=expected[num_classes:].reshape(num_features - 1, *contrast_means.shape),
        )
        hessian = (
            basis.T @ class_moments.reshape(len(basis), -1) @ basis
            - expected @ expected.T
        )
        observed = (
            np.concatenate([np.bincount(labels, feature, num_classes) for feature in x])
            @ basis
        )
        loss = np.log(sum_exp).sum() - label_logit_sum
        return np.concatenate(
            [[len(labels), loss], expected.sum(axis=1) - observed, hessian.ravel()]
        )

    return compute_batch_stats


def _attach_effects_and_user_stats(
    rows: DataFrame, catalogue: DataFrame, effects: EffectsModel, habits: DataFrame
) -> DataFrame:
    return lookup_join(effects.attach(rows, catalogue), habits, "user_id", origin=rows)


def _feature_expressions(effects: EffectsModel, own_rating_removed: bool) -> list[str]:
    excluded_count, excluded_half_stars = (
        (1, "int(stars % 1 > 0)") if own_rating_removed else (0, "0")
    )
    penalty = double(effects.variants[OWN][MOVIE.name])
    half_star_count = f"(coalesce(halves, 0) - {excluded_half_stars})"
    user_count, movie_count = (
        f"(coalesce({count}, 0) - {excluded_count})" for count in ("n_u", "n_m")
    )
    shrinkage_factors = [
        f"({penalty} / ({count} + {penalty}))" for count in (user_count, movie_count)
    ]
    half_star_log_odds = (
        f"ln(({half_star_count} + 0.5D) / ({user_count} - {half_star_count} + 0.5D))"
    )
    return [
        "1D",
        *effect_features(effects, own_rating_removed),
        *shrinkage_factors,
        half_star_log_odds,
    ]
