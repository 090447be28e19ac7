"""Tune the regularisation penalty of the additive model.

Models are numbered by complexity: 1 predicts the mean, and 2 to 5 add the movie, user,
genres and year effects. Test rows are scored only if both their user and their movie appear in the training data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from numpy.polynomial import Chebyshev
from numpy.polynomial.chebyshev import chebpts2
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, row_number

from halfstar.functions.expressions import double, named_exprs, stack_sql
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.models.effects import (
    ALL_EFFECTS,
    MOVIE,
    USER,
    Effect,
    EffectsModel,
    fit_variants,
    make_variant,
)
from halfstar.models.sweeps import TRAITS, sweep_folds
from halfstar.operators.joins import is_auto_broadcastable
from halfstar.operators.ranking import top_k
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Penalties from 0 to 5 in steps of 0.25.
LAMBDA_GRID = tuple(i / 4 for i in range(21))
FULL_MODEL_ID = 1 + len(ALL_EFFECTS)
# Errors are rounded to this many decimals before comparison, so summation order cannot affect tie-breaking.
ERROR_DECIMALS = 12
SEARCH_NODES = 17


def score_predictions(
    model: EffectsModel,
    test: DataFrame,
    catalogue: DataFrame | None,
    labels: str,
    residuals: Mapping[str, str],
) -> DataFrame:
    """Score many predictions in one pass over ``test``, returning a row of ``labels``, ``n`` and ``rmse`` for each.

    :param residuals: maps the SQL for the label values to the SQL for the residual.
    """
    sse_exprs = {
        label_values: f"sum(pow({residual}, 2))"
        for label_values, residual in residuals.items()
    }
    return _aggregate_rmse(
        model.attach(test, catalogue, known_only=True), labels, "count(*)", sse_exprs
    )


def compute_tuning_curves(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None = None,
    grid: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Return each model's test error at each penalty: ``model``, ``lam``, ``n``, ``rmse`` and the training mean ``mu``.

    The models are nested, so a single fit covers them all. Model 1 has a null penalty.
    """
    if _can_use_block_sweep(train, test, catalogue):
        return _compute_block_sweep_curves(
            train, test, catalogue, grid, range(1, FULL_MODEL_ID + 1)
        )
    model = fit_variants(train, [make_variant(lam) for lam in grid], catalogue)
    residuals = {f"1, {double(None)}": model.residual(effects=())}
    for model_id in range(2, FULL_MODEL_ID + 1):
        for index, lam in enumerate(grid):
            residuals[f"{model_id}, {double(lam)}"] = model.residual(
                index, ALL_EFFECTS[: model_id - 1]
            )
    return score_predictions(
        model, test, catalogue, "model, lam", residuals
    ).withColumn("mu", expr(double(model.mu)))


def compute_full_model_curve(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None = None,
    grid: Sequence[float] = LAMBDA_GRID,
    effects: Sequence[Effect] = ALL_EFFECTS,
) -> DataFrame:
    """Like :func:`compute_tuning_curves`, but only for the model that includes all ``effects``."""
    if tuple(effects) == ALL_EFFECTS and _can_use_block_sweep(train, test, catalogue):
        return _compute_block_sweep_curves(
            train, test, catalogue, grid, [FULL_MODEL_ID]
        )
    model = fit_variants(
        train,
        [make_variant(lam, effects) for lam in grid],
        catalogue,
        effects=effects,
        only_for=test,
    )
    residuals = {
        f"{1 + len(effects)}, {double(lam)}": model.residual(index)
        for index, lam in enumerate(grid)
    }
    return score_predictions(
        model, test, catalogue, "model, lam", residuals
    ).withColumn("mu", expr(double(model.mu)))


def select_best_penalties(curves: DataFrame) -> DataFrame:
    """Return each model's lowest-RMSE row. Ties and curves with no scores resolve to the smallest penalty."""
    return top_k(curves, ["model"], _order_by_error("rmse", "lam"), 1).drop("rank")


def compute_leave_one_out_curve(
    ratings: DataFrame, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Return the error of predicting each rating from its movie's other ratings: ``lam``, ``n`` and ``rmse``.

    With deviations ``d`` from the mean, their per-movie sum ``s`` and ``w = 1 / (n - 1 + lam)``, a
    row's error is ``(1 + w) * d - w * s``. The sum of squared errors needs only three aggregates per
    movie, so one pass covers every row and every penalty.
    """
    movie_stats, metrics = materialize_with_metrics(
        ratings.groupBy("movie_id").agg(
            *named_exprs(n="count(*)", mean="avg(rating)", variance="var_pop(rating)")
        ),
        mu="sum(n * mean) / sum(n)",
    )
    offset = f"(mean - {double(metrics['mu'])})"

    def build_sse_sql(lam: float) -> str:
        weight = f"if(n > 1, 1 / (n - 1 + {double(lam)}), 0D)"
        return f"sum(n * (variance * pow(1 + {weight}, 2) + pow({offset} * (1 - (n - 1) * {weight}), 2)))"

    stack_rows = (
        f"{double(lam)}, coalesce(sum(n), 0), sqrt({build_sse_sql(lam)} / sum(n))"
        for lam in grid
    )
    return movie_stats.selectExpr(stack_sql("lam, n, rmse", stack_rows))


def score_penalty_pairs(
    train: DataFrame, test: DataFrame, grid: Sequence[float] = LAMBDA_GRID
) -> DataFrame:
    """Score the movie and user model at each pair of penalties: ``lam_movie``, ``lam_user``, ``rmse`` and ``best``.

    The user penalty only scales the unpenalised user effect, by ``n_u / (n_u + lam_user)``. The
    test rows are therefore aggregated by ``n_u`` for each movie penalty, and the user penalties are
    applied to those few aggregates rather than to every row.
    """
    model = fit_variants(
        train,
        [{**make_variant(lam, [MOVIE]), **make_variant(0, [USER])} for lam in grid],
    )
    # For movie-only residual e, user effect b and shrinkage s, expanding (e - s * b) ** 2 needs the sums of ee, eb and bb.
    sum_exprs, stack_rows = {}, []
    for index, lam in enumerate(grid):
        residual = model.residual(index, [MOVIE])
        user_effect = model.column(USER, index)
        sum_exprs[f"ee_{index}"] = f"sum(pow({residual}, 2))"
        sum_exprs[f"eb_{index}"] = f"sum({residual} * {user_effect})"
        sum_exprs[f"bb_{index}"] = f"sum(pow({user_effect}, 2))"
        stack_rows.append(f"{double(lam)}, ee_{index}, eb_{index}, bb_{index}")
    by_support = (
        model.attach(test, known_only=True)
        .groupBy("n_u")
        .agg(*named_exprs(n="count(*)", **sum_exprs))
    )
    # An all-null row keeps every pair in the result even if there are no test rows to score.
    by_support = by_support.unionByName(
        train.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    shrinkage = "n_u / (n_u + lam_user)"
    scores = (
        by_support.selectExpr(
            "n_u", "n", stack_sql("lam_movie, ee, eb, bb", stack_rows)
        )
        .withColumn("lam_user", expr(f"explode(array({', '.join(map(double, grid))}))"))
        .groupBy("lam_movie", "lam_user")
        .agg(
            *named_exprs(
                rmse=f"sqrt(abs(sum(ee - 2 * {shrinkage} * eb + pow({shrinkage}, 2) * bb)) / sum(n))"
            )
        )
    )
    return mark_best(scores, "rmse", "lam_movie", "lam_user")


def search_penalty(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame | None,
    max_lam: float,
    step: float,
) -> DataFrame:
    """Find the multiple of ``step`` from 0 to ``max_lam`` that minimises the four-effect model's test error.

    The squared error is a smooth function of ``log(1 + lam)``, so interpolating at a few Chebyshev
    nodes recovers the whole curve to about ten decimals, even with multiple local minima. One shared
    fit evaluates the nodes and a second one evaluates the interpolated minimum.

    :return: every penalty evaluated, as ``lam``, ``n``, ``rmse`` and ``chosen``.
    """
    nodes = np.expm1((chebpts2(SEARCH_NODES) + 1) / 2 * np.log1p(max_lam)).clip(
        0, max_lam
    )
    node_scores = materialize(
        compute_full_model_curve(train, test, catalogue, nodes.tolist()).select(
            "lam", "n", "rmse"
        )
    )
    curve = node_scores.toPandas()
    if curve["rmse"].isna().any():
        chosen = node_scores.selectExpr(
            f"{double(None)} AS lam", "n", "rmse"
        ).distinct()
    else:
        mse_interpolant = Chebyshev.fit(
            np.log1p(curve["lam"]), curve["rmse"] ** 2, SEARCH_NODES - 1
        )
        candidates = (
            np.arange(0, max_lam + step / 2, step)
            .round(ERROR_DECIMALS)
            .clip(0, max_lam)
        )
        best_lam = candidates[
            mse_interpolant(np.log1p(candidates)).round(ERROR_DECIMALS).argmin()
        ]
        chosen = compute_full_model_curve(train, test, catalogue, [best_lam]).select(
            "lam", "n", "rmse"
        )
    return node_scores.withColumn("chosen", lit(False)).unionByName(
        chosen.withColumn("chosen", lit(True))
    )


def _aggregate_rmse(
    df: DataFrame, labels: str, count_expr: str, sse_exprs: Mapping[str, str]
) -> DataFrame:
    """Return a row of ``labels``, ``n`` and ``rmse`` for each SQL aggregate in ``sse_exprs``, keyed by label values."""
    sum_exprs = {f"sse_{index}": sql for index, sql in enumerate(sse_exprs.values())}
    stack_rows = (
        f"{label_values}, {name}"
        for label_values, name in zip(sse_exprs, sum_exprs, strict=True)
    )
    scores = df.agg(*named_exprs(n=count_expr, **sum_exprs)).selectExpr(
        stack_sql(f"{labels}, sse", stack_rows), "n"
    )
    return scores.withColumn("rmse", expr("sqrt(try_divide(sse, n))")).drop("sse")


def _as_single_fold(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the test rows as fold 0 with the training rows as fold 1."""
    test_ratings, train_ratings = (
        df.select(*USER_MOVIE_KEY, *named_exprs(rating="double(rating)"))
        for df in (test, train)
    )
    return test_ratings.withColumn("fold", lit(0)).union(
        train_ratings.withColumn("fold", lit(1))
    )


def _can_use_block_sweep(
    train: DataFrame, test: DataFrame, catalogue: DataFrame | None
) -> bool:
    """Return whether the data is large enough for blocks, has no missing values and gets genres and year from the catalogue."""
    if (
        catalogue is None
        or set(TRAITS) & {*train.columns, *test.columns}
        or is_auto_broadcastable(train)
    ):
        return False
    missing_predicate = (
        "user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR isnan(rating)"
    )
    return not _as_single_fold(train, test).where(missing_predicate).count()


def _compute_block_sweep_curves(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    grid: Sequence[float],
    model_ids: Sequence[int],
) -> DataFrame:
    """Like :func:`compute_tuning_curves` for ``model_ids``, without materialising each user's effect at each penalty."""
    sweep = sweep_folds(_as_single_fold(train, test), catalogue, 1, grid)
    sse_exprs = {
        f"{model_id}, {double(lam)}": sweep.squared_error(model_id - 1, index)
        for model_id in model_ids
        for index, lam in enumerate(grid if model_id > 1 else [None])
    }
    scores = _aggregate_rmse(
        sweep.cells, "model, lam", "coalesce(sum(held), 0)", sse_exprs
    )
    return scores.withColumn("mu", expr(double(sweep.means[0])))


def _order_by_error(error_col: str, *penalty_cols: str) -> list[Column | str]:
    return [F.round(error_col, ERROR_DECIMALS).asc_nulls_last(), *penalty_cols]


def mark_best(scores: DataFrame, error_col: str, *penalty_cols: str) -> DataFrame:
    """Flag the lowest-error row as ``best``. With one row per grid point, an unpartitioned window is safe."""
    is_first = (
        row_number().over(Window.orderBy(*_order_by_error(error_col, *penalty_cols)))
        == 1
    )
    return scores.withColumn("best", is_first & isnotnull(error_col))
