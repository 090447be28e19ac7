"""Estimate penalties from variance components, without a grid search or validation split.

If a key's effect and the noise are independent and normally distributed, the effect's posterior mean given
its ratings is ``sum(residual) / (count + lam)`` with ``lam = var_noise / var_effect``. Estimating the two
variances by maximum likelihood therefore yields a separate penalty for each effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.expressions import double, named_exprs
from halfstar.models.effects import (
    ALL_EFFECTS,
    GENRES,
    MOVIE,
    USER,
    YEAR,
    Effect,
    EffectsModel,
)
from halfstar.models.residuals import ResidualAggregator, should_use_blocks
from halfstar.operators.joins import lookup_join
from halfstar.storage.scratch import borrowed, materialize, materialize_with_metrics
from halfstar.storage.sizes import inherit_size_estimate

# Variances below this are rounding error and are treated as zero.
VARIANCE_EPSILON = 1e-14
# The variance ratio is scanned in steps of 5%, and each local maximum is then refined by bisection.
LOG_RATIO_GRID = np.arange(-40, 40, 0.05)
BISECTION_STEPS = 40


class VarianceComponents(NamedTuple):
    """The variance of an effect across its ``levels`` distinct keys, and the residual noise variance."""

    levels: int
    effect: float | None
    noise: float | None

    @property
    def lam(self) -> float | None:
        """The penalty, or ``None`` if there is no variance between keys and the effect is 0 for all of them."""
        return self.noise / self.effect if self.effect else None


def estimate_variances(moments: DataFrame) -> VarianceComponents:
    """Estimate the variances by maximum marginal likelihood, integrating out the per-key effects.

    The likelihood depends on the keys only through sums per group size. Only those are collected to the
    driver: fewer than ``sqrt(2 * num_ratings)`` rows. The noise variance follows from the variance
    ratio, so the search is one-dimensional and, unlike EM, compares every local maximum.
    If no key has two ratings, the components are not identifiable and all variance is attributed to noise.

    :param moments: per key, the residual count ``n``, sum ``total`` and sum of squared deviations ``within``.
    """
    sum_exprs = named_exprs(
        keys="count(*)", between="sum(total * total / n)", within="sum(within)"
    )
    n, key_counts, between, within = (
        column.to_numpy()
        for column in moments.groupBy("n").agg(*sum_exprs).toArrow().columns
    )
    levels, num_ratings, within = (
        int(key_counts.sum()),
        int(key_counts @ n),
        float(within.sum()),
    )
    if not levels:
        return VarianceComponents(0, None, None)
    if levels == num_ratings or between.sum() < VARIANCE_EPSILON * num_ratings:
        return VarianceComponents(
            levels, 0.0, (within + float(between.sum())) / num_ratings
        )
    if within < VARIANCE_EPSILON * num_ratings:
        return VarianceComponents(levels, float((between / n).sum()) / levels, 0.0)

    def noise_variance(ratio: float) -> float:
        return float(within + between @ (1 / (1 + n * ratio))) / num_ratings

    def log_likelihood(ratio: float) -> float:
        return (
            -(
                num_ratings * np.log(noise_variance(ratio))
                + key_counts @ np.log1p(n * ratio)
            )
            / 2
        )

    def is_increasing(log_ratio: float) -> bool:
        shrinkage = 1 / (1 + n * np.exp(log_ratio))
        return between @ (n * shrinkage**2) / noise_variance(
            np.exp(log_ratio)
        ) > key_counts @ (n * shrinkage)

    candidate_ratios = [0.0]
    increasing = np.array(list(map(is_increasing, LOG_RATIO_GRID)))
    for i in np.flatnonzero(increasing[:-1] & ~increasing[1:]):
        low, high = LOG_RATIO_GRID[i : i + 2]
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            low, high = (middle, high) if is_increasing(middle) else (low, middle)
        candidate_ratios.append(float(np.exp(low)))
    ratio = max(candidate_ratios, key=log_likelihood)
    return VarianceComponents(
        levels, ratio * noise_variance(ratio), noise_variance(ratio)
    )


def fit_with_estimated_penalties(
    ratings: DataFrame, catalogue: DataFrame
) -> tuple[EffectsModel, dict[str, VarianceComponents]]:
    """Fit the four effects in order, estimating each penalty from the residuals of the preceding effects.

    As with a fixed-penalty fit, large inputs are shuffled only once, into blocks partitioned by user.
    """
    components, tables = {}, {}

    def fit_effect(
        effect: Effect, moments: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        components[effect.name] = variances = estimate_variances(moments)
        effect_sql = (
            "0D" if variances.lam is None else f"total / (n + {double(variances.lam)})"
        )
        tables[effect.name] = moments.select(
            effect.key,
            *passthrough_cols,
            *named_exprs(**{effect.count: "n", effect.column: effect_sql}),
        )
        return inherit_size_estimate(
            moments, tables[effect.name].select(effect.key, effect.column)
        )

    movie_moments = _aggregate_moments(ratings, "rating", MOVIE.key)
    movie_moments, metrics = materialize_with_metrics(
        movie_moments, n="coalesce(sum(n), 0)", mu="sum(total) / sum(n)"
    )
    mu = double(metrics["mu"])
    centred = movie_moments.withColumnRenamed("total", "sum_m").withColumn(
        "total", expr(f"sum_m - n * {mu}")
    )
    movie_effects = fit_effect(MOVIE, centred, "sum_m")

    def pool_by_genres_and_year(moments: DataFrame) -> DataFrame:
        return materialize(
            _pool_moments(
                moments.join(catalogue, MOVIE.key, "left"), [GENRES.key, YEAR.key]
            )
        )

    if should_use_blocks(ratings):
        offsets = movie_effects.select(MOVIE.key, *named_exprs(offset=f"{mu} + b_m"))
        with borrowed(
            ratings.sparkSession,
            lambda: ResidualAggregator.in_scratch(ratings, offsets),
        ) as aggregator:
            fit_effect(USER, materialize(aggregator.by_user()))
            lam = components[USER.name].lam
            pooled = pool_by_genres_and_year(
                aggregator.by_movie(np.inf if lam is None else lam)
            )
    else:
        joined = lookup_join(ratings, movie_effects, MOVIE.key)
        user_moments = materialize(
            _aggregate_moments(joined, f"rating - {mu} - b_m", USER.key)
        )
        joined = lookup_join(
            joined, fit_effect(USER, user_moments), USER.key, origin=ratings
        )
        pooled = pool_by_genres_and_year(
            _aggregate_moments(joined, f"rating - {mu} - b_m - b_u", MOVIE.key)
        )
    pooled = lookup_join(
        pooled,
        fit_effect(GENRES, materialize(_pool_moments(pooled, GENRES.keys))),
        GENRES.key,
        null_safe=True,
    )
    fit_effect(
        YEAR,
        materialize(
            _pool_moments(
                pooled.withColumn("total", expr("total - n * b_g")), YEAR.keys
            )
        ),
    )

    penalties = {
        name: variances.lam
        for name, variances in components.items()
        if variances.lam is not None
    }
    return (
        EffectsModel(metrics["mu"], metrics["n"], [penalties], ALL_EFFECTS, tables),
        components,
    )


def _aggregate_moments(df: DataFrame, residual: str, key: str) -> DataFrame:
    moment_exprs = named_exprs(
        n="count(*)", total=f"sum({residual})", within=f"var_pop({residual}) * count(*)"
    )
    return df.groupBy(key).agg(*moment_exprs)


def _pool_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll moments up to coarser groups, adding the between-subgroup sum of squares to ``within``."""
    between = "greatest(sum(total * total / n) - pow(sum(total), 2) / sum(n), 0)"
    return moments.groupBy(*keys).agg(
        *named_exprs(n="sum(n)", total="sum(total)", within=f"sum(within) + {between}")
    )
