"""Evaluation of the additive model: ablation, paired comparisons, bootstrap intervals and NDCG."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from halfstar.functions.expressions import double, named_exprs, stack_sql
from halfstar.models.effects import ALL_EFFECTS, fit_effects, fit_variants, make_variant
from halfstar.models.tuning import score_predictions
from halfstar.operators.ranking import order_by_score_desc, top_k

# CDF of the Poisson distribution with mean 1, evaluated at 0, 1, 2 and so on.
POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)


def ablate(
    train: DataFrame, test: DataFrame, catalogue: DataFrame | None, lam: float
) -> DataFrame:
    """Score the full model and each refit with one effect removed, returning ``left_out``, ``n`` and ``rmse``."""
    names = ["none", *(effect.name for effect in ALL_EFFECTS)]
    variants = [
        make_variant(lam, [effect for effect in ALL_EFFECTS if effect.name != name])
        for name in names
    ]
    model = fit_variants(train, variants, catalogue)
    residuals = {f"'{name}'": model.residual(index) for index, name in enumerate(names)}
    return score_predictions(model, test, catalogue, "left_out", residuals)


def paired_gains(
    train: DataFrame, test: DataFrame, catalogue: DataFrame | None, lam: float
) -> DataFrame:
    """Compute the MSE reduction from adding each effect in turn, returning ``effect``, ``n``, ``gain`` and ``se``.

    Each pair of models is scored on the same rows, and the standard error is clustered by user.
    """
    model = fit_effects(train, catalogue, lam=lam)
    squared_errors = [
        f"pow({model.residual(effects=ALL_EFFECTS[:num_effects])}, 2)"
        for num_effects in range(len(ALL_EFFECTS) + 1)
    ]
    gains = {
        effect.name: f"sum({before} - {after})"
        for effect, (before, after) in zip(
            ALL_EFFECTS, pairwise(squared_errors), strict=True
        )
    }
    user_gains = (
        model.attach(test, catalogue, known_only=True)
        .groupBy("user_id")
        .agg(*named_exprs(n="count(*)", **gains))
    )

    def gain_stats_sql(name: str) -> str:
        gain_col = f"`{name}`"
        mean = f"(sum({gain_col}) / sum(n))"
        sum_sq_dev = f"sum({gain_col} * {gain_col}) - 2 * {mean} * sum({gain_col} * n) + pow({mean}, 2) * sum(pow(n, 2))"
        return (
            f"'{name}', coalesce(sum(n), 0), {mean}, sqrt(abs({sum_sq_dev})) / sum(n)"
        )

    return user_gains.selectExpr(
        stack_sql("effect, n, gain, se", map(gain_stats_sql, gains))
    )


def bootstrap_by_user(errors: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Compute the RMSE of ``error``, with a standard error and 95% confidence interval from resampling users.

    Uses the Poisson bootstrap: a user's weight in a resample is drawn from a hash of the user and
    the resample number, so no task needs the full list of users and results are deterministic.

    :return: one row of ``n``, ``users``, ``rmse``, ``se``, ``low`` and ``high``.
    """
    uniform = (
        f"shiftrightunsigned(xxhash64(user_id, resample, {seed}), 11) / {double(2**53)}"
    )
    poisson = " + ".join(
        f"int(uniform >= {double(cum_prob)})" for cum_prob in POISSON_CDF
    )
    # Resample 0 is the original sample: every user has weight 1.
    resampled = (
        errors.groupBy("user_id")
        .agg(*named_exprs(n="count(*)", squares="sum(error * error)"))
        .withColumn("resample", expr(f"explode(sequence(0, {num_resamples}))"))
        .withColumn("uniform", expr(uniform))
        .withColumn("times", expr(f"if(resample = 0, 1, {poisson})"))
        .groupBy("resample")
        .agg(
            *named_exprs(
                n="sum(times * n)", users="sum(times)", squares="sum(times * squares)"
            )
        )
        .withColumn("rmse", expr("sqrt(try_divide(squares, n))"))
        .withColumn("drawn_rmse", expr("if(resample > 0, rmse, NULL)"))
    )
    return resampled.agg(
        *named_exprs(
            n="coalesce(max(n) FILTER (WHERE resample = 0), 0)",
            users="coalesce(max(users) FILTER (WHERE resample = 0), 0)",
            rmse="max(rmse) FILTER (WHERE resample = 0)",
            se="stddev_samp(drawn_rmse)",
            low="percentile(drawn_rmse, 0.025D)",
            high="percentile(drawn_rmse, 0.975D)",
        )
    )


def ndcg_by_user(scored: DataFrame, k: int) -> DataFrame:
    """Compute ``movies``, ``dcg`` and ``ndcg`` at ``k`` per user, ranking by ``score`` with ``gain`` as relevance.

    :param scored: a materialized table with one row per ``user_id`` and ``movie_id``. Users with a
        single movie have nothing to rank and are excluded.
    """

    def discounted_gains(order_by: list[Column], alias: str) -> DataFrame:
        return top_k(scored, ["user_id"], order_by, k).selectExpr(
            "user_id", f"gain / log2(rank + 1) AS {alias}"
        )

    combined_df = (
        scored.select("user_id", "movie_id")
        .unionByName(
            discounted_gains(order_by_score_desc("score", "movie_id"), "achieved"),
            allowMissingColumns=True,
        )
        .unionByName(
            discounted_gains([desc("gain")], "ideal"), allowMissingColumns=True
        )
    )
    agg_exprs = named_exprs(
        movies="count(movie_id)",
        dcg="sum(achieved)",
        ndcg="least(sum(achieved) / sum(ideal), 1D)",
    )
    return combined_df.groupBy("user_id").agg(*agg_exprs).where("movies > 1")
