"""Rating history features per user, movie or user-movie pair.

Rows are pre-aggregated by day or year, so a window partition holds at most one row per calendar
day, regardless of how many ratings its key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lit, year

from halfstar.functions.expressions import named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.joins import salted_join


def with_history_features(ratings: DataFrame, **keys_by_prefix: str) -> DataFrame:
    """Add point-in-time features for each key, using only ratings before the row's ``day`` to avoid leakage.

    Each ``prefix="column"`` adds ``<prefix>_n`` (the number of prior ratings), ``<prefix>_mean`` (their mean)
    and ``<prefix>_idle_days`` (days since the latest one). The last two are null on a key's first day.
    """
    enriched = ratings
    for prefix, key in keys_by_prefix.items():
        prior_days = (
            Window.partitionBy(key)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        daily_totals = ratings.groupBy(key, "day").agg(
            *named_exprs(n="count(rating)", total="sum(rating)")
        )
        history = daily_totals.select(
            key,
            "day",
            coalesce(F.sum("n").over(prior_days), lit(0)).alias(f"{prefix}_n"),
            (F.sum("total").over(prior_days) / F.sum("n").over(prior_days)).alias(
                f"{prefix}_mean"
            ),
            datediff("day", F.max("day").over(prior_days)).alias(f"{prefix}_idle_days"),
        )
        enriched = salted_join(enriched, history, [key, "day"], origin=ratings)
    return enriched


def find_reratings(ratings: DataFrame) -> DataFrame:
    """Return one row per later ``day`` on which a user re-rated a movie, with ``gap_days`` and the rating ``change``.

    Same-day ratings are averaged, so duplicates and quick corrections add no rows.
    """
    daily_means = ratings.groupBy(*USER_MOVIE_KEY, "day").agg(
        *named_exprs(rating="avg(rating)")
    )
    window = Window.partitionBy(USER_MOVIE_KEY).orderBy("day")
    gap = datediff("day", lag("day").over(window))
    change = col("rating") - lag("rating").over(window)
    return daily_means.withColumns({"gap_days": gap, "change": change}).where(
        "gap_days IS NOT NULL"
    )


def aggregate_user_years(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` and sum ``total`` per user and ``year``, with the user's first year as ``cohort``."""
    yearly = ratings.groupBy("user_id", year("day").alias("year")).agg(
        *named_exprs(n="count(rating)", total="sum(rating)")
    )
    return yearly.withColumn(
        "cohort", F.min("year").over(Window.partitionBy("user_id"))
    )
