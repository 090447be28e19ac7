"""Sessionization: group each user's ratings into sessions separated by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from halfstar.functions.expressions import named_exprs


def build_session_fragments(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate events into session fragments: ``user_id``, ``first_ts``, ``last_ts``, ``n`` and rating ``total``.

    A user's events in the same time bucket of ``gap_seconds`` always share a session. Pre-aggregating them
    before the shuffle bounds a user's rows by the number of buckets, however active the user is.
    """
    time_buckets = events.groupBy("user_id", expr(f"ts div {gap_seconds} AS slot"))
    return time_buckets.agg(
        *named_exprs(
            first_ts="min(ts)", last_ts="max(ts)", n="count(*)", total="sum(rating)"
        )
    ).drop("slot")


def assign_session_ids(fragments: DataFrame, gap_seconds: int) -> DataFrame:
    """Add a ``session`` id shared by a user's fragments that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_end_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("first_ts") - previous_end_ts > gap_seconds, lit(True)
    )
    return (
        fragments.withColumn("_opens", is_new_session)
        .withColumn("session", count_if("_opens").over(user_window))
        .drop("_opens")
    )
