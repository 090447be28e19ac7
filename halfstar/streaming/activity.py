"""Streaming user activity jobs: rating ingestion, daily rating shares, trending movies and sessionization."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from halfstar.functions.expressions import named_exprs
from halfstar.functions.ratings import is_in_rating_range
from halfstar.functions.times import (
    SECONDS_PER_DAY,
    is_valid_timestamp,
    is_late_arrival,
    utc_day,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import top_k
from halfstar.operators.sessions import assign_session_ids, build_session_fragments
from halfstar.sources.tables import read_catalogue
from halfstar.storage.keyed import DELETED, KeyedTable
from halfstar.storage.scratch import materialize
from halfstar.storage.store import Store
from halfstar.streaming.feed import FeedSource

INGESTED_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, title string, genres string, year int"
SHARES_SCHEMA = "day date, rating double, n bigint, share double"
COUNTS_SCHEMA = "window_start date, movie_id bigint, n bigint, total double"
TRENDING_SCHEMA = (
    "window_start date, rank int, movie_id bigint, n bigint, mean_rating double"
)
SESSIONS_SCHEMA = (
    "user_id bigint, first_ts bigint, last_ts bigint, n bigint, total double"
)


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None, **delivery: Any
) -> DataFrame:
    """Deduplicate incoming ratings, enrich them with title, genres and year, and append them to ``ingested``.

    Each micro-batch publishes a new version, with valid ratings in ``ratings`` and with withdrawals
    and out-of-range ratings quarantined in ``set_aside``.
    """
    store = Store(spark, output)
    feed = FeedSource(spark, data_dir, **delivery)

    def append_batch(events_df: DataFrame, batch_number: int) -> None:
        valid_df = events_df.where(is_in_rating_range()).drop("received_at")
        reject_reason = expr("if(rating IS NULL, 'withdrawal', 'off_scale')")
        tables = {
            "ratings": lookup_join(
                valid_df, read_catalogue(spark, data_dir), "movie_id"
            ),
            "set_aside": events_df.where(~is_in_rating_range()).withColumn(
                "reason", reject_reason
            ),
        }
        store.publish("ingested", tables, number=batch_number)

    feed.run(store, "ingested", append_batch)
    return store.read_all("ingested", INGESTED_SCHEMA, part="ratings")


def stream_daily_rating_shares(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grace: int = 2 * SECONDS_PER_DAY,
    **delivery: Any,
) -> DataFrame:
    """Maintain the daily share of each rating value, excluding events that arrive more than ``grace`` seconds late.

    Lateness is computed from the event's own timestamps rather than a watermark, so the result does
    not depend on micro-batch boundaries. Writes ``daily_shares`` and ``late_events``.
    """
    store = Store(spark, output).resume(grace=grace)
    feed = FeedSource(spark, data_dir, **delivery)
    shares_table = KeyedTable(store, "daily_shares", SHARES_SCHEMA, ["day", "rating"])
    is_late = is_late_arrival(grace)

    def update_daily_shares(events_df: DataFrame, batch_number: int) -> None:
        store.write("late_events", events_df.where(is_late), number=batch_number)
        delta_df = events_df.where(~is_late).select(
            utc_day().alias("day"), "rating", *named_exprs(n="1L")
        )
        existing_df = shares_table.read(matching=delta_df.select("day")).drop("share")
        counts_df = materialize(
            existing_df.unionByName(delta_df)
            .groupBy("day", "rating")
            .agg(*named_exprs(n="sum(n)"))
        )
        totals_df = counts_df.groupBy("day").agg(*named_exprs(total="sum(n)"))
        shares_table.upsert(
            lookup_join(counts_df, totals_df, "day").selectExpr(
                "day", "rating", "n", "n / total AS share"
            ),
            batch_number,
        )

    feed.run(
        store,
        shares_table.name,
        update_daily_shares,
        is_in_rating_range() & is_valid_timestamp(),
    )
    return shares_table.read()


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: int = 7,
    top: int = 10,
    **delivery: Any,
) -> DataFrame:
    """Maintain the ``top`` most-rated movies for each window of ``days`` days, sliding by one day.

    Counts never decrease, so only a window's previous top movies and the movies whose counts just
    changed need to be ranked. Writes ``trending`` and the per-movie ``window_counts``.
    """
    store = Store(spark, output).resume(days=days, top=top)
    feed = FeedSource(spark, data_dir, **delivery)
    trending_table = KeyedTable(
        store, "trending", TRENDING_SCHEMA, ["window_start", "rank"]
    )
    counts_table = KeyedTable(
        store, "window_counts", COUNTS_SCHEMA, ["window_start", "movie_id"]
    )
    agg_exprs = named_exprs(n="sum(n)", total="sum(total)")

    def update_trending(events_df: DataFrame, batch_number: int) -> None:
        delta_df = materialize(
            events_df.groupBy(utc_day().alias("day"), "movie_id")
            .agg(*named_exprs(n="count(*)", total="sum(rating)"))
            .selectExpr(f"explode(sequence(0, {days - 1})) AS days_back", "*")
            .selectExpr(
                "date_sub(day, days_back) AS window_start", "movie_id", "n", "total"
            )
        )
        existing_df = counts_table.read(
            matching=delta_df.select(counts_table.keys), before=batch_number
        )
        totals_df = materialize(
            existing_df.unionByName(delta_df).groupBy(counts_table.keys).agg(*agg_exprs)
        )
        counts_table.upsert(totals_df, batch_number)
        changed_df = totals_df.selectExpr(
            *counts_table.keys, "n", "total / n AS mean_rating"
        )
        candidates_df = (
            trending_table.read(matching=changed_df.select("window_start"))
            .drop("rank")
            .unionByName(changed_df)
            .groupBy("window_start", "movie_id")
            .agg(*named_exprs(n="max(n)", mean_rating="max_by(mean_rating, n)"))
        )
        top_movies_df = top_k(
            candidates_df, ["window_start"], [desc("n"), "movie_id"], top
        )
        trending_table.upsert(
            top_movies_df.select(
                "window_start", "rank", "movie_id", "n", "mean_rating"
            ),
            batch_number,
        )

    feed.run(
        store,
        trending_table.name,
        update_trending,
        is_in_rating_range() & is_valid_timestamp(),
    )
    return trending_table.read()


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    gap: int = 1800,
    **delivery: Any,
) -> DataFrame:
    """Group each user's ratings into sessions that end after more than ``gap`` seconds of inactivity.

    Spark's session windows are finalized at the watermark. Instead, each micro-batch is merged with
    its users' stored sessions, so an arbitrarily late event can still merge two of them. Writes ``sessions``.
    """
    store = Store(spark, output).resume(gap=gap)
    feed = FeedSource(spark, data_dir, **delivery)
    sessions_table = KeyedTable(
        store, "sessions", SESSIONS_SCHEMA, ["user_id", "first_ts"]
    )

    def merge_sessions(events_df: DataFrame, batch_number: int) -> None:
        existing_df = sessions_table.read(
            matching=events_df.select("user_id")
        ).withColumn("stored_as", col("first_ts"))
        fragments_df = existing_df.unionByName(
            build_session_fragments(events_df, gap), allowMissingColumns=True
        )
        merged_df = (
            assign_session_ids(fragments_df, gap)
            .groupBy("user_id", "session")
            .agg(
                *named_exprs(
                    start="min(first_ts)",
                    last_ts="max(last_ts)",
                    n="sum(n)",
                    total="sum(total)",
                    replaces="collect_list(stored_as)",
                    changed="bool_or(stored_as IS NULL)",
                )
            )
        )
        changes_df = merged_df.where("changed").withColumn(
            "first_ts", expr("explode(array_union(array(start), replaces))")
        )
        is_superseded = expr("first_ts != start").alias(DELETED)
        sessions_table.upsert(
            changes_df.select(
                "user_id", "first_ts", "last_ts", "n", "total", is_superseded
            ),
            batch_number,
        )

    feed.run(
        store,
        sessions_table.name,
        merge_sessions,
        is_in_rating_range() & is_valid_timestamp(),
    )
    return (
        sessions_table.read().withColumn("mean_rating", expr("total / n")).drop("total")
    )
