"""Streaming jobs that incrementally update the additive model's movie effects and monitor its error.

Each job fits its initial ``model`` on the historical ratings on its first run and persists it in ``output``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.ratings import is_in_rating_range
from halfstar.functions.times import is_valid_timestamp, utc_day
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    MOVIE,
    EffectsModel,
    fit_effects,
    with_target_met,
)
from halfstar.sources.tables import read_catalogue, read_valid_ratings
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.store import Store
from halfstar.streaming.feed import FeedSource

EFFECTS_SCHEMA = "movie_id bigint, n bigint, n_new bigint, total double, b_m double"
DAILY_ERROR_SCHEMA = "day date, n bigint, n_scored bigint, squares double, rmse double, meets_target boolean"


def stream_movie_effect(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    **delivery: Any,
) -> DataFrame:
    """Update each movie's effect as ratings arrive, holding the global mean fixed. Writes ``movie_effects``."""
    store = Store(spark, output).resume(lam=float(lam))
    feed = FeedSource(spark, data_dir, **delivery)
    model = EffectsModel.once(
        store,
        lambda: fit_effects(
            read_valid_ratings(spark, data_dir), effects=[MOVIE], lam=lam
        ),
    )
    effects_table = KeyedTable(store, "movie_effects", EFFECTS_SCHEMA, ["movie_id"])
    initial_df = model.tables[MOVIE.name].selectExpr(
        "movie_id", "n_m AS n", "0L AS n_new", "sum_m AS total", "b_m"
    )
    effects_table.upsert(initial_df, number=0)

    def update_effects(events_df: DataFrame, batch_number: int) -> None:
        delta_df = events_df.selectExpr(
            "movie_id", "1L AS n", "1L AS n_new", "rating AS total"
        )
        combined_df = (
            effects_table.read(matching=events_df.select("movie_id"))
            .drop("b_m")
            .unionByName(delta_df)
        )
        effect_expr = (
            f"(sum(total) - sum(n) * {double(model.mu)}) / (sum(n) + {double(lam)})"
        )
        agg_exprs = named_exprs(
            n="sum(n)", n_new="sum(n_new)", total="sum(total)", b_m=effect_expr
        )
        effects_table.upsert(
            combined_df.groupBy("movie_id").agg(*agg_exprs), batch_number
        )

    feed.run(store, effects_table.name, update_effects, is_in_rating_range())
    return effects_table.read().drop("total")


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    **delivery: Any,
) -> DataFrame:
    """Track the daily RMSE of the fixed four-effect model on incoming ratings. Writes ``daily_error``.

    Only events whose user and movie both appear in the training data are scored.
    """
    store = Store(spark, output).resume(lam=float(lam))
    feed = FeedSource(spark, data_dir, **delivery)
    catalogue_df = read_catalogue(spark, data_dir)
    model = EffectsModel.once(
        store,
        lambda: fit_effects(read_valid_ratings(spark, data_dir), catalogue_df, lam=lam),
    )
    daily_error_table = KeyedTable(store, "daily_error", DAILY_ERROR_SCHEMA, ["day"])

    def update_daily_rmse(events_df: DataFrame, batch_number: int) -> None:
        events_df = events_df.withColumn("day", utc_day())
        squared_error = f"pow({model.residual(strict=True)}, 2)"
        scored_df = model.attach(events_df, catalogue_df).select(
            "day",
            *named_exprs(
                n="1L",
                n_scored=f"bigint({squared_error} IS NOT NULL)",
                squares=squared_error,
            ),
        )
        combined_df = (
            daily_error_table.read(matching=events_df.select("day"))
            .select(scored_df.columns)
            .unionByName(scored_df)
        )
        agg_exprs = named_exprs(
            n="sum(n)",
            n_scored="sum(n_scored)",
            squares="sum(squares)",
            rmse="sqrt(try_divide(sum(squares), sum(n_scored)))",
        )
        daily_error_table.upsert(
            with_target_met(combined_df.groupBy("day").agg(*agg_exprs)), batch_number
        )

    feed.run(
        store,
        daily_error_table.name,
        update_daily_rmse,
        is_in_rating_range() & is_valid_timestamp(),
    )
    return daily_error_table.read().drop("squares")
