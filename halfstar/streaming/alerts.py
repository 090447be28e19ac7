"""Detect anomalies in incoming movie ratings, such as coordinated rating campaigns, and the users involved."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from halfstar.functions.expressions import double, named_exprs, root_mean_square
from halfstar.functions.ratings import is_in_rating_range
from halfstar.functions.times import is_valid_timestamp, utc_day
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    MOVIE_AND_USER,
    EffectsModel,
    fit_effects,
)
from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import read_valid_ratings
from halfstar.storage.keyed import DELETED, KeyedTable
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import Store
from halfstar.streaming.feed import FeedSource

MOVIE_DAY = ["movie_id", "day"]
SPELL = ["movie_id", "first_day"]
ALERT_SCHEMA = "movie_id bigint, first_day date, last_day date, direction string, n bigint, users bigint, mean_error double"


def stream_rating_shocks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    deviations: float = 3.0,
    **delivery: Any,
) -> DataFrame:
    """Maintain an alert for each period of consecutive days when a movie was rated far above or below its predictions.

    A day is anomalous if its summed residuals under the fixed movie and user effects model are more than
    ``deviations`` standard deviations from zero. Late events may create, merge, split or delete alerts.
    Writes ``alerts``, the per-movie ``daily_errors`` and the contributing ``raters``.
    """
    store = Store(spark, output).resume(lam=float(lam), deviations=float(deviations))
    ratings_df = read_valid_ratings(spark, data_dir)
    model = EffectsModel.once(
        store, lambda: fit_effects(ratings_df, effects=MOVIE_AND_USER, lam=lam)
    )
    rmse_df = store.stage(
        "spread",
        lambda: model.attach(ratings_df).agg(
            *named_exprs(rmse=root_mean_square(model.residual()))
        ),
    )
    threshold_expr = f"{double(deviations)} * {double(rmse_df.first().rmse)} * sqrt(n)"
    errors_table = KeyedTable(
        store,
        "daily_errors",
        "movie_id bigint, day date, n bigint, error double",
        MOVIE_DAY,
    )
    raters_table = _get_raters_table(store)
    alerts_table = KeyedTable(store, "alerts", ALERT_SCHEMA, SPELL)

    def update_alerts(events_df: DataFrame, batch_number: int) -> None:
        scored_df = (
            model.attach(events_df).where("n_m > 0").withColumn("day", utc_day())
        )
        scored_df = materialize(
            scored_df.selectExpr(
                *MOVIE_DAY, "user_id", "1L AS n", f"{model.residual()} AS error"
            )
        )
        combined_df = errors_table.read(
            matching=scored_df.select(MOVIE_DAY)
        ).unionByName(scored_df.drop("user_id"))
        errors_table.upsert(
            combined_df.groupBy(MOVIE_DAY).agg(
                *named_exprs(n="sum(n)", error="sum(error)")
            ),
            batch_number,
        )
        raters_table.upsert(
            scored_df.select(raters_table.keys).distinct(), batch_number
        )

        movie_ids_df = scored_df.select("movie_id")
        anomalies_df = materialize(
            _find_anomalous_days(
                errors_table.read(matching=movie_ids_df), threshold_expr
            )
        )
        anomaly_raters_df = lookup_join(
            raters_table.read(matching=anomalies_df.select(MOVIE_DAY)),
            anomalies_df,
            MOVIE_DAY,
            "inner",
        )
        agg_exprs = named_exprs(
            last_day="max(day)", n="sum(n)", mean_error="sum(error) / sum(n)"
        )
        periods_df = materialize(
            anomalies_df.groupBy(*SPELL, "direction")
            .agg(*agg_exprs)
            .join(
                anomaly_raters_df.groupBy(SPELL).agg(
                    *named_exprs(users="count(DISTINCT user_id)")
                ),
                SPELL,
            )
        )
        existing_keys_df = alerts_table.read(matching=movie_ids_df).select(SPELL)
        alerts_table.upsert(
            periods_df.join(existing_keys_df, SPELL, "full").withColumn(
                DELETED, isnull("n")
            ),
            batch_number,
        )

    FeedSource(spark, data_dir, **delivery).run(
        store,
        alerts_table.name,
        update_alerts,
        is_in_rating_range() & is_valid_timestamp(),
    )
    return alerts_table.read()


def campaign_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.5,
    **alert_options: Any,
) -> DataFrame:
    """List users whose ratings fall mostly within alert periods, so they can be reviewed before the next refit.

    First processes pending events by running :func:`stream_rating_shocks` with ``alert_options``.
    Pass that job's ``output`` directory to resume from its state. Ratings are deduplicated by user,
    movie and day. Writes ``campaign_accounts``.

    :return: users with more than ``share`` of their ``n`` monitored ratings in alert periods. ``n_alerted``
        counts those ratings, ``spells`` the distinct periods, and ``n_history`` the user's training ratings.
    """
    store = Store(spark, output)
    alerts_df = stream_rating_shocks(spark, data_dir, store.root, **alert_options)
    with scratch_scope(spark):
        alert_days_df = materialize(
            alerts_df.selectExpr(
                *SPELL, "explode(sequence(first_day, last_day)) AS day"
            )
        )
        agg_exprs = named_exprs(
            n="count(*)",
            n_alerted="count(first_day)",
            spells="count(DISTINCT movie_id, first_day)",
        )
        user_counts_df = (
            lookup_join(_get_raters_table(store).read(), alert_days_df, MOVIE_DAY)
            .groupBy("user_id")
            .agg(*agg_exprs)
        )
        history_df = (
            read_valid_ratings(spark, data_dir)
            .groupBy("user_id")
            .agg(*named_exprs(n_history="count(*)"))
        )
        flagged_df = user_counts_df.where(f"n_alerted > {double(share)} * n").join(
            history_df, "user_id", "left"
        )
        return store.write("campaign_accounts", flagged_df.fillna(0, ["n_history"]))


def _get_raters_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store,
        "raters",
        "day date, movie_id bigint, user_id bigint",
        ["day", "movie_id", "user_id"],
    )


def _find_anomalous_days(daily_errors_df: DataFrame, threshold_expr: str) -> DataFrame:
    """Return days whose absolute error exceeds the threshold, with their ``direction`` and their period's ``first_day``.

    A movie has one row per calendar day, so window partitions stay small even for the most-rated movie.
    """
    window_spec = "PARTITION BY movie_id ORDER BY day"
    continues_period = f"lag(day) OVER ({window_spec}) = day - 1 AND lag(direction) OVER ({window_spec}) = direction"
    return (
        daily_errors_df.where(f"abs(error) > {threshold_expr}")
        .withColumn("direction", expr("if(error > 0, 'up', 'down')"))
        .withColumn("first_day", expr(f"if({continues_period}, NULL, day)"))
        .withColumn("first_day", expr(f"max(first_day) OVER ({window_spec})"))
    )
