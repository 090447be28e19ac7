"""Online learning and periodic retraining on the rating feed.

The training data for a prediction is determined by the events' own fields, not by delivery order.
If a micro-batch contains events that precede ones already scored, the affected predictions are
recomputed and overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY, is_in_rating_range
from halfstar.functions.times import utc_week
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    MOVIE,
    MOVIE_AND_USER,
    USER,
    EffectsModel,
    fit_effects,
    make_variant,
)
from halfstar.operators.joins import (
    estimate_partition_count,
    fits_broadcast,
    repartition_with_salt,
    lookup_join,
)
from halfstar.operators.ranking import with_running_totals
from halfstar.session import run_concurrently
from halfstar.sources.tables import read_valid_ratings
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.store import Store, create_small_df
from halfstar.streaming.feed import FeedSource

USER_HISTORY_SCHEMA = "user_id bigint, n bigint, total double, last_id bigint"
ONLINE_PREDICTIONS_SCHEMA = "event_id bigint, user_id bigint, rating double, residual double, n_before bigint, pred double"
WEEKLY_PREDICTIONS_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double, model_week date, n_train bigint, pred double"
# Each week in a pass adds two aggregates, and the generated code must stay small enough to compile.
WEEKS_PER_PASS = 24


def stream_online_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    **delivery: Any,
) -> DataFrame:
    """Predict each incoming rating, then immediately update the user's effect with it.

    Events are applied in ``event_id`` order using running totals rather than a per-user loop, so a
    very active user does not cause a straggler task. Writes ``online_predictions`` and the per-user ``history``.
    """
    store = Store(spark, output).resume(lam=float(lam))
    ratings_df = read_valid_ratings(spark, data_dir)
    model = EffectsModel.once(
        store, lambda: fit_effects(ratings_df, effects=[MOVIE], lam=lam)
    )
    history_table = KeyedTable(store, "history", USER_HISTORY_SCHEMA, ["user_id"])
    predictions_table = KeyedTable(
        store, "online_predictions", ONLINE_PREDICTIONS_SCHEMA, ["user_id", "event_id"]
    )

    def aggregate_by_user(*dfs: DataFrame) -> DataFrame:
        agg_exprs = named_exprs(n="sum(n)", total="sum(total)", last_id="max(last_id)")
        return reduce(DataFrame.union, dfs).groupBy("user_id").agg(*agg_exprs)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            "user_id",
            f"{sign}L AS n",
            f"{sign} * residual AS total",
            "event_id AS last_id",
        )

    def compute_residuals(df: DataFrame) -> DataFrame:
        return model.attach(df).selectExpr(
            "event_id", "user_id", "rating", f"{model.residual()} AS residual"
        )

    def predict_and_update(events_df: DataFrame, batch_number: int) -> None:
        residuals_df = materialize(compute_residuals(events_df))
        prior_df = materialize(
            history_table.read(
                matching=events_df.select("user_id"), before=batch_number
            )
        )
        history_table.upsert(
            aggregate_by_user(prior_df, to_deltas(residuals_df, 1)), batch_number
        )

        first_ids_df = (
            events_df.groupBy("user_id")
            .agg(*named_exprs(first_id="min(event_id)"))
            .join(prior_df, "user_id")
        )
        late_df = materialize(
            first_ids_df.where("first_id < last_id").select("user_id", "first_id")
        )
        if not late_df.isEmpty():
            scored_df = predictions_table.read(
                matching=late_df.select("user_id"), before=batch_number
            )
            stale_df = materialize(
                lookup_join(scored_df, late_df, "user_id")
                .where("event_id > first_id")
                .select(residuals_df.columns)
            )
            prior_df = materialize(aggregate_by_user(prior_df, to_deltas(stale_df, -1)))
            residuals_df = residuals_df.union(stale_df)

        running_df = with_running_totals(
            residuals_df,
            ["event_id"],
            ["user_id"],
            n_so_far="1",
            total_so_far="residual",
        )
        n_before = "(coalesce(n, 0) + n_so_far - 1)"
        user_effect = f"try_divide(coalesce(total, 0) + total_so_far - residual, {n_before} + {double(lam)})"
        pred_cols = named_exprs(
            n_before=n_before, pred=f"rating - residual + coalesce({user_effect}, 0)"
        )
        predictions_table.upsert(
            lookup_join(running_df, prior_df, "user_id", origin=residuals_df).select(
                *residuals_df.columns, *pred_cols
            ),
            batch_number,
        )

    if not store.has(history_table.name):
        history_table.upsert(
            aggregate_by_user(
                to_deltas(
                    compute_residuals(
                        ratings_df.withColumn("event_id", expr("bigint(NULL)"))
                    ),
                    1,
                )
            ),
            number=0,
        )
    FeedSource(spark, data_dir, **delivery).run(
        store, predictions_table.name, predict_and_update, is_in_rating_range()
    )
    return predictions_table.read().drop("residual")


def stream_weekly_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    **delivery: Any,
) -> DataFrame:
    """Score each incoming rating with a movie and user effects model fitted on all data received before its week.

    A week's model is fitted when its first event is delivered, and refitted if an event from an earlier
    week is delivered later. A model is used only after it has been fully saved. Writes
    ``weekly_predictions``, ``models/<monday>`` and the historical ratings' ``movie_totals``.
    """
    store = Store(spark, output).resume(lam=float(lam))
    ratings_df = read_valid_ratings(spark, data_dir)
    per_movie_df = ratings_df.groupBy("movie_id").agg(
        *named_exprs(n="count(*)", total="sum(rating)")
    )
    movie_totals_df = store.stage("movie_totals", lambda: per_movie_df)
    predictions_table = KeyedTable(
        store,
        "weekly_predictions",
        WEEKLY_PREDICTIONS_SCHEMA,
        ["model_week", "event_id"],
    )

    def refit_and_score(events_df: DataFrame, batch_number: int) -> None:
        events_df = events_df.select(
            "event_id",
            *USER_MOVIE_KEY,
            "rating",
            utc_week("received_at").alias("model_week"),
        )
        # Collects only one date per calendar week in the micro-batch.
        batch_weeks = {
            str(row.model_week)
            for row in events_df.select("model_week").distinct().collect()
        }
        if not batch_weeks:
            return
        known_weeks = next(
            (
                set(version.info["weeks"])
                for version in store.newest_first("weeks")
                if version.number < batch_number
            ),
            set(),
        )
        store.publish(
            "weeks",
            {},
            {"weeks": sorted(known_weeks | batch_weeks)},
            number=batch_number,
        )
        weeks_to_fit = sorted(
            week
            for week in known_weeks | batch_weeks
            if week > min(batch_weeks) or week not in known_weeks
        )
        all_events_df = (
            predictions_table.read(before=batch_number)
            .select(events_df.columns)
            .union(events_df)
        )
        for weeks in batched(weeks_to_fit, WEEKS_PER_PASS):
            fitted_models = _fit_weekly_models(
                ratings_df, movie_totals_df, all_events_df, weeks, lam
            ).items()
            run_concurrently(
                spark,
                lambda item: item[1].save(store, f"models/{item[0]}", batch_number),
                fitted_models,
            )

        if weeks_to_rescore := [
            (date.fromisoformat(week),) for week in weeks_to_fit if week in known_weeks
        ]:
            stale_df = predictions_table.read(
                matching=create_small_df(spark, weeks_to_rescore, "model_week date"),
                before=batch_number,
            )
            events_df = materialize(events_df.union(stale_df.select(events_df.columns)))
        models = {
            week: EffectsModel.load(store.latest(f"models/{week}"))
            for week in batch_weeks.union(weeks_to_fit)
        }
        predictions_table.upsert(_score_by_week(events_df, models), batch_number)

    FeedSource(spark, data_dir, **delivery).run(
        store, predictions_table.name, refit_and_score, is_in_rating_range()
    )
    return predictions_table.read().drop(*USER_MOVIE_KEY)


def _fit_weekly_models(
    ratings_df: DataFrame,
    movie_totals_df: DataFrame,
    events_df: DataFrame,
    weeks: Sequence[str],
    lam: float,
) -> dict[str, EffectsModel]:
    """Fit one model per week in a single pass over the ratings, reusing their precomputed ``movie_totals_df``."""
    train_filters = [f"coalesce(model_week < DATE '{week}', true)" for week in weeks]
    week_indices = range(len(weeks))

    def aggregate_per_week(
        df: DataFrame, key: str, count_expr: str, value_exprs: Sequence[str]
    ) -> DataFrame:
        counts = {
            f"n_{i}": f"sum(if({train_filters[i]}, {count_expr}, NULL))"
            for i in week_indices
        }
        sums = {
            f"sum_{i}": f"sum(if({train_filters[i]}, {value_exprs[i]}, NULL))"
            for i in week_indices
        }
        return df.groupBy(key).agg(*named_exprs(**counts, **sums))

    combined_df = movie_totals_df.unionByName(
        events_df.selectExpr("*", "1L AS n", "rating AS total"),
        allowMissingColumns=True,
    )
    movie_stats_df, metrics = materialize_with_metrics(
        aggregate_per_week(combined_df, "movie_id", "n", ["total"] * len(weeks)),
        **{f"mu_{i}": f"sum(sum_{i}) / sum(n_{i})" for i in week_indices},
        **{f"rows_{i}": f"coalesce(sum(n_{i}), 0)" for i in week_indices},
    )
    means = [double(metrics[f"mu_{i}"]) for i in week_indices]
    b_m = [
        f"(sum_{i} - n_{i} * {means[i]}) / (n_{i} + {double(lam)})"
        for i in week_indices
    ]
    all_ratings_df = ratings_df.unionByName(events_df, allowMissingColumns=True)
    movie_effects_df = materialize(
        movie_stats_df.select(
            "movie_id", *named_exprs(**{f"b_{i}": b_m[i] for i in week_indices})
        )
    )
    num_partitions = (
        None
        if fits_broadcast(movie_effects_df)
        else estimate_partition_count(all_ratings_df)
    )
    joined_df = lookup_join(
        all_ratings_df, movie_effects_df, "movie_id", tasks=num_partitions
    )
    if num_partitions:
        # The join spreads each user's rows across partitions, so without repartitioning every task would hold per-week aggregates for most users.
        joined_df = repartition_with_salt(
            joined_df, "user_id", all_ratings_df, num_partitions
        )
    user_stats_df = materialize(
        aggregate_per_week(
            joined_df,
            "user_id",
            "1L",
            [f"rating - {means[i]} - b_{i}" for i in week_indices],
        )
    )

    def build_model(i: int) -> EffectsModel:
        movie_cols = named_exprs(n_m=f"n_{i}", sum_m=f"sum_{i}", b_m=b_m[i])
        user_cols = named_exprs(n_u=f"n_{i}", b_u=f"sum_{i} / (n_{i} + {double(lam)})")
        tables = {
            MOVIE.name: movie_stats_df.where(f"n_{i} > 0").select(
                "movie_id", *movie_cols
            ),
            USER.name: user_stats_df.where(f"n_{i} > 0").select("user_id", *user_cols),
        }
        penalties = [make_variant(lam, MOVIE_AND_USER)]
        return EffectsModel(
            metrics[f"mu_{i}"], metrics[f"rows_{i}"], penalties, MOVIE_AND_USER, tables
        )

    return {week: build_model(i) for i, week in enumerate(weeks)}


def _score_by_week(
    events_df: DataFrame, models: Mapping[str, EffectsModel]
) -> DataFrame:
    """Add ``n_train`` and ``pred`` using the model for each event's week."""
    model_stats = [
        (date.fromisoformat(week), model.n_train, model.mu)
        for week, model in models.items()
    ]
    model_stats_df = create_small_df(
        events_df.sparkSession,
        model_stats,
        "model_week date, n_train bigint, mu double",
    )
    joined_df = lookup_join(events_df, model_stats_df, "model_week")
    for effect in MOVIE_AND_USER:
        effect_dfs = (
            model.tables[effect.name].selectExpr(
                f"DATE '{week}' AS model_week", effect.key, effect.column
            )
            for week, model in models.items()
        )
        joined_df = lookup_join(
            joined_df,
            reduce(DataFrame.union, effect_dfs),
            ["model_week", effect.key],
            origin=events_df,
        )
    return joined_df.selectExpr(
        *events_df.columns,
        "n_train",
        "mu + coalesce(b_m, 0) + coalesce(b_u, 0) AS pred",
    )
