"""Jobs that incrementally update stored tables from batches of rating events."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnull, lit, when

from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY, is_in_rating_range
from halfstar.functions.times import is_valid_timestamp
from halfstar.models.effects import (
    DEFAULT_LAMBDA,
    MOVIE,
    MOVIE_AND_USER,
    USER,
    EffectsModel,
    fit_effects,
)
from halfstar.models.rating_matrix import RatingMatrix
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import top_k
from halfstar.sources.tables import read_valid_ratings, read_table, table_path
from halfstar.storage.files import fingerprint
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.ledger import EventDeduplicator
from halfstar.storage.scratch import materialize_and_cleanup, scratch_scope
from halfstar.storage.store import Store


def current_ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain the latest rating per user and movie by merging inserts, updates and deletes from the feed.

    The feed is merged in ``batches`` equal ranges of ``received_at``. Writes ``current_ratings`` and a
    ``merged_batches`` checkpoint (feed fingerprint and watermark), so that a rerun skips completed batches.
    """
    store = Store(spark, output)
    feed = read_table(spark, data_dir, "rating_feed")
    table = CurrentRatings(store)
    feed_fingerprint = fingerprint(spark, table_path(data_dir, "rating_feed"))
    table.start_from(read_table(spark, data_dir, "ratings"))
    first_micros, last_micros = feed.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    if first_micros is not None:
        interval = (last_micros - first_micros) // batches + 1
        if (
            store.has("merged_batches")
            and (checkpoint := store.latest("merged_batches").info)["files"]
            == feed_fingerprint
        ):
            first_micros = checkpoint["until"]
        for start in range(first_micros, last_micros + 1, interval):
            batch_filter = f"received_at >= timestamp_micros({start}) AND received_at < timestamp_micros({start + interval})"
            table.merge(feed.where(batch_filter))
            store.publish(
                "merged_batches",
                {},
                {"files": feed_fingerprint, "until": start + interval},
            )
    return table.read()


def fold_in_user_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Update the saved user effects with the feed's ratings, keeping the global mean and movie effects fixed.

    The ratings table is read only if ``output`` has no ``model`` yet. Writes ``model``, ``user_effects``,
    ``folded_events`` and a ledger of processed event ids.
    """
    store = Store(spark, output).resume(lam=float(lam))
    model = EffectsModel.once(
        store,
        lambda: fit_effects(
            read_valid_ratings(spark, data_dir), effects=MOVIE_AND_USER, lam=lam
        ),
    )
    user_effects = IncrementalUserEffects(store, model)
    user_effects.fold_in(read_table(spark, data_dir, "rating_feed"))
    return user_effects.read()


def rating_matrix_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = 3,
    buckets: int | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Persist the user-movie matrix for repeated fits, append the feed to it, and predict every rated pair.

    The ratings table is read only if ``output`` has no ``matrix`` yet. The feed is appended in ``batches``
    equal ranges of ``event_id``. Events accumulate per pair instead of overwriting it, and a rerun adds
    only new events.
    """
    matrix = RatingMatrix(Store(spark, output))
    feed = read_valid_ratings(spark, data_dir, "rating_feed")
    if not matrix.is_started:
        matrix.start_from(read_valid_ratings(spark, data_dir), buckets)
    min_id, max_id = feed.selectExpr("min(event_id)", "max(event_id)").first()
    if min_id is not None:
        ids_per_batch = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, ids_per_batch):
            matrix.add(
                feed.where(
                    col("event_id").between(
                        start, min(start + ids_per_batch - 1, max_id)
                    )
                )
            )
    return materialize_and_cleanup(spark, lambda: matrix.predict(matrix.fit(lam)))


class CurrentRatings:
    """A table of the latest rating for each user and movie.

    Conflicts are resolved by latest valid timestamp, then in favour of the feed, then by highest id.
    This ordering is independent of arrival order, so batches may be late, duplicated or out of order.
    A delete is stored as a tombstone (a null rating), so that an older rating cannot reappear.
    """

    SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, origin string, source_id bigint"

    def __init__(self, store: Store) -> None:
        self._table = KeyedTable(store, "current_ratings", self.SCHEMA, USER_MOVIE_KEY)

    def start_from(self, ratings: DataFrame) -> None:
        """Run the initial load from ``ratings``, unless the table is already initialized."""
        self._table.start_from(
            self._candidates(
                ratings.where(is_in_rating_range()), "ratings", "rating_id"
            ),
            self._by_recency(),
        )

    def merge(self, events: DataFrame) -> None:
        """Atomically upsert a batch of feed events, writing only the user-movie pairs that change."""
        incoming = self._candidates(
            events.where(is_in_rating_range() | isnull("rating")),
            "rating_feed",
            "event_id",
        )
        existing = self._table.read(matching=incoming.select(USER_MOVIE_KEY))
        candidates = existing.withColumn("is_new", lit(False)).unionByName(
            incoming.withColumn("is_new", lit(True))
        )
        latest = top_k(candidates, USER_MOVIE_KEY, [*self._by_recency(), "is_new"], 1)
        self._table.upsert(latest.where("is_new").drop("rank", "is_new"))

    def read(self) -> DataFrame:
        """Return the current ratings, excluding tombstones, with each row's source table as ``origin``."""
        return self._table.read().where("rating IS NOT NULL").drop("source_id")

    @staticmethod
    def _candidates(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return df.selectExpr(
            *USER_MOVIE_KEY,
            "rating",
            "ts",
            f"'{origin}' AS origin",
            f"{id_column} AS source_id",
        )

    @staticmethod
    def _by_recency() -> list[Column]:
        event_time = when(is_valid_timestamp(), col("ts")).otherwise(0)
        return [
            event_time.desc(),
            expr("origin = 'rating_feed'").desc(),
            desc("source_id"),
        ]


class IncrementalUserEffects:
    """A fitted model's user effects, updated incrementally from rating events.

    A user's residual sum can be recovered from the effect and its count, so the training data is never
    needed. Events are first deduplicated by id and written to a write-ahead log, then applied batch by
    batch. If a run fails between the two steps, the next call replays the pending batches.
    """

    SCHEMA = "user_id bigint, n bigint, n_new bigint, b_u double"

    def __init__(self, store: Store, model: EffectsModel) -> None:
        self._store = store
        self._model = model
        self._ledger = EventDeduplicator(store, "ledgers/user_effects")
        self._table = KeyedTable(store, "user_effects", self.SCHEMA, ["user_id"])
        self._table.upsert(
            model.effect_table(USER).selectExpr("user_id", "n", "0L AS n_new", "b_u"),
            number=0,
        )

    def fold_in(self, events: DataFrame) -> None:
        """Apply the events that have a valid rating and have not already been processed."""
        self._apply_records()
        with scratch_scope(self._store.spark):
            new_events = self._ledger.unseen(
                events.where(is_in_rating_range()).drop("ts")
            )
            if not new_events.isEmpty():
                joined = lookup_join(
                    new_events, self._model.tables[MOVIE.name], "movie_id"
                )
                residual_expr = f"{self._model.residual(effects=[MOVIE])} AS residual"
                self._store.write(
                    "folded_events",
                    joined.selectExpr(
                        "event_id", "received_at", "user_id", residual_expr
                    ),
                )
        self._apply_records()

    def read(self) -> DataFrame:
        """Return each user's rating count, effect and ``status`` (``kept``, ``updated`` or ``new``)."""
        status_expr = "CASE n_new WHEN 0 THEN 'kept' WHEN n THEN 'new' ELSE 'updated' END AS status"
        return self._table.read().selectExpr("user_id", "n", "b_u", status_expr)

    def _apply_records(self) -> None:
        current_version = next(
            (version.number for version in self._store.newest_first(self._table.name)),
            0,
        )
        pending_batches = takewhile(
            lambda batch: batch.number >= current_version,
            self._store.newest_first("folded_events"),
        )
        for batch in reversed(list(pending_batches)):
            self._ledger.record(batch.table(), batch.number + 1)
            self._table.upsert(self._updated(batch.table()), batch.number + 1)

    def _updated(self, events: DataFrame) -> DataFrame:
        lam = double(self._model.variants[0][USER.name])
        existing = self._table.read(matching=events.select("user_id"))
        partial_sums = existing.selectExpr(
            "user_id", "n", "n_new", f"b_u * (n + {lam}) AS residual"
        ).unionByName(
            events.selectExpr("user_id", "1L AS n", "1L AS n_new", "residual")
        )
        effect_expr = f"sum(residual) / (sum(n) + {lam})"
        return partial_sums.groupBy("user_id").agg(
            *named_exprs(n="sum(n)", n_new="sum(n_new)", b_u=effect_expr)
        )
