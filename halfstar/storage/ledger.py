"""Event deduplication that tracks processed IDs in append-only Parquet rather than in streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from halfstar.functions.times import utc_date
from halfstar.storage import files
from halfstar.storage.scratch import materialize
from halfstar.storage.store import Store

# IDs are assigned on receipt, so bucketing by ID range limits a batch to a few of that day's buckets.
BUCKETS_PER_DAY, IDS_PER_RUN = 16, 4096
PARTITION = ["day", "bucket"]


class EventDeduplicator:
    """Deduplicates events across batches, no matter how late they arrive.

    Duplicates of an event share the same ``received_at``, so IDs are partitioned by receipt date and
    bucket. Each batch lists and reads only the partitions that its own IDs map to.
    """

    def __init__(self, store: Store, name: str) -> None:
        self._spark = store.spark
        self._folder = f"{store.root}/{name}"

    def unseen(self, deliveries_df: DataFrame, before: int | None = None) -> DataFrame:
        """Materialize and return the deduplicated events not yet recorded, or not recorded before batch ``before``."""
        events_df = materialize(deliveries_df.dropDuplicates(["event_id"]), self._spark)
        if not (paths := self._partitions_of(events_df)):
            return events_df
        seen_df = self._spark.read.schema("event_id bigint, number bigint").parquet(
            *paths
        )
        seen_df = seen_df if before is None else seen_df.where(col("number") < before)
        return materialize(events_df.join(seen_df, "event_id", "left_anti"))

    def record(self, events_df: DataFrame, number: int) -> None:
        """Record a batch's event IDs. A full or partial replay with the same ``number`` does not affect deduplication."""
        entries_df = (
            _to_dedup_keys(events_df)
            .selectExpr("*", f"{number}L AS number")
            .hint("rebalance", *PARTITION)
        )
        entries_df.write.parquet(self._folder, mode="append", partitionBy=PARTITION)

    def _partitions_of(self, events_df: DataFrame) -> list[str]:
        if not files.exists(self._spark, self._folder):
            return []
        partitions = _to_dedup_keys(events_df).select(PARTITION).distinct().collect()
        paths = (
            f"{self._folder}/day={day}/bucket={bucket}" for day, bucket in partitions
        )
        return [path for path in paths if files.exists(self._spark, path)]


def _to_dedup_keys(events_df: DataFrame) -> DataFrame:
    bucket = expr(f"pmod(hash(event_id div {IDS_PER_RUN}), {BUCKETS_PER_DAY})")
    return events_df.select(
        "event_id",
        utc_date("received_at").cast("string").alias("day"),
        bucket.alias("bucket"),
    )
