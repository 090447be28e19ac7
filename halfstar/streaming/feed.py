"""Read the rating feed as a deduplicated event stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources.tables import SCHEMAS, table_path
from halfstar.storage.ledger import EventDeduplicator
from halfstar.storage.scratch import scratch_scope
from halfstar.storage.store import Store

FEED_TABLE = "rating_feed"


@dataclass(frozen=True)
class FeedSource:
    """Streaming file source for a data directory's rating feed, which receives new Parquet files over time.

    :param files_per_batch: maximum number of files per micro-batch; defaults to all available files.
    :param every: processing-time trigger interval, such as ``"1 minute"``. By default the query stops
        after processing all available files.
    """

    spark: SparkSession
    data_dir: str
    files_per_batch: int | None = None
    every: str | None = None

    def run(
        self,
        store: Store,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        predicate: Column | None = None,
    ) -> None:
        """Call ``process_batch`` on events matching ``predicate``, dropping duplicates however late they arrive.

        The streaming query is stateless: its checkpoint and the seen event IDs are kept in ``store`` under ``name``.

        :param process_batch: receives each micro-batch and its batch number, which starts at 1 because 0 is reserved
            for a table's initial state. A batch may be replayed after a restart, so writes must use that number
            to be idempotent.
        """
        deduplicator = EventDeduplicator(store, f"ledgers/{name}")

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_number = batch_id + 1
            with scratch_scope(self.spark):
                events_df = deduplicator.unseen(batch_df, before=batch_number)
                run_concurrently(
                    self.spark,
                    lambda handler: handler(events_df, batch_number),
                    [process_batch, deduplicator.record],
                )

        reader = self.spark.readStream.schema(SCHEMAS[FEED_TABLE])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The braces turn the path into a glob pattern, which, unlike a plain path, may also match a single file.
        stream_df = reader.parquet(table_path(self.data_dir, f"{{{FEED_TABLE}}}"))
        query = (
            (stream_df if predicate is None else stream_df.where(predicate))
            .writeStream.option(
                "checkpointLocation", f"{store.root}/_checkpoints/{name}"
            )
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .foreachBatch(on_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
