"""A Parquet table with one row per key, partitioned by key bucket so that an upsert merges only affected buckets."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, max_by, pmod

from halfstar.operators.joins import (
    estimate_partition_count,
    get_hot_keys,
    is_auto_broadcastable,
)
from halfstar.operators.key_filter import split_by_bloom_filter
from halfstar.operators.ranking import top_k
from halfstar.session import get_shuffle_partitions
from halfstar.storage import files
from halfstar.storage.scratch import materialize_with_metrics, scratch_scope
from halfstar.storage.store import ROWS, Store, Version, create_small_df

DELETED = "deleted"
BUCKET = "bucket"
PENDING = "pending"
# Number of recent versions to retain for replays and in-flight readers.
KEPT_VERSIONS = 4
# Compact buckets once they average more than this many files beyond what their data needs at SMALLEST_FILE_BYTES each.
SPARE_FILES = 8
SMALLEST_FILE_BYTES = 4 << 20
# Defer merging changes into large buckets until they reach this fraction of the bytes the merge would rewrite.
PENDING_SHARE = 1 / 3


@dataclass(frozen=True)
class KeyedTable:
    """Versioned table in which each version stores the buckets its upsert rewrote and references all the others.

    The bucket count is the shuffle partition count of the session that first writes the table. The first
    key selects a short range of buckets and the other keys select one within it. Reads for a single day or
    user can therefore prune buckets, without all of its rows skewing into one. Keys must not be null.

    To avoid rewriting a large table for a few scattered changes, these are kept *pending* (merge-on-read):
    the version stores only the new and previously pending changes, which are applied at read time.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str]
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot preceding version ``before``, which must be recent.

        :param matching: key values to filter by, as a subset of the key columns that includes the first.
            Only matching rows are returned, and only their buckets are scanned.
        """
        versions = self.store.newest_first(self.name)
        version = next(
            (
                version
                for version in versions
                if before is None or version.number < before
            ),
            None,
        )
        if version is None:
            return create_small_df(self.store.spark, [], self.schema)
        pending_df = self._pending(version)
        if matching is None:
            rows = self._rows(version, range(version.info["buckets"]))
            if pending_df is None:
                return rows
            rows, unchanged_df = split_by_bloom_filter(
                rows, pending_df.select(*self.keys), version.info[PENDING]
            )
            return self._applied(pending_df, rows).unionByName(unchanged_df)
        bucket_counts = dict(
            self._bucketed(matching, version.info["buckets"])
            .groupBy(BUCKET)
            .count()
            .collect()
        )
        rows = self._rows(version, bucket_counts)
        num_keys = sum(bucket_counts.values())
        if not is_auto_broadcastable(rows):
            rows, _ = split_by_bloom_filter(rows, matching, num_keys)
        if pending_df is not None:
            rows = self._applied(
                split_by_bloom_filter(pending_df, matching, num_keys)[0], rows
            )
        return rows.join(matching.distinct(), matching.columns, "left_semi").select(
            rows.columns
        )

    def start_from(
        self, candidates_df: DataFrame, order: Sequence[Column | str]
    ) -> None:
        """Initialize version 0 with the first candidate per key by ``order``. Do nothing if the table exists.

        Large inputs are ranked and bucketed in a single shuffle. The input is scanned several times.
        """
        if self.store.has(self.name):
            return
        spark = self.store.spark
        num_partitions = estimate_partition_count(candidates_df)
        if (
            not num_partitions
            or get_hot_keys(candidates_df, self.keys[:1]) is not None
            or candidates_df.isEmpty()
        ):
            self.upsert(
                top_k(candidates_df, self.keys, order, 1).drop("rank"), number=0
            )
            return
        num_buckets = get_shuffle_partitions(spark)
        salt = pmod(
            F.hash(self.keys[0]), lit(math.ceil(2 * num_partitions / num_buckets))
        )
        partitioned_df = (
            self._bucketed(candidates_df, num_buckets)
            .withColumn("_piece", salt)
            .repartition(num_partitions, BUCKET, "_piece")
        )
        rows = top_k(partitioned_df, [BUCKET, "_piece", *self.keys], order, 1)
        rows = rows.to(
            create_small_df(spark, [], f"{self.schema}, {BUCKET} int").schema
        )
        self._publish(rows, num_buckets, dict.fromkeys(range(num_buckets)), 0)

    def upsert(self, rows: DataFrame, number: int | None = None) -> None:
        """Insert or replace ``rows``, which must be unique by key. Rows with ``deleted`` set to true delete their key.

        Nothing is published if ``rows`` is empty or ``number`` is not greater than the latest version number.
        """
        spark = self.store.spark
        latest = next(self.store.newest_first(self.name), None)
        if latest and number is not None and number <= latest.number:
            return
        num_buckets = (
            latest.info["buckets"] if latest else get_shuffle_partitions(spark)
        )
        changes_df = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, lit(False))
        )
        changes_df = changes_df.to(
            create_small_df(spark, [], f"{self.schema}, {DELETED} boolean").schema
        )
        with scratch_scope(spark):
            changes_df, affected_buckets, num_changes = _stage_changes(
                self._bucketed(changes_df, num_buckets)
            )
            if not affected_buckets:
                return
            rewrite_bytes = (
                files.estimate_size_bytes(self._rows(latest, affected_buckets))
                if latest
                else 0
            )
            if latest and (pending_df := self._pending(latest)) is not None:
                changes_df, affected_buckets, num_changes = _stage_changes(
                    changes_df.unionByName(
                        pending_df.join(changes_df, list(self.keys), "anti")
                    )
                )
            if (
                rewrite_bytes > SMALLEST_FILE_BYTES
                and files.estimate_size_bytes(changes_df)
                < PENDING_SHARE * rewrite_bytes
            ):
                info = {
                    "buckets": num_buckets,
                    "folders": self._folders(latest),
                    PENDING: num_changes,
                }
                self._written.add(
                    self._folder(
                        self.store.publish(
                            self.name, {PENDING: changes_df}, info, number=number
                        )
                    )
                )
                self._remove_superseded()
                return
            unchanged_df = None
            if latest:
                existing_df = self._rows(latest, affected_buckets)
                if not is_auto_broadcastable(existing_df) and not _needs_compaction(
                    existing_df, len(affected_buckets)
                ):
                    # Rows excluded by the Bloom filter are unchanged and already bucketed, so copy them without a shuffle.
                    existing_df, unchanged_df = split_by_bloom_filter(
                        existing_df, changes_df.select(*self.keys), num_changes
                    )
                # ``deleted`` is non-null only for changes, so max_by gives them precedence over existing rows.
                combined_df = changes_df.unionByName(
                    self._bucketed(existing_df, num_buckets), True
                )
                value_columns = (
                    column for column in combined_df.columns if column not in self.keys
                )
                changes_df = combined_df.groupBy(*self.keys).agg(
                    *(max_by(c, isnotnull(DELETED)).alias(c) for c in value_columns)
                )
            merged_df = (
                changes_df.where(f"{DELETED} IS NOT TRUE")
                .drop(DELETED)
                .hint("rebalance", BUCKET)
            )
            if unchanged_df is not None:
                merged_df = merged_df.unionByName(
                    self._bucketed(unchanged_df, num_buckets)
                )
            self._publish(
                merged_df,
                num_buckets,
                (self._folders(latest) if latest else {})
                | dict.fromkeys(affected_buckets),
                number,
            )
        self._remove_superseded()

    def _pending(self, version: Version) -> DataFrame | None:
        return version.table(PENDING) if PENDING in version.info else None

    def _applied(self, changes_df: DataFrame, rows: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes_df, list(self.keys), "anti").select(
            rows.columns
        )
        return unchanged_df.union(
            changes_df.where(f"{DELETED} IS NOT TRUE").select(rows.columns)
        )

    def _publish(
        self,
        rows: DataFrame,
        count: int,
        folders: dict[int, str | None],
        number: int | None,
    ) -> None:
        info = {"buckets": count, "folders": folders}
        version = self.store.publish(
            self.name, {ROWS: rows}, info, number=number, partition_by=BUCKET
        )
        self._written.add(self._folder(version))

    @property
    def _root(self) -> str:
        return f"{self.store.root}/{self.name}/"

    def _folder(self, version: Version) -> str:
        return version.path.removeprefix(self._root)

    def _folders(self, version: Version) -> dict[int, str]:
        """Map each bucket to its directory as of ``version``. A null manifest entry means the version's own directory."""
        return {
            int(bucket): folder or self._folder(version)
            for bucket, folder in version.info["folders"].items()
        }

    def _rows(self, version: Version, buckets: Iterable[int]) -> DataFrame:
        spark = self.store.spark
        folders = self._folders(version)
        parent_dirs = {
            f"{BUCKET}={bucket}": f"{self._root}{folders[bucket]}/{ROWS}"
            for bucket in buckets
            if bucket in folders
        }
        # A bucket whose rows have all been deleted has no partition directory.
        existing_partitions = {
            parent: set(files.names_in(spark, parent))
            for parent in set(parent_dirs.values())
        }
        paths = [
            f"{parent}/{name}"
            for name, parent in parent_dirs.items()
            if name in existing_partitions[parent]
        ]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self.schema)
        )

    def _bucketed(self, rows: DataFrame, count: int) -> DataFrame:
        """Add the bucket column. If a key column is missing, explode each row into all of its candidate buckets."""
        first_key, *other_keys = (f"string({key})" for key in self.keys)
        range_size = math.isqrt(count) if other_keys else 1
        hashed_offset = (
            f"pmod(hash({', '.join([first_key, *other_keys])}), {range_size})"
        )
        all_offsets = f"explode(sequence(0, {range_size - 1}))"
        offset_sql = (
            hashed_offset if set(self.keys) <= set(rows.columns) else all_offsets
        )
        bucket = expr(
            f"int((pmod(xxhash64({first_key}), {count}) + {BUCKET}) % {count})"
        )
        return rows.withColumn(BUCKET, expr(offset_sql)).withColumn(BUCKET, bucket)

    def _remove_superseded(self) -> None:
        """Delete versions written by this instance that are neither retained nor referenced by a retained version."""
        if len(self._written) > KEPT_VERSIONS:
            retained = islice(self.store.newest_first(self.name), KEPT_VERSIONS)
            referenced = {
                folder
                for version in retained
                for folder in [self._folder(version), *self._folders(version).values()]
            }
            for folder in self._written - referenced:
                filesystem, hadoop_path = files.resolve_filesystem(
                    self.store.spark, f"{self._root}{folder}"
                )
                filesystem.delete(hadoop_path, True)
            self._written.intersection_update(referenced)


def _stage_changes(changes_df: DataFrame) -> tuple[DataFrame, list[int], int]:
    """Materialize the changes and return them with their affected buckets and row count."""
    changes_df, metrics = materialize_with_metrics(
        changes_df, touched=f"to_json(collect_set({BUCKET}))", rows="count(*)"
    )
    return changes_df, json.loads(metrics["touched"]), metrics["rows"]


def _needs_compaction(rows: DataFrame, buckets: int) -> bool:
    return (
        len(rows.inputFiles())
        > SPARE_FILES * buckets + files.estimate_size_bytes(rows) // SMALLEST_FILE_BYTES
    )
