"""A sparse matrix stored twice, bucketed by each of its two keys, for iterative workloads.

Plain bucketing would send a movie with a third of all ratings to one task. A hot key that exceeds
a bucket's share is therefore *split* into slices, and cells are bucketed by key and slice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from halfstar.functions.expressions import named_exprs
from halfstar.operators.joins import (
    MOST_HOT_KEYS,
    fits_broadcast,
    repartition_with_salt,
)
from halfstar.session import run_concurrently, get_shuffle_partitions
from halfstar.storage.bucketed import BucketSpec
from halfstar.storage.scratch import new_scratch_path

SLICE_COLUMN = "slice"
# Slices can be much smaller than a task, because a stored matrix appends many batches to the same buckets.
MIN_SLICE_SIZE = 100


@dataclass(frozen=True)
class PartitionLayout:
    """The bucketing of cells by the integer ``key``. ``splits`` maps each hot key to its number of slices."""

    key: str
    buckets: int
    splits: Mapping[int, int] = field(default_factory=dict)

    @property
    def bucketing(self) -> BucketSpec:
        """The bucket spec for writing and reading the output of :meth:`sliced`."""
        return BucketSpec([self.key, SLICE_COLUMN], self.buckets)

    @property
    def is_split(self) -> Column:
        """Whether a row's key has multiple slices."""
        return expr(
            f"{self.key} IN ({', '.join(f'{key}L' for key in self.splits)})"
            if self.splits
            else "false"
        )

    @property
    def slices(self) -> Column:
        """The number of slices for a row's key."""
        slice_counts = expr(
            f"map({', '.join(f'{key}L, {count}' for key, count in self.splits.items())})"
        )
        return (
            when(self.is_split, slice_counts[col(self.key)]).otherwise(1)
            if self.splits
            else lit(1)
        )

    def fitted_to(self, cells: DataFrame, num_cells: int) -> PartitionLayout:
        """Return a layout that also splits the keys holding more than one bucket's share of ``cells``.

        Slice counts never decrease, so cells written with the previous layout remain valid in the new one.
        """
        slice_size = max(MIN_SLICE_SIZE, num_cells // self.buckets)
        if num_cells <= slice_size:
            return self
        hot_keys = (
            cells.groupBy(self.key)
            .count()
            .where(col("count") > slice_size)
            .orderBy(desc("count"))
        )
        hot_keys = hot_keys.limit(MOST_HOT_KEYS - len(self.splits)).collect()
        new_splits = {
            key: max(math.ceil(count / slice_size), self.splits.get(key, 1))
            for key, count in hot_keys
        }
        return replace(self, splits={**self.splits, **new_splits})

    def sliced(self, cells: DataFrame) -> DataFrame:
        """Assign each cell to a slice of its key. Hashing the partition id spreads even identical cells."""
        return cells.withColumn(
            SLICE_COLUMN,
            pmod(F.hash(*cells.columns, spark_partition_id()), self.slices),
        )


@dataclass(frozen=True)
class MatrixSide:
    """A stored copy of the cells, bucketed by one key."""

    layout: PartitionLayout
    cells: DataFrame

    def join(self, table: DataFrame) -> DataFrame:
        """Join a table of any size on this side's key without shuffling the cells."""
        key = self.layout.key
        if fits_broadcast(table):
            return self.cells.join(broadcast(table), key)
        replicated = table.withColumn(
            SLICE_COLUMN, explode(sequence(lit(0), self.layout.slices - 1))
        )
        return self.cells.join(replicated.hint("merge"), [key, SLICE_COLUMN])

    def sums(
        self, df: DataFrame, measures: Mapping[str, str], extra_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Sum SQL ``measures`` per key over ``df``, which is the cells or a join of them. Only split keys are shuffled."""
        keys = [self.layout.key, *extra_keys]
        is_split = self.layout.is_split
        unsplit = (
            df.where(~is_split)
            .groupBy(*keys, SLICE_COLUMN)
            .agg(*_sum_columns(measures))
            .drop(SLICE_COLUMN)
        )
        return (
            unsplit.union(df.where(is_split).groupBy(keys).agg(*_sum_columns(measures)))
            if self.layout.splits
            else unsplit
        )


@dataclass(frozen=True)
class SparseMatrix:
    """Two :class:`MatrixSide` copies of the same cells, indexed by key column name."""

    sides: Mapping[str, MatrixSide]

    @staticmethod
    def in_scratch(
        cells: DataFrame, keys: Sequence[str], num_cells: int
    ) -> SparseMatrix:
        """Write ``cells`` to scratch storage, bucketed once by each of the two ``keys``."""
        spark = cells.sparkSession

        def write_side(key: str) -> MatrixSide:
            layout = PartitionLayout(key, get_shuffle_partitions(spark)).fitted_to(
                cells, num_cells
            )
            path = new_scratch_path(spark)
            sliced = layout.sliced(cells)
            layout.bucketing.write(sliced, path)
            return MatrixSide(layout, layout.bucketing.read(spark, sliced.schema, path))

        return SparseMatrix(
            dict(zip(keys, run_concurrently(spark, write_side, keys), strict=True))
        )

    def sums(
        self, key: str, measures: Mapping[str, str], table: DataFrame | None = None
    ) -> DataFrame:
        """Sum SQL ``measures`` per ``key``. They may reference columns of ``table``, which is joined on the other key.

        If the table can be broadcast, only the partial sums of split keys are shuffled. Otherwise it is joined with
        the copy bucketed by its key, followed by one shuffle of the partial sums or the cells, whichever is narrower.
        """
        key_side, (other_side,) = self.sides[key], (
            side for name, side in self.sides.items() if name != key
        )
        if table is None:
            return key_side.sums(key_side.cells, measures)
        if fits_broadcast(table):
            return key_side.sums(
                key_side.cells.join(broadcast(table), other_side.layout.key), measures
            )
        joined = other_side.join(table).drop(SLICE_COLUMN)
        if len(measures) > len(joined.columns):
            joined = repartition_with_salt(joined, key, origin=other_side.cells)
        return joined.groupBy(key).agg(*_sum_columns(measures))


def _sum_columns(measures: Mapping[str, str]) -> list[Column]:
    return named_exprs(**{name: f"sum({sql})" for name, sql in measures.items()})
