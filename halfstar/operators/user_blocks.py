"""Ratings partitioned into blocks by user, for computations that alternate between movies and users.

Joining the ratings on ``movie_id`` and then on ``user_id`` shuffles them twice, along with every joined
column. Block partitioning avoids both shuffles: each movie row is sent once to every block that has a
rating for it, and per-user results stay local to the task. A user with too many ratings for one task
is *split* (salted) across blocks, and that user's sums are pre-aggregated in a separate pass.
"""

from __future__ import annotations

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from halfstar.functions.expressions import named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.joins import get_hot_keys
from halfstar.session import get_rows_per_task
from halfstar.storage.bucketed import BucketSpec
from halfstar.storage.scratch import materialize, releasing_shuffles, new_scratch_path

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_COLUMN = "user_block"
# Array cells are far cheaper than Spark rows, so by default a block holds this multiple of the rows-per-task target.
CELLS_PER_ROW = 20


@dataclass(frozen=True)
class Block:
    """One task's slice of the rating matrix, in columnar form.

    ``cells`` maps column names to arrays. ``user`` and ``movie`` hold each cell's index into ``users`` and ``movies``.
    ``split`` holds each user's index among the split users, or -1 if the user is not split.
    ``at_home`` flags the users whose home block this is; every user has exactly one.
    """

    label: int
    cells: Mapping[str, np.ndarray]
    user: np.ndarray
    movie: np.ndarray
    users: pa.Array
    movies: pa.Table
    split: np.ndarray
    at_home: np.ndarray

    def where(self, selector: np.ndarray) -> Block:
        """Filter the cells by a boolean mask or an index array. User and movie indices are unchanged."""
        cells = {name: values[selector] for name, values in self.cells.items()}
        return replace(
            self, cells=cells, user=self.user[selector], movie=self.movie[selector]
        )

    def identified(self) -> Block:
        """Drop cells with a null user or movie ID, as inner joins on both keys would."""
        valid_users, valid_movies = (
            np.asarray(ids.is_valid()) for ids in (self.users, self.movies["movie_id"])
        )
        return (
            self
            if valid_users.all() and valid_movies.all()
            else self.where(valid_users[self.user] & valid_movies[self.movie])
        )

    def of_movies(self, column: str) -> np.ndarray:
        """Return a numeric column of ``movies`` as an array, with NaN for nulls."""
        return self.movies[column].to_numpy()

    def per_user(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-cell ``values`` by user, or count the cells if no values are given."""
        return np.bincount(self.user, values, len(self.users)).astype(float, copy=False)

    def per_movie(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-cell ``values`` by movie, or count the cells if no values are given."""
        return np.bincount(self.movie, values, len(self.movies)).astype(
            float, copy=False
        )


# Returns arrays of per-user sums over a block's cells. The arrays must be in the same order for every block.
UserSumsFn = Callable[[Block], Iterable[np.ndarray]]


class Blocks(ABC):
    """Base class for stored ``cells`` that are processed one :class:`Block` per task.

    ``homes`` maps each split user to the label of their home block.
    """

    cells: DataFrame
    homes: Mapping[int, int]

    @abstractmethod
    def map(
        self, movies: Any, kernel: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block and its subset of ``movies``, returning rows with the given ``schema``."""

    def map_with_sums(
        self,
        movies: Any,
        sums_fn: UserSumsFn,
        kernel: Callable[[Block, Iterator[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass the kernel an iterator of the ``sums_fn`` results, totalled across blocks."""
        totals = self.split_totals(movies, sums_fn)
        return self.map(
            movies,
            lambda block: kernel(
                block, apply_split_user_totals(sums_fn(block), block.split, totals)
            ),
            schema,
        )

    def split_totals(self, movies: Any, sums_fn: UserSumsFn) -> np.ndarray | None:
        """Aggregate the split users' sums across blocks, or return None if no user is split.

        The result has one row per sum and one column per split user, so its width is bounded by the number of hot keys.
        """

        def compute_partial_sums(block: Block) -> pa.Table:
            is_split = block.split >= 0
            values = [
                user_sums[is_split]
                for user_sums in sums_fn(block.where(is_split[block.user]))
            ]
            sum_idx = np.repeat(np.arange(len(values)), is_split.sum())
            split_idx = np.tile(block.split[is_split], len(values))
            return pa.table(
                {
                    "place": sum_idx,
                    "split": split_idx.astype(np.int64),
                    "value": np.ravel(values),
                }
            )

        if not self.homes:
            return None
        grouped = self.map(
            movies, compute_partial_sums, "place bigint, split bigint, value double"
        ).groupBy("place", "split")
        with releasing_shuffles(self.cells.sparkSession):
            sum_idx, split_idx, sums = (
                column.to_numpy()
                for column in grouped.agg(*named_exprs(v="sum(value)"))
                .toArrow()
                .columns
            )
        totals = np.zeros((sum_idx.max(initial=0) + 1, len(self.homes)))
        totals[sum_idx, split_idx] = sums
        return totals


@dataclass(frozen=True)
class UserBlocks(Blocks):
    """Ratings bucketed by user block, with a routing table (``routes``) from each movie to its blocks."""

    cells: DataFrame
    routes: DataFrame
    homes: Mapping[int, int]

    @staticmethod
    def in_scratch(df: DataFrame, cells_per_row: int = CELLS_PER_ROW) -> UserBlocks:
        """Write ``df`` to scratch storage, bucketed by user block.

        ``df`` must consist of ``user_id``, ``movie_id`` and numeric columns. It is scanned up to three times.
        """
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession)
        num_blocks = compute_block_count(spark, df.count(), cells_per_row)
        labelled, split_users = assign_user_blocks(df, num_blocks)

        bucket_spec = BucketSpec([BLOCK_COLUMN], num_blocks)
        with releasing_shuffles(spark):
            bucket_spec.write(labelled, path)
        cells = bucket_spec.read(spark, labelled.schema, path)
        block_movies = cells.select(BLOCK_COLUMN, "movie_id").distinct()
        routes = materialize(
            block_movies.groupBy("movie_id").agg(
                collect_list(BLOCK_COLUMN).alias(BLOCK_COLUMN)
            )
        )
        home_blocks = (
            cells.where(col("user_id").isin(split_users))
            .groupBy("user_id")
            .min(BLOCK_COLUMN)
            .collect()
            if split_users
            else []
        )
        return UserBlocks(cells, routes, dict(home_blocks))

    def map(
        self, movies: DataFrame, kernel: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block, returning rows with the given ``schema``. ``movies`` must be unique on ``movie_id``."""
        home_blocks = self.homes
        routed_movies = self.routes.join(movies, "movie_id", "left").withColumn(
            BLOCK_COLUMN, explode(BLOCK_COLUMN)
        )
        cogrouped = self.cells.groupBy(BLOCK_COLUMN).cogroup(
            routed_movies.groupBy(BLOCK_COLUMN)
        )
        return cogrouped.applyInArrow(
            lambda cells, block_movies: kernel(
                _build_block(cells, block_movies, home_blocks)
            ),
            schema,
        )


def apply_split_user_totals(
    sums: Iterable[np.ndarray], split_idx: np.ndarray, totals: np.ndarray | None
) -> Iterator[np.ndarray]:
    """Yield each array in ``sums``, overwriting the split users' partial sums with their :meth:`Blocks.split_totals`."""
    user_idx = np.flatnonzero(split_idx >= 0)
    for sum_idx, values in enumerate(sums):
        if len(user_idx):
            values[user_idx] = totals[sum_idx, split_idx[user_idx]]
        yield values


def compute_block_count(spark: SparkSession, num_cells: int, cells_per_row: int) -> int:
    """Return the number of blocks needed to bound the block size and, given enough cells, to use all cores."""
    num_tasks = num_cells / get_rows_per_task(spark)
    return math.ceil(
        max(
            num_tasks / cells_per_row,
            min(num_tasks, spark.sparkContext.defaultParallelism),
            1,
        )
    )


def assign_user_blocks(
    df: DataFrame, num_blocks: int, salt: Column | None = None
) -> tuple[DataFrame, list[int]]:
    """Return ``df`` with a block label column, and the IDs of the split users, whose rows are distributed by ``salt``."""
    hot_keys = get_hot_keys(df, ["user_id"]) if num_blocks > 1 else None
    split_users = (
        [] if hot_keys is None else [row.user_id for row in hot_keys.collect()]
    )
    if salt is None:
        # Include the partition ID so that even duplicate rows can be spread across blocks.
        salt = F.hash(*df.columns, spark_partition_id())
    block_idx = pmod(
        xxhash64("user_id", when(col("user_id").isin(split_users), salt)),
        lit(num_blocks),
    ).cast("int")
    labels = ", ".join(map(str, find_bucket_labels(df.sparkSession, num_blocks)))
    return df.withColumn(BLOCK_COLUMN, expr(f"array({labels})")[block_idx]), split_users


def find_bucket_labels(spark: SparkSession, num_buckets: int) -> Sequence[int]:
    """Find an integer label that hashes to each bucket, so that no task gets multiple blocks."""
    if num_buckets == 1:
        return [0]
    label_by_bucket = dict(
        spark.range(16 * num_buckets, numPartitions=1)
        .selectExpr(f"pmod(hash(int(id)), {num_buckets})", "id")
        .collect()
    )
    return [label_by_bucket.get(bucket, -1 - bucket) for bucket in range(num_buckets)]


def _build_block(
    cells: pa.Table, movies: pa.Table, home_blocks: Mapping[int, int]
) -> Block:
    label = cells[BLOCK_COLUMN][0].as_py()
    users = cells["user_id"].combine_chunks().dictionary_encode("encode")
    movie_idx = pc.index_in(cells["movie_id"], movies["movie_id"].combine_chunks())
    split_idx = pc.index_in(
        users.dictionary, pa.array(list(home_blocks), users.dictionary.type)
    ).fill_null(-1)
    user_idx, movie_idx, split_idx = (
        indices.to_numpy().astype(np.int64)
        for indices in (users.indices, movie_idx, split_idx)
    )
    values = {
        name: cells[name].to_numpy()
        for name in cells.column_names
        if name not in (BLOCK_COLUMN, *USER_MOVIE_KEY)
    }
    is_home_block = np.array([*home_blocks.values(), label])[split_idx] == label
    return Block(
        label,
        values,
        user_idx,
        movie_idx,
        users.dictionary,
        movies,
        split_idx,
        is_home_block,
    )
