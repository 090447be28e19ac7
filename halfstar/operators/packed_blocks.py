"""User blocks and movie shards, each stored as one row, for models that alternate between user and movie updates.

Spark shuffles one compressed Arrow table per (block, shard) pair instead of one row per rating, which
minimizes sorting and spilling. Each shard has a routing table of the movies that each block needs, in order,
so movie ids are not sent with each exchange. The ratings are shuffled only once.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.functions.ratings import USER_MOVIE_KEY
from halfstar.operators.user_blocks import (
    BLOCK_COLUMN,
    Block,
    Blocks,
    compute_block_count,
    find_bucket_labels,
    assign_user_blocks,
)
from halfstar.session import get_rows_per_task
from halfstar.storage.bucketed import BucketSpec
from halfstar.storage.scratch import (
    materialize_with_metrics,
    releasing_shuffles,
    new_scratch_path,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_COLUMN = "movie_shard"
# Cells per block and movies per shard, as multiples of the rows-per-task setting.
# Larger blocks mean that each movie is sent to fewer of them.
CELLS_PER_ROW = 80
MOVIES_PER_ROW = 5
# Target number of rows per shuffle batch and of cells per processing chunk.
SHUFFLE_BATCH_ROWS = 1 << 20
CELLS_PER_CHUNK = 1 << 15

_BLOCK_SCHEMA = pa.schema(
    {
        BLOCK_COLUMN: pa.int32(),
        "cells": pa.binary(),
        "users": pa.binary(),
        "movies": pa.binary(),
    }
)
_SHARD_SCHEMA = pa.schema(
    {
        SHARD_COLUMN: pa.int32(),
        "movies": pa.binary(),
        "routes": pa.binary(),
        "figures": pa.string(),
    }
)
_MESSAGE_SCHEMA = pa.schema(
    {
        BLOCK_COLUMN: pa.int32(),
        SHARD_COLUMN: pa.int32(),
        "content": pa.binary(),
        "figures": pa.string(),
    }
)

# Named scalar statistics that a block or shard reports to the driver.
ScalarStats = Mapping[str, float]
# Returns a block's results for a slice of its movies, as flat arrays.
ReplyFn = Callable[[slice], Sequence[np.ndarray]]
# For each block, the indices of its movies within the shard and its results for them.
Replies = Iterable[tuple[np.ndarray, list[np.ndarray]]]


@dataclass(frozen=True)
class ShardedTable:
    """A table keyed by movie. ``rows`` holds one row per shard, and ``view`` is applied lazily on read."""

    rows: DataFrame
    key_type: str
    figures: Sequence[ScalarStats]
    view: Callable[[pa.Table], pa.Table]

    def total(self, name: str) -> float:
        """Sum a statistic that was reported while this table was built."""
        return math.fsum(stats.get(name, 0) for stats in self.figures)

    def revised(self, transform: Callable[[pa.Table], pa.Table]) -> ShardedTable:
        """Transform the columns without materializing the result. ``transform`` must preserve row order."""
        view = self.view
        return replace(self, view=lambda movies: transform(view(movies)))

    def select(self, *columns: str) -> ShardedTable:
        """Select the given columns."""
        return self.revised(lambda movies: movies.select(columns))

    def measure(self, stats_fn: Callable[[pa.Table], ScalarStats]) -> list[ScalarStats]:
        """Compute statistics for each shard and collect them to the driver."""
        stats_df = self._map(
            lambda movies: pa.table({"figures": [json.dumps(stats_fn(movies))]}),
            "figures string",
        )
        return [json.loads(row.figures) for row in stats_df.collect()]

    def table(self, **column_types: str) -> DataFrame:
        """Return one row per ``movie_id`` with the given columns and SQL types. NaN becomes null."""

        def select_columns(movies: pa.Table) -> pa.Table:
            values = {
                name: pa.array(movies[name].to_numpy(), from_pandas=True)
                for name in column_types
            }
            return pa.table({"movie_id": movies["movie_id"], **values})

        return self._map(
            select_columns,
            ", ".join(
                map(" ".join, {"movie_id": self.key_type, **column_types}.items())
            ),
        )

    def _map(self, kernel: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        view = self.view
        return _flat_map(
            self.rows.select("movies"),
            lambda shard: kernel(view(_deserialize_table(shard["movies"]))),
            schema,
        )


@dataclass(frozen=True)
class PackedBlocks(Blocks):
    """``count`` bucketed blocks of ``cells``, with their ``movies`` partitioned into ``shards``.

    ``homes`` maps each user who is split across blocks to their home block.
    """

    cells: DataFrame
    count: int
    movies: ShardedTable
    shards: Sequence[int]
    homes: Mapping[int, int]

    @staticmethod
    def in_scratch(
        df: DataFrame, cells_per_row: int = CELLS_PER_ROW, add_repeats: bool = False
    ) -> PackedBlocks:
        """Pack ``user_id``, ``movie_id`` and numeric columns into scratch storage. ``df`` is read up to three times.

        :param add_repeats: merge rows with the same user and movie into one cell by summing their values.
        """
        spark = df.sparkSession
        path = new_scratch_path(df.sparkSession)
        num_rows, num_movies = df.selectExpr(
            "count(*)", "approx_count_distinct(movie_id, 0.1)"
        ).first()
        num_blocks = compute_block_count(spark, num_rows, cells_per_row)
        num_cores = spark.sparkContext.defaultParallelism
        min_shards = math.ceil(num_movies / MOVIES_PER_ROW / get_rows_per_task(spark))
        shards = find_bucket_labels(spark, max(min_shards, min(num_blocks, num_cores)))
        labelled_df, split_users = assign_user_blocks(
            df, num_blocks, F.hash("movie_id") if add_repeats else None
        )

        def partition_by_block(cells: pa.Table) -> tuple[pa.Table, np.ndarray]:
            cells = (
                _sum_by_keys(cells, [BLOCK_COLUMN, *USER_MOVIE_KEY])
                if add_repeats
                else cells
            )
            return cells.drop_columns(BLOCK_COLUMN), cells[BLOCK_COLUMN].to_numpy()

        def build_block(parcels: pa.Table) -> pa.Table:
            cells = pa.concat_tables(
                map(_deserialize_table, parcels["content"].to_pylist())
            )
            return _pack_block(
                parcels[BLOCK_COLUMN][0].as_py(),
                _sum_by_keys(cells, USER_MOVIE_KEY) if add_repeats else cells,
                shards,
            )

        packed_df = _repartition_and_group(
            _pack_messages(labelled_df, BLOCK_COLUMN, partition_by_block),
            BLOCK_COLUMN,
            num_blocks,
        ).applyInArrow(build_block, _schema_to_ddl(_BLOCK_SCHEMA))
        bucket_spec = BucketSpec([BLOCK_COLUMN], num_blocks)
        with releasing_shuffles(spark):
            bucket_spec.write_in_place(packed_df, path)
        cells = bucket_spec.read(spark, packed_df.schema, path)
        requests_df = _flat_map(
            cells.select(BLOCK_COLUMN, "movies"),
            _build_movie_requests,
            _schema_to_ddl(_MESSAGE_SCHEMA),
        )
        shards_df = _repartition_and_group(
            requests_df, SHARD_COLUMN, len(shards)
        ).applyInArrow(_build_shard, _schema_to_ddl(_SHARD_SCHEMA))
        return PackedBlocks(
            cells,
            num_blocks,
            _materialize_shards(shards_df, dict(df.dtypes)["movie_id"]),
            shards,
            _find_home_blocks(cells, split_users),
        )

    def joined(self, table: DataFrame) -> ShardedTable:
        """Left join the movies to ``table``, which has at most one row per ``movie_id``, and materialize the result."""
        table = table.withColumn(
            "movie_id", col("movie_id").try_cast(self.movies.key_type)
        )
        shards = self.shards
        empty_table = to_arrow_schema(table.schema).empty_table()

        def join_shard(shard_table: pa.Table, parcels: pa.Table) -> pa.Table:
            lookup = pa.concat_tables(
                [*map(_deserialize_table, parcels["content"].to_pylist())]
                or [empty_table]
            )
            shard_rows = shard_table.to_pylist()
            for shard in shard_rows:
                movie_ids = _deserialize_table(shard["movies"])["movie_id"]
                matched = lookup.take(
                    pc.index_in(
                        movie_ids, lookup["movie_id"].combine_chunks(), skip_nulls=True
                    )
                )
                shard["movies"] = _serialize_table(
                    with_columns(matched, movie_id=movie_ids)
                )
            return pa.Table.from_pylist(shard_rows, _SHARD_SCHEMA)

        messages = _pack_messages(
            table,
            SHARD_COLUMN,
            lambda movies: (movies, _assign_shards(movies["movie_id"], shards)),
        )
        return self._delivered(messages, self.movies, join_shard)

    def map(
        self, movies: ShardedTable, kernel: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block to produce rows of ``schema``. A block's cells are ordered by user."""
        view, homes = movies.view, self.homes

        def send_to_blocks(shard: dict[str, Any]) -> pa.Table:
            table = view(_deserialize_table(shard["movies"]))
            table = table.select(
                [name for name in table.column_names if name != "movie_id"]
            )
            messages = [
                _make_message(block, shard[SHARD_COLUMN], table.take(indices))
                for block, indices in _decode_routes(shard).items()
            ]
            return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)

        grouped_messages = _repartition_and_group(
            _flat_map(movies.rows, send_to_blocks, _schema_to_ddl(_MESSAGE_SCHEMA)),
            BLOCK_COLUMN,
            self.count,
        )
        cogrouped = self.cells.groupBy(BLOCK_COLUMN).cogroup(grouped_messages)
        return cogrouped.applyInArrow(
            lambda block_table, parcels: kernel(
                _unpack_block(block_table, parcels, homes)
            ),
            schema,
        )

    def exchange(
        self,
        movies: ShardedTable,
        columns: Sequence[str],
        kernel: Callable[[Block], tuple[ReplyFn, ScalarStats]],
        update: Callable[[pa.Table, Replies], tuple[pa.Table, ScalarStats]],
    ) -> ShardedTable:
        """Send ``columns`` to the blocks, ``update`` each shard with their replies, and materialize the result."""
        view = movies.view

        def build_replies(block: Block) -> pa.Table:
            reply_fn, stats = kernel(block)
            spans = _find_label_runs(block.of_movies(SHARD_COLUMN))
            messages = [
                _make_message(
                    block.label, shard, _arrays_to_row(dict(enumerate(reply_fn(span))))
                )
                for shard, span in spans
            ]
            messages[0]["figures"] = json.dumps(stats)
            return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)

        def update_shard(shard_table: pa.Table, parcels: pa.Table) -> pa.Table:
            (shard,), parcels = shard_table.to_pylist(), parcels.sort_by(BLOCK_COLUMN)
            indices = map(_decode_routes(shard).get, parcels[BLOCK_COLUMN].to_pylist())
            reply_arrays = (
                list(_row_to_arrays(_deserialize_table(content.as_py())).values())
                for content in parcels["content"]
            )
            table, shard_stats = update(
                view(_deserialize_table(shard["movies"])),
                zip(indices, reply_arrays, strict=True),
            )
            stats_json = json.dumps(
                [
                    shard_stats,
                    *map(json.loads, parcels["figures"].drop_null().to_pylist()),
                ]
            )
            return pa.Table.from_pylist(
                [shard | {"movies": _serialize_table(table), "figures": stats_json}],
                _SHARD_SCHEMA,
            )

        return self._delivered(
            self.map(
                movies.select(*columns), build_replies, _schema_to_ddl(_MESSAGE_SCHEMA)
            ),
            movies,
            update_shard,
        )

    def _delivered(
        self,
        parcels: DataFrame,
        target: ShardedTable,
        merge_fn: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> ShardedTable:
        grouped_shards, grouped_messages = (
            _repartition_and_group(df, SHARD_COLUMN, len(self.shards))
            for df in (target.rows, parcels)
        )
        return _materialize_shards(
            grouped_shards.cogroup(grouped_messages).applyInArrow(
                merge_fn, _schema_to_ddl(_SHARD_SCHEMA)
            ),
            target.key_type,
        )


def with_columns(table: pa.Table, **columns: Any) -> pa.Table:
    """Add or replace columns."""
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def make_sum_reply(sums: Sequence[np.ndarray]) -> ReplyFn:
    """Return a reply function that slices the given per-movie sums."""
    return lambda span: [values[span] for values in sums]


def sum_replies(replies: Replies, num_sums: int, num_movies: int) -> np.ndarray:
    """Sum the replies from :func:`make_sum_reply` into an array of shape ``(num_sums, num_movies)``."""
    totals = np.zeros((num_sums, num_movies))
    for indices, partial_sums in replies:
        for total, values in zip(totals, partial_sums, strict=True):
            total[indices] += values
    return totals


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 32-bit keys. Sorting packed (key, index) pairs is much faster than ``argsort``."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def iter_key_chunks(counts: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield (key slice, cell slice) chunks of cells sorted by key, given the ``counts`` per key. Keys are never split."""
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    for _, key_slice in _find_label_runs(
        (offsets[:-1] + np.arange(len(counts))) // CELLS_PER_CHUNK
    ):
        yield key_slice, slice(offsets[key_slice.start], offsets[key_slice.stop])


def _find_label_runs(labels: np.ndarray) -> list[tuple[int, slice]]:
    """Return the label and slice of each run of consecutive equal labels."""
    starts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist()] if len(labels) else []
    return [
        (int(labels[start]), slice(start, stop))
        for start, stop in zip(starts, [*starts[1:], len(labels)])
    ]


def _schema_to_ddl(schema: pa.Schema) -> str:
    return ", ".join(
        f"{field.name} {'int' if field.type == pa.int32() else field.type}"
        for field in schema
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(content: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _arrays_to_row(arrays: Mapping[int, np.ndarray]) -> pa.Table:
    return pa.table(
        {
            str(key): pa.ListArray.from_arrays([0, len(values)], values)
            for key, values in arrays.items()
        }
    )


def _row_to_arrays(row: pa.Table) -> dict[int, np.ndarray]:
    return {
        int(key): row[key][0].values.to_numpy(zero_copy_only=False)
        for key in row.column_names
    }


def _make_message(block: int, shard: int, content: pa.Table) -> dict[str, Any]:
    return {
        BLOCK_COLUMN: block,
        SHARD_COLUMN: shard,
        "content": _serialize_table(content),
    }


def _flat_map(
    df: DataFrame, kernel: Callable[[dict[str, Any]], pa.Table], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            output_batch
            for batch in batches
            for row in batch.to_pylist()
            for output_batch in kernel(row).to_batches()
        )

    return df.mapInArrow(map_partition, schema)


def _repartition_and_group(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup come from the same table.
    return (
        df.toDF(*df.columns)
        .repartition(num_partitions, partition_col)
        .groupBy(partition_col)
    )


def _materialize_shards(shards: DataFrame, key_type: str) -> ShardedTable:
    materialized_df, metrics = materialize_with_metrics(
        shards, figures="to_json(collect_list(figures))"
    )
    all_stats = [
        stats
        for shard_json in json.loads(metrics["figures"])
        for stats in json.loads(shard_json)
    ]
    return ShardedTable(materialized_df, key_type, all_stats, lambda movies: movies)


def _pack_messages(
    df: DataFrame,
    partition_col: str,
    partitioner: Callable[[pa.Table], tuple[pa.Table, np.ndarray]],
) -> DataFrame:
    """Serialize rows into messages, grouped by the ``partition_col`` value that ``partitioner`` assigns them."""

    def next_batches(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        buffered, num_rows = [], 0
        while (
            num_rows < SHUFFLE_BATCH_ROWS and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            num_rows += len(batch)
        return buffered

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in iter(partial(next_batches, iter(batches)), []):
            table, labels = partitioner(
                pa.Table.from_batches(buffered).combine_chunks()
            )
            table, order = table.combine_chunks(), stable_argsort(labels)
            messages = [
                {
                    partition_col: label,
                    "content": _serialize_table(table.take(order[span])),
                }
                for label, span in _find_label_runs(labels[order])
            ]
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

    return df.mapInArrow(pack_partition, _schema_to_ddl(_MESSAGE_SCHEMA))


def _sum_by_keys(cells: pa.Table, keys: Sequence[str]) -> pa.Table:
    value_cols = [name for name in cells.column_names if name not in keys]
    sums = cells.group_by(list(keys), use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return with_columns(
        sums.select(keys), **{name: sums[f"{name}_sum"] for name in value_cols}
    )


def _assign_shards(
    movie_ids: pa.Array | pa.ChunkedArray, shards: Sequence[int]
) -> np.ndarray:
    shard_indices = np.zeros(len(movie_ids), np.int64)
    shard_indices[np.asarray(movie_ids.is_valid())] = pd.util.hash_array(
        np.array(movie_ids.drop_null())
    ) % len(shards)
    return np.array(shards, np.int32)[shard_indices]


def _pack_block(label: int, cells: pa.Table, shards: Sequence[int]) -> pa.Table:
    encoded_users, encoded_movies = (
        cells[key].combine_chunks().dictionary_encode("encode")
        for key in USER_MOVIE_KEY
    )
    movies = pa.table(
        {
            SHARD_COLUMN: _assign_shards(encoded_movies.dictionary, shards),
            "movie_id": encoded_movies.dictionary,
        }
    )
    shard_order = pc.sort_indices(
        movies, [(name, "ascending") for name in movies.column_names]
    ).to_numpy()
    user_indices = encoded_users.indices.to_numpy()
    movie_indices = stable_argsort(shard_order).astype(np.int32)[
        encoded_movies.indices.to_numpy()
    ]
    parts = {
        "cells": with_columns(cells, movie_id=movie_indices)
        .drop_columns("user_id")
        .take(stable_argsort(user_indices)),
        "users": pa.table(
            {"user_id": encoded_users.dictionary, "n": np.bincount(user_indices)}
        ),
        "movies": movies.take(shard_order),
    }
    return pa.Table.from_pylist(
        [
            {BLOCK_COLUMN: label}
            | {name: _serialize_table(part) for name, part in parts.items()}
        ],
        _BLOCK_SCHEMA,
    )


def _unpack_block(
    block_table: pa.Table, parcels: pa.Table, home_blocks: Mapping[int, int]
) -> Block:
    label = block_table[BLOCK_COLUMN][0].as_py()
    cells, users, movies = (
        _deserialize_table(block_table[name][0].as_py())
        for name in ("cells", "users", "movies")
    )
    movie_values = pa.concat_tables(
        _deserialize_table(content.as_py())
        for content in parcels.sort_by(SHARD_COLUMN)["content"]
    )
    movies = with_columns(
        movie_values.combine_chunks(),
        **{name: movies[name] for name in movies.column_names},
    )
    user_ids = users["user_id"].combine_chunks()
    user_indices = np.repeat(np.arange(len(users)), users["n"].to_numpy())
    split_indices = (
        pc.index_in(user_ids, pa.array(list(home_blocks), user_ids.type))
        .fill_null(-1)
        .to_numpy()
    )
    values = {
        name: cells[name].to_numpy()
        for name in cells.column_names
        if name != "movie_id"
    }
    is_home_block = np.array([*home_blocks.values(), label])[split_indices] == label
    return Block(
        label,
        values,
        user_indices,
        cells["movie_id"].to_numpy().astype(np.int64),
        user_ids,
        movies,
        split_indices,
        is_home_block,
    )


def _build_movie_requests(block: dict[str, Any]) -> pa.Table:
    movies = _deserialize_table(block["movies"])
    movie_ids = movies.select(["movie_id"])
    spans = _find_label_runs(movies[SHARD_COLUMN].to_numpy())
    return pa.Table.from_pylist(
        [
            _make_message(block[BLOCK_COLUMN], shard, movie_ids[span])
            for shard, span in spans
        ],
        _MESSAGE_SCHEMA,
    )


def _build_shard(parcels: pa.Table) -> pa.Table:
    """Build a shard from the blocks' movie requests. The ascending route indices are delta-encoded to compress well."""
    requests = {
        message[BLOCK_COLUMN]: _deserialize_table(message["content"])
        for message in parcels.to_pylist()
    }
    requested_ids = pa.concat_tables(requests.values())["movie_id"]
    movie_ids = requested_ids.unique().sort()
    indices_per_block = np.split(
        pc.index_in(requested_ids, movie_ids).to_numpy(),
        np.cumsum([*map(len, requests.values())])[:-1],
    )
    deltas = _arrays_to_row(
        {
            block: np.diff(indices, prepend=0).astype(np.int32)
            for block, indices in zip(requests, indices_per_block)
        }
    )
    shard = {
        "movies": _serialize_table(pa.table({"movie_id": movie_ids})),
        "routes": _serialize_table(deltas),
        "figures": "[]",
    }
    return pa.Table.from_pylist(
        [{SHARD_COLUMN: parcels[SHARD_COLUMN][0].as_py()} | shard], _SHARD_SCHEMA
    )


def _decode_routes(shard: dict[str, Any]) -> dict[int, np.ndarray]:
    return {
        block: np.cumsum(deltas)
        for block, deltas in _row_to_arrays(_deserialize_table(shard["routes"])).items()
    }


def _find_home_blocks(cells: DataFrame, split_users: Sequence[int]) -> dict[int, int]:
    """Map each split user to the lowest-numbered block that contains them."""

    def find_split_users(block: dict[str, Any]) -> pa.Table:
        user_ids = _deserialize_table(block["users"])["user_id"]
        indices = pc.index_in(
            user_ids, pa.array(split_users, user_ids.type)
        ).drop_null()
        return pa.table(
            {
                "place": indices,
                BLOCK_COLUMN: np.full(len(indices), block[BLOCK_COLUMN], np.int32),
            }
        )

    if not split_users:
        return {}
    user_blocks_df = _flat_map(
        cells.select(BLOCK_COLUMN, "users"),
        find_split_users,
        f"place int, {BLOCK_COLUMN} int",
    )
    return {
        split_users[index]: block
        for index, block in user_blocks_df.groupBy("place").min(BLOCK_COLUMN).collect()
    }
