"""Sums keyed by 64-bit hash, aggregated by Spark and stored as sorted arrays that tasks memory-map.

A table is range-partitioned by hash into shards of bounded size, one Arrow file each. Tasks emit
their partial sums as one packed row per shard, so frequent hashes do not cause skew.

:meth:`HashTable.get` memory-maps the shards in the calling task. For tables too large for that,
:func:`route_lookups` shuffles the hashes to their shards instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.arrow_files import create_directory, open_arrays, write_arrays
from halfstar.llm.words import (
    binary_array,
    block_slices,
    change_mask,
    lengths_to_offsets,
)
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialize

PARTIAL_SUMS_SCHEMA = (
    "shard int, size bigint, packed boolean, hashes binary, values binary"
)
ROUTING_KEY_SCHEMA = "block bigint, table_number bigint, shard int"
# Rows are compressed individually, which is only worthwhile if they average at least this many hashes.
MIN_COMPRESS_SIZE = 128
# Routed hashes and values are several times larger than their source text, so blocks are split across passes.
ROUTING_PASSES = 8
# Approximate number of hashes per directory slot. Determines how many leading hash bits need not be stored.
HASHES_PER_SLOT = 16
# Buffered partial sums are merged each time this many new hashes have accumulated.
MERGE_THRESHOLD = 1 << 21
# Partial sums are float32, which represents every integer below this limit exactly.
EXACT_COUNT_LIMIT = 1 << 24

Lookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class HashTable:
    """An on-disk hash table in ``folder``, with ``shards`` shard files and ``width`` value columns."""

    folder: str
    shards: int
    width: int

    def path(self, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/{shard:06d}.arrow"

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up ``hashes`` and return an array of shape ``(width, len(hashes))``, with zeros for missing hashes."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        values = np.zeros((self.width, len(unique_hashes)))
        shard_ids, offsets = _split_by_shard(unique_hashes, self.shards)
        for shard, rows in zip(
            shard_ids.tolist(), map(slice, offsets, offsets[1:]), strict=True
        ):
            values[:, rows] = _lookup_in_shard(
                open_arrays(self.path(shard)), unique_hashes[rows], self.width
            )
        return values.take(inverse, axis=1)


def compute_partial_sums(
    hashes: np.ndarray, values: list[np.ndarray], shards: int
) -> Iterator[pa.RecordBatch]:
    """Sum each column of ``values`` by hash, yielding :data:`PARTIAL_SUMS_SCHEMA` rows. Values must be in [0, 1]."""
    for chunk in (
        slice(start, start + EXACT_COUNT_LIMIT)
        for start in range(0, len(hashes), EXACT_COUNT_LIMIT)
    ):
        unique_hashes, sums = _sum_by_hash(
            hashes[chunk], [column[chunk] for column in values]
        )
        (shard_ids, offsets), sums = _split_by_shard(
            unique_hashes, shards
        ), sums.astype(np.float32)
        if compress := len(unique_hashes) >= MIN_COMPRESS_SIZE * len(shard_ids):
            keys = [
                _compress(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(unique_hashes, offsets[1:-1])
            ]
            totals = [_compress(part) for part in np.split(sums, offsets[1:-1], axis=1)]
        else:
            keys = _to_binary_slices(unique_hashes, offsets)
            totals = _to_binary_slices(sums.T, offsets)
        metadata = {
            "shard": shard_ids,
            "size": np.diff(offsets),
            "packed": np.full(len(shard_ids), compress),
        }
        yield pa.record_batch({**metadata, "hashes": keys, "values": totals})


def route_lookups(
    blocks: DataFrame,
    tables: Sequence[HashTable],
    extract_hashes: Callable[[pa.Table], Iterable[np.ndarray]],
    process_block: Callable[[pa.Table, list[Lookup]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_block`` to each block of rows, after looking up its hashes through two shuffles.

    In each pass, a shard is memory-mapped by a single task, and each block requests only its distinct
    hashes. A pass materializes its result and releases its shuffle files before the next one starts.

    :param blocks: materialized rows with a ``block`` id column. Block size must be bounded.
    :param extract_hashes: returns the hashes a block needs from each table, at least one per table.
    :param process_block: receives the block and, for each table, an equivalent of :meth:`HashTable.get`
        that must be called with exactly those hashes.
    """

    def build_requests(block: pa.Table) -> pa.Table:
        requests = []
        for table_id, (table, hashes) in enumerate(
            zip(tables, extract_hashes(block), strict=True)
        ):
            sorted_hashes = np.sort(hashes)
            unique_hashes = sorted_hashes[change_mask(sorted_hashes)]
            shards, offsets = _split_by_shard(unique_hashes, table.shards)
            keys = {
                "block": pa.repeat(block["block"][0], len(shards)),
                "table_number": np.full(len(shards), table_id),
            }
            requests.append(
                pa.table(
                    {
                        **keys,
                        "shard": shards,
                        "hashes": _to_binary_slices(unique_hashes, offsets),
                    }
                )
            )
        return pa.concat_tables(requests)

    def serve_requests(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = tables[key[0].as_py()]
        shard = open_arrays(table.path(key[1].as_py()))
        for requests in (
            batch[rows] for batch in batches for rows in block_slices(batch["hashes"])
        ):
            hashes = _concat_to_numpy(requests["hashes"], np.uint64)
            offsets = (
                lengths_to_offsets(pc.binary_length(requests["hashes"]).to_numpy())
                // hashes.itemsize
            )
            values = _to_binary_slices(
                _lookup_in_shard(shard, hashes, table.width).T, offsets
            )
            yield requests.drop_columns("hashes").append_column("values", values)

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup(table_id: int, hashes: np.ndarray) -> np.ndarray:
            chunks = responses.filter(
                pc.equal(responses["table_number"], table_id)
            ).sort_by("shard")["values"]
            values = (
                _concat_to_numpy(chunks, np.float64)
                .reshape(-1, tables[table_id].width)
                .T
            )
            return values.take(np.unique(hashes, return_inverse=True)[1], axis=1)

        return process_block(
            block, [partial(lookup, table_id) for table_id in range(len(tables))]
        )

    def run_pass(pass_id: int) -> DataFrame:
        # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
        num_tasks = get_shuffle_partitions(blocks.sparkSession)
        shard_key = ["table_number", "shard"]
        grouped = (
            blocks.where(f"block % {ROUTING_PASSES} = {pass_id}")
            .repartition(num_tasks, "block")
            .groupBy("block")
        )
        requests = grouped.applyInArrow(
            build_requests, f"{ROUTING_KEY_SCHEMA}, hashes binary"
        ).repartition(num_tasks, *shard_key)
        responses = (
            requests.groupBy(shard_key)
            .applyInArrow(serve_requests, f"{ROUTING_KEY_SCHEMA}, values binary")
            .repartition(num_tasks, "block")
        )
        return materialize(
            grouped.cogroup(responses.groupBy("block")).applyInArrow(
                apply_responses, schema
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(ROUTING_PASSES)))


def write_table(
    partial_sums: DataFrame,
    output_dir: str,
    shards: int,
    width: int,
    finalize: Callable[[np.ndarray], tuple[np.ndarray, list[int]]],
    *,
    whole_hashes: bool,
    passes: int = 1,
) -> tuple[HashTable, list[int]]:
    """Merge the output of :func:`compute_partial_sums` and write each shard from the task that merged it.

    Shard files are renamed into place only once complete, so failed or retried tasks are safe.

    :param finalize: converts a shard's sums into the values to store and a list of summary statistics.
    :param whole_hashes: store all 64 bits. Otherwise only the 32 bits after the directory slot are
        stored, giving a false positive rate of about 1 in 300 million regardless of table size.
    :param passes: number of passes to split the shards across. Each reads ``partial_sums`` and releases
        its shuffle files, which avoids a second full copy of already materialized partial sums on disk.
    :return: the table, and the statistics from ``finalize`` summed over all shards.
    """
    spark = partial_sums.sparkSession
    table = HashTable(create_directory(spark, output_dir), shards, width)

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hashes, sums = _merge_partial_sums(batches, width)
        values, stats = finalize(sums)
        _write_shard(
            table.path(key[0].as_py()),
            hashes,
            values,
            np.uint64 if whole_hashes else np.uint32,
        )
        yield pa.record_batch({"place": np.arange(len(stats)), "total": stats})

    def run_pass(start: int, end: int) -> DataFrame:
        # Add a placeholder row per shard so that empty shards also get a file.
        placeholders = spark.range(start, end).selectExpr("int(id) AS shard")
        rows = partial_sums.where(f"shard >= {start} AND shard < {end}").unionByName(
            placeholders, allowMissingColumns=True
        )
        grouped = rows.repartitionById(
            min(end - start, get_shuffle_partitions(spark)), "shard"
        ).groupBy("shard")
        return materialize(
            grouped.applyInArrow(build_shard, "place bigint, total bigint")
        )

    pass_bounds = sorted({shards * pass_id // passes for pass_id in range(passes + 1)})
    shard_stats = reduce(DataFrame.union, map(run_pass, pass_bounds, pass_bounds[1:]))
    return table, [
        total
        for _, total in sorted(shard_stats.groupBy("place").sum("total").collect())
    ]


def _split_by_shard(
    sorted_hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids of ``sorted_hashes`` and the offsets that delimit each shard's hashes."""
    shard_ids = (sorted_hashes >> 32) * np.uint64(shards) >> 32
    starts = np.flatnonzero(change_mask(shard_ids))
    return shard_ids[starts].astype(np.int32), np.append(starts, len(sorted_hashes))


def _sum_by_hash(
    hashes: np.ndarray, columns: list[np.ndarray] | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return unique_hashes, np.stack(
        [np.bincount(inverse, column, len(unique_hashes)) for column in columns]
    )


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, values, num_pending = [], [], 0
    for batch_hashes, batch_values in _decode_partial_sums(batches, width):
        if num_pending >= MERGE_THRESHOLD:
            unique_hashes, sums = _sum_by_hash(
                np.concatenate(hashes), np.hstack(values)
            )
            hashes = [unique_hashes]
            values = [sums]
            num_pending = 0
        hashes.append(batch_hashes)
        values.append(batch_values)
        num_pending += len(batch_hashes)
    if not hashes:
        return np.zeros(1, np.uint64), np.zeros((width, 1))
    return _sum_by_hash(np.concatenate(hashes), np.hstack(values))


def _decode_partial_sums(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if len(raw := batch.filter(pc.invert(batch["packed"]))):
            yield _concat_to_numpy(raw["hashes"], np.uint64), _concat_to_numpy(
                raw["values"], np.float32
            ).reshape(-1, width).T
        for row in batch.filter(batch["packed"]).to_pylist():
            values = _decompress(
                row["values"], np.float32, width * row["size"]
            ).reshape(width, -1)
            yield np.cumsum(_decompress(row["hashes"], np.uint64, row["size"])), values


def _to_binary_slices(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the rows between consecutive offsets as binary values, without per-slice Python overhead."""
    return binary_array(np.ascontiguousarray(rows), offsets * rows[0].nbytes).cast(
        pa.binary()
    )


def _concat_to_numpy(chunks: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_numpy(zero_copy_only=False)), dtype)


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress ``values``. Bytes at the same position are similar, so they compress well together."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decompress(compressed: bytes, dtype: type, count: int) -> np.ndarray:
    byte_planes = pa.decompress(compressed, count * np.dtype(dtype).itemsize, "zstd")
    return np.frombuffer(byte_planes, np.uint8).reshape(-1, count).T.ravel().view(dtype)


def _split_hashes(
    hashes: np.ndarray, shift: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into its directory slot and the remainder bits that are stored."""
    return (hashes >> shift).view(np.int64), (
        hashes >> max(shift - 8 * np.dtype(dtype).itemsize, 0)
    ).astype(dtype)


def _write_shard(
    path: str, hashes: np.ndarray, values: np.ndarray, dtype: type
) -> None:
    slot_width = (int(hashes[-1]) - int(hashes[0]) + 1) * HASHES_PER_SLOT / len(hashes)
    shift = min(round(math.log2(slot_width)), 63)
    slots, remainders = _split_hashes(hashes, shift, dtype)
    # Dictionary-encode the value tuples, since most hashes share the same few.
    records = np.ascontiguousarray(values.T)
    value_tuples = pa.Array.from_buffers(
        pa.binary(records[0].nbytes), len(records), [None, pa.py_buffer(records)]
    )
    value_tuples = value_tuples.dictionary_encode()
    palette = np.frombuffer(
        value_tuples.dictionary.buffers()[1],
        float,
        len(value_tuples.dictionary) * len(values),
    )
    arrays = {
        "layout": np.array([shift, slots[0]]),
        "directory": np.searchsorted(slots, np.arange(slots[0], slots[-1] + 2)).astype(
            np.uint32
        ),
        "remainders": remainders,
        "codes": value_tuples.indices.to_numpy().astype(
            np.min_scalar_type(len(value_tuples.dictionary) - 1)
        ),
        "palette": palette,
    }
    write_arrays(path, arrays)


def _lookup_in_shard(
    shard: dict[str, pa.Array], hashes: np.ndarray, width: int
) -> np.ndarray:
    """Look up hashes in one shard, using binary search within each hash's directory slot."""
    (shift, first_slot), directory, remainders, codes, palette = (
        array.to_numpy() for array in shard.values()
    )

    slots, targets = _split_hashes(hashes, int(shift), remainders.dtype)
    positions, ends = (
        directory.take(slots - first_slot + step, mode="clip").astype(np.int64)
        for step in (0, 1)
    )
    for level in reversed(range(int((ends - positions).max()).bit_length())):
        probes = positions + ((1 << level) - 1)
        positions += (
            (remainders.take(probes, mode="clip") < targets) & (probes < ends)
        ) * (1 << level)
    found = (remainders.take(positions, mode="clip") == targets) & (positions < ends)
    return (
        palette.reshape(-1, width).T.take(codes.take(positions, mode="clip"), axis=1)
        * found
    )
