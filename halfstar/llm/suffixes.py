"""Counting phrases by sorting suffixes: the work that the tasks of :mod:`halfstar.llm.collocations` do.

A *suffix* is the words from some position of a piece of text on, up to a greatest depth. Suffixes
are routed to buckets by their leading words, so that all occurrences of a phrase meet in one bucket.
There, multikey quicksort (Bentley and Sedgewick, SODA 1997) divides pointers to them into those whose
next word is below, equal to or above a pivot. The size of an equal partition is a phrase's count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.words import (
    GOLDEN_RATIO_64,
    SPACE,
    Words,
    make_translation_table,
    as_bytes,
    binary_array,
    change_mask,
    lengths_to_offsets,
    mix,
    row_blocks,
)

# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
LOWERCASE_TABLE = make_translation_table(SEGMENT_DELIMITERS + b" \t", lower=True)
IS_DELIMITER = bytes(byte in SEGMENT_DELIMITERS for byte in range(256))
# Duplicate suffixes within a block of this size are combined into one weighted suffix before the shuffle.
TEXT_BLOCK_BYTES = 2 << 20

PREFIX_SAMPLE_SCHEMA = "prefix bigint, length int"
SUFFIX_BATCH_SCHEMA = (
    "lang string, routed_by int, bucket int, suffixes binary, weights binary"
)
COUNTS_SCHEMA = "lang string, phrase binary, length int, f bigint"


@dataclass(frozen=True)
class Suffixes:
    """The suffixes of a block of texts in one language, one per word.

    Row ``i`` of ``positions`` holds the word positions of suffix ``i``. Past the end of its segment,
    the row is padded with the total word count, a sentinel that represents an empty word.
    """

    lang: str
    words: Words
    positions: np.ndarray

    @staticmethod
    def in_blocks(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[Suffixes]:
        """Yield the suffixes of ``lang`` and ``text`` rows, one size-bounded block and language at a time."""
        for block in row_blocks(batches, TEXT_BLOCK_BYTES):
            for lang in block["lang"].unique():
                texts = block["text"].filter(pc.equal(block["lang"], lang))
                words = Words.of(texts, LOWERCASE_TABLE)
                delimiter_mask = np.frombuffer(
                    b".".join([b"", *as_bytes(texts), b""]).translate(IS_DELIMITER),
                    bool,
                )
                segment_offsets = np.searchsorted(
                    words.starts, np.flatnonzero(delimiter_mask)
                )
                positions = np.arange(len(words.starts))[:, None] + np.arange(depth)
                positions[
                    positions
                    >= np.repeat(segment_offsets[1:], np.diff(segment_offsets))[:, None]
                ] = len(positions)
                yield Suffixes(lang.as_py(), words, positions)

    def prefix_hashes(
        self, indices: np.ndarray | slice = slice(None)
    ) -> list[np.ndarray]:
        """Hash the language and prefix of the suffixes at ``indices``, giving one array per prefix length from 1."""
        word_hashes = np.append(self.words.hashes(), np.uint64(0))
        hashes = [np.array([xxhash.xxh3_64_intdigest(self.lang.encode())], np.uint64)]
        for column in self.positions[indices].T:
            hashes.append(mix(hashes[-1] * GOLDEN_RATIO_64 + word_hashes[column]))
        return hashes[1:]

    def spelled(self, indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Serialize the suffixes at ``indices``, truncated to ``lengths``, with a space after each word, even if empty."""
        data = np.frombuffer(self.words.data, np.uint8)
        words = self.words
        single_spaced = (
            data[1:][(data[1:] != SPACE) | (data[:-1] != SPACE)].tobytes() + b" "
        )
        spaced_words = binary_array(
            single_spaced,
            lengths_to_offsets(np.append(words.ends - words.starts, 0) + 1),
        )
        depth = self.positions.shape[1]
        positions = np.where(
            np.arange(depth) < lengths[:, None],
            self.positions[indices],
            len(self.positions),
        )
        return _concat_binary_ranges(
            spaced_words.take(positions.ravel()), np.arange(len(indices) + 1) * depth
        )


def sight_prefixes(
    batches: Iterable[pa.RecordBatch], depth: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Sample prefixes at a random ``share`` of positions as :data:`PREFIX_SAMPLE_SCHEMA` rows, to detect hot keys."""
    for block in Suffixes.in_blocks(batches, depth):
        rng = np.random.default_rng(xxhash.xxh3_64_intdigest(block.words.data))
        sampled = np.flatnonzero(rng.random(len(block.positions)) < share)
        for length, hashes in enumerate(block.prefix_hashes(sampled)[:-1], 1):
            yield pa.record_batch(
                {
                    "prefix": hashes.view(np.int64),
                    "length": np.full(len(sampled), length, np.int32),
                }
            )


@dataclass(frozen=True)
class SuffixPartitioner:
    """Assigns each suffix to one of ``buckets`` by hashing its shortest prefix that is not ``hot``.

    To limit skew, suffixes that start with a hot word are distributed by their second word, and those that start
    with a hot bigram by their third. Hot prefixes are also emitted as truncated suffixes so they are still counted.
    """

    depth: int
    buckets: int
    hot: np.ndarray

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert ``lang`` and ``text`` rows to :data:`SUFFIX_BATCH_SCHEMA` rows of distinct suffixes per bucket."""
        hot_prefixes = pa.array(self.hot.view(np.uint64))
        for block in Suffixes.in_blocks(batches, self.depth):
            hashes = block.prefix_hashes()
            pending = np.arange(len(block.positions))
            for length, prefixes in enumerate(hashes, 1):
                pending = pending[
                    block.positions[pending, length - 1] < len(block.positions)
                ]
                if not len(pending):
                    break
                keys = prefixes[pending]
                is_hot = np.asarray(pc.is_in(keys, hot_prefixes))
                order = np.argsort(
                    keys >> 32 << 32 | np.where(is_hot, keys, hashes[-1][pending]) >> 32
                )
                serialized = block.spelled(
                    pending[order], np.where(is_hot[order], length, self.depth)
                )
                yield _pack_suffixes(
                    block.lang,
                    length,
                    (keys[order] >> 32) * np.uint64(self.buckets) >> 32,
                    serialized,
                )
                pending = pending[is_hot]


def count_bucket(suffix_batches: pa.Table, depth: int, min_count: int) -> pa.Table:
    """Count the frequent prefixes of one bucket's suffixes, returning :data:`COUNTS_SCHEMA` rows.

    Every word of the corpus belongs to exactly one bucket keyed by a single word. Such a bucket
    also reports its total word count, as the count of the empty phrase.
    """
    data = b"".join(suffix_batches["suffixes"].to_pylist())
    routed_by = suffix_batches["routed_by"][0].as_py()
    weights = np.frombuffer(
        b"".join(suffix_batches["weights"].to_pylist()), "<u4"
    ).astype(np.int64)
    offsets = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE) + 1)
    words = binary_array(data, offsets).dictionary_encode()
    rows = [(b"", 0, weights.sum())] if routed_by == 1 else []
    pad_symbol = words.dictionary.index(b" ").as_py()
    for start, length, count in frequent_prefixes(
        words.indices.to_numpy(), weights, depth, pad_symbol, min_count
    ):
        if length >= routed_by:
            rows.append(
                (data[offsets[start] : offsets[start + length] - 1], length, count)
            )
    columns = {"phrase": pa.binary(), "length": pa.int32(), "f": pa.int64()}
    counts = pa.Table.from_struct_array(pa.array(rows, pa.struct(columns)))
    return counts.add_column(
        0, "lang", pa.repeat(suffix_batches["lang"][0], len(counts))
    )


def frequent_prefixes(
    symbols: np.ndarray,
    weights: np.ndarray,
    depth: int,
    pad_symbol: int,
    min_count: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield the start index in ``symbols``, length and count of each frequent prefix, using multikey quicksort.

    Suffix ``i`` is the ``depth`` symbols starting at ``i * depth``, padded with ``pad_symbol``, and has
    weight ``weights[i]``. All active partitions are split in the same iteration; they are stored
    contiguously in ``pointers``, and each pointer indexes the symbol that its partition compares. A
    partition with total weight below ``min_count`` cannot contain a frequent prefix and is pruned unsorted.
    """
    pointers = np.arange(len(weights)) * depth
    sizes = np.array([len(weights)])
    rng = np.random.default_rng(0)
    while len(pointers):
        starts = lengths_to_offsets(sizes)[:-1]
        keys = symbols[pointers]
        candidates = starts + rng.integers(sizes, size=(3, len(sizes)))
        pivot_idx = np.choose(np.argsort(keys[candidates], axis=0)[1], candidates)
        pivots = np.repeat(keys[pivot_idx], sizes)
        lengths = pointers[pivot_idx] % depth + 1
        partitions = []
        for mask, advance in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(weights * mask, starts)
            active = counts >= min_count
            if advance:
                active &= keys[pivot_idx] != pad_symbol
                yield from np.column_stack(
                    [pointers[pivot_idx] + 1 - lengths, lengths, counts]
                )[active].tolist()
                active &= lengths < depth
            remaining = np.flatnonzero(mask & np.repeat(active, sizes))
            new_sizes = np.diff(np.searchsorted(remaining, lengths_to_offsets(sizes)))[
                active
            ]
            partitions.append(
                (pointers[remaining] + advance, weights[remaining], new_sizes)
            )
        pointers, weights, sizes = map(np.concatenate, zip(*partitions, strict=True))


def _pack_suffixes(
    lang: str, routed_by: int, buckets: np.ndarray, suffixes: pa.Array
) -> pa.RecordBatch:
    """Pack suffixes sorted by bucket into one row per bucket, run-length encoding adjacent duplicates."""
    run_starts = np.flatnonzero(
        np.append(True, pc.not_equal(suffixes[1:], suffixes[:-1]))
    )
    weights = np.diff(run_starts, append=len(suffixes)).astype("<u4")
    buckets = buckets[run_starts].astype(np.int32)
    offsets = np.append(np.flatnonzero(change_mask(buckets)), len(run_starts))
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(offsets) - 1),
            "routed_by": np.full(len(offsets) - 1, routed_by, np.int32),
            "bucket": buckets[offsets[:-1]],
            "suffixes": _concat_binary_ranges(suffixes.take(run_starts), offsets).cast(
                pa.binary()
            ),
            "weights": binary_array(weights, offsets * weights.itemsize).cast(
                pa.binary()
            ),
        }
    )


def _concat_binary_ranges(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the values of an unsliced binary array between consecutive ``boundaries``, without copying."""
    _, offsets, data = values.buffers()
    return binary_array(data, np.frombuffer(offsets, np.int64)[boundaries])
