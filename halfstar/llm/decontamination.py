"""Benchmark contamination detection using Wu-Manber multi-pattern search.

The algorithm (Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994) runs on words
instead of characters. It hashes the last block of words at the cursor and uses a shift table to
decide how far the cursor can advance without missing a match. On a zero shift, that suffix hash
selects a bucket of candidates, which are filtered by prefix hash and verified by exact comparison.

The corpus is read once and never shuffled. A small benchmark's index is shipped in the task closure.
A large benchmark is split into shards, which are indexed in parallel and written to shared storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    expr,
    sort_array,
)

from halfstar.llm.arrow_files import create_directory, open_arrays, write_arrays
from halfstar.llm.corpus import isolate_columns, expand_struct
from halfstar.llm.words import (
    BLOCK_BYTES,
    GOLDEN_RATIO_64,
    PUNCTUATION_AND_WHITESPACE,
    Words,
    make_translation_table,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    text_blocks,
)
from halfstar.operators.ranking import with_running_totals
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import new_scratch_path, scratch_scope

ALPHANUMERIC_TABLE = make_translation_table(PUNCTUATION_AND_WHITESPACE, lower=True)
HITS_SCHEMA = "n_words bigint, hits array<struct<start: bigint, end: bigint>>, items array<string>"

BLOCK_WORDS = 2
# Number of positions scanned per cursor. All cursors in a batch advance in one vectorized step.
LANE_WORDS = 256
ITEM_OVERHEAD_BYTES = 32
# Index files are opened one at a time; each is matched against this much text before the next is opened.
SEARCH_CHUNK_BYTES = 32 << 20


@isolate_columns("doc_id", "text")
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, share_bytes: int = 8 << 20
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window`` consecutive words of a benchmark item.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters delimit words. Items shorter
    than ``window`` are matched in full. Null and empty texts have no words and match nothing, and
    long texts are not truncated. A passage shared by several items counts for each, and duplicate
    items count once. An item with a null id produces hits but is not listed. Either input may be
    empty. See :mod:`halfstar.llm.corpus` for how other row and column edge cases are handled.

    :param benchmark: DataFrame with ``item_id`` and ``text`` columns.
    :param share_bytes: target bytes of benchmark text per index shard. Affects only the execution plan.
    :return: ``docs`` with ``n_words``, ``hits`` (zero-based, end-exclusive word spans), the matched
        ``items`` (sorted as strings), ``n_hit`` (number of matched words), and ``contaminated``.
    """
    size_expr = f"bigint(octet_length(text)) + {ITEM_OVERHEAD_BYTES} AS size"
    items = benchmark.selectExpr("string(item_id) AS item_id", "text", size_expr).where(
        "text IS NOT NULL"
    )
    if items.selectExpr("coalesce(sum(size), 0)").first()[0] <= share_bytes:
        pattern_sets = list(_build_pattern_sets(items.toArrow(), window))
        search_col = _search_patterns(lambda: pattern_sets, BLOCK_BYTES)
    else:
        paths = _write_index_shards(items, window, share_bytes)
        search_col = _search_patterns(
            lambda: map(PatternSet.load, paths), SEARCH_CHUNK_BYTES
        )
    return expand_struct(docs, search_col).withColumns(
        {
            "items": sort_array(array_distinct(array_compact("items"))),
            "n_hit": expr(
                "aggregate(hits, 0L, (words, span) -> words + span.end - span.start)"
            ),
            "contaminated": expr("size(hits) > 0"),
        }
    )


@dataclass(frozen=True)
class PatternSet:
    """Wu-Manber index over the distinct patterns of one ``length``.

    The shortest pattern bounds the maximum shift, so each pattern length gets its own index.
    ``patterns`` is sorted by ``bucket_keys``, and ``items`` holds the benchmark item ids for each pattern.
    """

    length: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    patterns: pa.Array
    items: pa.LargeListArray

    @staticmethod
    def of(
        words: Words,
        hashes: np.ndarray,
        starts: np.ndarray,
        length: int,
        items: pa.DictionaryArray,
    ) -> PatternSet:
        """Index the n-grams of ``length`` words at ``starts``, where ``items`` gives each n-gram's source item."""
        encoded = _join_ngrams(words, starts, length).dictionary_encode()
        pattern_ids = encoded.indices.to_numpy()
        _, first_indices, counts = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        item_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), items.take(np.argsort(pattern_ids))
        )

        starts = starts[first_indices]
        last_block = _last_block_offset(length)
        shifts = np.full(
            1 << (16 * (len(starts) + length)).bit_length(),
            last_block + 1,
            np.min_scalar_type(length),
        )
        for offset in range(last_block + 1):
            shifts[
                _hash_slots(_block_hashes(hashes, starts + offset, length), shifts)
            ] = (last_block - offset)
        keys = _bucket_keys(hashes, starts, length)
        order = np.argsort(keys)
        return PatternSet(
            length,
            shifts,
            keys[order],
            encoded.dictionary.take(order),
            item_lists.take(order),
        )

    def save(self, path: str) -> None:
        """Write the index to a single Arrow file."""
        write_arrays(path, vars(self) | {"length": np.array([self.length])})

    @staticmethod
    def load(path: str) -> PatternSet:
        """Load a saved index without copying its arrays."""
        length, shifts, bucket_keys, patterns, items = open_arrays(path).values()
        return PatternSet(
            length[0].as_py(),
            shifts.to_numpy(),
            bucket_keys.to_numpy(),
            patterns,
            items,
        )

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match that lies within a single text."""
        starts = self._unshifted(hashes)
        keys = _bucket_keys(hashes, starts, self.length)
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        bucket_sizes = np.searchsorted(self.bucket_keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = concat_ranges(bucket_starts, bucket_sizes)
        if not len(starts):
            return starts, pattern_ids
        is_equal = np.asarray(
            pc.equal(
                _join_ngrams(words, starts, self.length),
                self.patterns.take(pattern_ids),
            )
        )
        is_match = is_equal & (
            words.owners(starts) == words.owners(starts + self.length - 1)
        )
        return starts[is_match], pattern_ids[is_match]

    def _unshifted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate positions that the shift table cannot rule out."""
        num_positions = len(hashes) - self.length + 1
        last_block = _last_block_offset(self.length)
        cursors = np.arange(0, num_positions, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                _hash_slots(
                    _block_hashes(hashes, cursors + last_block, self.length),
                    self.shifts,
                )
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)


class BlockMatches:
    """Accumulates matches across pattern sets for a block of texts that is tokenized and hashed once."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts, ALPHANUMERIC_TABLE)
        self.hashes = self.words.hashes()
        empty = np.empty(0, np.int64)
        self.starts = [empty]
        self.ends = [empty]
        self.rows = [empty]
        self.ids = [pa.array([], pa.string())]

    def search_for(self, pattern_set: PatternSet) -> None:
        """Record the matches of ``pattern_set`` and the matched item ids for each text."""
        starts, pattern_ids = pattern_set.search(self.words, self.hashes)
        if len(starts):
            rows, pattern_ids = _distinct_pairs(self.words.owners(starts), pattern_ids)
            item_lists = pattern_set.items.take(pattern_ids)
            items = item_lists.flatten()
            rows, codes = _distinct_pairs(
                np.repeat(rows, item_lists.value_lengths()), items.indices.to_numpy()
            )
            self.starts.append(starts)
            self.ends.append(starts + pattern_set.length)
            self.rows.append(rows)
            self.ids.append(items.dictionary.take(codes).cast(pa.string()))

    def by_text(self) -> pa.Array:
        """Return one :data:`HITS_SCHEMA` struct per text. An item is listed once per pattern set that matched it."""
        rows = np.concatenate(self.rows)
        counts = self.words.counts
        ids = pa.concat_arrays(self.ids).take(np.argsort(rows))
        return struct_array(
            n_words=counts,
            hits=merge_spans(
                self.words, np.concatenate(self.starts), np.concatenate(self.ends)
            ),
            items=pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(rows, minlength=len(counts))), ids
            ),
        )


def _build_pattern_sets(items: pa.Table, window: int) -> Iterator[PatternSet]:
    """Yield one pattern set for each distinct pattern length in ``items``."""
    ids = items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = Words.of(items["text"], ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
        ngram_items = ids.take(np.repeat(np.arange(len(ids)), ngram_counts))
        yield PatternSet.of(
            words,
            hashes,
            concat_ranges(words.bounds[:-1], ngram_counts),
            length,
            ngram_items,
        )


def _write_index_shards(items: DataFrame, window: int, share_bytes: int) -> list[str]:
    """Index ``items`` in shards and return the paths of the index files.

    Each shard exceeds ``share_bytes`` by at most one item and produces at most ``window`` files.
    """
    spark = items.sparkSession
    index_dir = create_directory(spark, new_scratch_path(spark, "patterns"))

    def index_shard(key: tuple[pa.Scalar, ...], shard_items: pa.Table) -> pa.Table:
        paths = []
        for pattern_set in _build_pattern_sets(shard_items, window):
            paths.append(f"{index_dir}/{key[0].as_py():06d}-{pattern_set.length}.arrow")
            pattern_set.save(paths[-1])
        return pa.table({"path": pa.array(paths, pa.string())})

    with scratch_scope(spark):
        # Order by size so that short items, which need separate indexes, are concentrated in the first shards.
        cumulative = with_running_totals(
            items.distinct(), ["size", "item_id", "text"], filled="size"
        )
        sharded = cumulative.withColumn(
            "share", expr(f"(filled - 1) div {share_bytes}")
        )
        # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
        grouped = sharded.repartition(get_shuffle_partitions(spark), "share").groupBy(
            "share"
        )
        return sorted(
            path
            for (path,) in grouped.applyInArrow(index_shard, "path string").collect()
        )


def _search_patterns(
    get_pattern_sets: Callable[[], Iterable[PatternSet]], chunk_bytes: int
) -> Column:
    """Return a UDF column that searches ``text``, iterating over the pattern sets once per ``chunk_bytes``."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_blocks(batches, chunk_bytes):
            blocks = [BlockMatches(texts) for texts in text_blocks([chunk])]
            for pattern_set in get_pattern_sets():
                for block in blocks:
                    block.search_for(pattern_set)
            yield from map(BlockMatches.by_text, blocks)

    return arrow_udf(scan, HITS_SCHEMA)("text")


def _last_block_offset(length: int) -> int:
    return max(length - BLOCK_WORDS, 0)


def _block_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    combined = hashes[starts]
    for offset in range(1, min(BLOCK_WORDS, length)):
        combined = combined * GOLDEN_RATIO_64 + hashes[starts + offset]
    return combined


def _hash_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map each hash to a slot using its high bits. The size of ``table`` must be a power of two."""
    return hashes >> (64 - (len(table) - 1).bit_length())


def _bucket_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Pack the suffix hash into the high bits and the prefix hash into the low bits, so keys sort by suffix first."""
    suffix_hashes = _block_hashes(hashes, starts + _last_block_offset(length), length)
    return (suffix_hashes << 32) | (_block_hashes(hashes, starts, length) >> 32)


def _join_ngrams(words: Words, starts: np.ndarray, length: int) -> pa.Array:
    tokens = words.spelled((starts[:, None] + np.arange(length)).ravel())
    ngrams = pa.LargeListArray.from_arrays(np.arange(len(starts) + 1) * length, tokens)
    return pc.binary_join(ngrams, pa.scalar(b" ", pa.large_binary()))


def _distinct_pairs(rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((rows << 32) | ids), 1 << 32)
