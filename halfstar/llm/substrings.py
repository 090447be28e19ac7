"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv parsing.

A text is greedily factorized into the longest substrings that also occur in a reference (Kuruppu,
Puglisi and Zobel, SPIRE 2010). Here the reference is the rest of the corpus, partitioned into blocks
that each have their own suffix array.

Parsing all text against all blocks would be quadratic, so text is routed only to the blocks where
it can have a long factor. The *anchor* of a window is its minimizer: the short n-gram with the lowest
hash. Identical windows have the same anchor, and adjacent windows usually do too; those that do form
a *passage*. A block holds all passages for its anchors, and therefore every occurrence of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from halfstar.functions.expressions import named_exprs
from halfstar.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_text_hash,
    isolate_columns,
    expand_struct,
)
from halfstar.llm.words import (
    Words,
    make_translation_table,
    as_bytes,
    block_slices,
    change_mask,
    merge_spans,
    group_blocks,
    concat_ranges,
    row_blocks,
    ngram_hashes,
    struct_array,
)
from halfstar.operators.joins import salted_join
from halfstar.storage.scratch import materialize

CASE_SENSITIVE_TABLE = make_translation_table()
SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, length bigint"
CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


@isolate_columns("doc_id", "text")
def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_passages: int = 1_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and those within a single document, so no tie-breaking is needed. Duplicate rows count
    as repeats too. Repeats are detected on the original input. Null, empty and short texts are left
    unchanged, and long texts are not truncated. See :mod:`halfstar.llm.corpus` for other row and
    column edge cases.

    :param block_passages: an anchor with more passages than this is treated as skewed, and its windows
        are distributed across all tasks. Affects only the query plan, not the result.
    :return: ``docs`` with the cleaned ``text``, the original ``n_words``, ``n_removed``, and the
        ``removed`` word spans (0-based, end-exclusive).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = with_text_hash(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "text_hash", "text"
    )
    spans = _duplicate_spans(_candidate_passages(texts, window, block_passages), window)
    doc_spans = materialize(
        spans.groupBy(DOCUMENT_KEY).agg(
            *named_exprs(spans="collect_set(struct(start, length))")
        )
    )
    cleaned = arrow_udf(_remove_spans, CLEANED_SCHEMA)("text", "spans")
    return expand_struct(
        join_by_document(with_text_hash(docs), doc_spans), cleaned
    ).drop("text_hash", "spans")


class ReferenceBlock:
    """A word-level suffix array over a block of passages, built by prefix doubling."""

    def __init__(self, passages: pa.Array) -> None:
        words = Words.of(passages, CASE_SENSITIVE_TABLE)
        self.starts = words.bounds[:-1] + np.arange(len(passages))
        self.ends = self.starts + words.counts
        # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
        symbols = np.empty(self.ends[-1] + 1, np.int64)
        symbols[self.ends] = np.arange(len(passages))
        word_ids = words.spelled().dictionary_encode().indices.to_numpy()
        symbols[concat_ranges(self.starts, words.counts)] = len(passages) + word_ids

        # Two positions have the same value in ranks[k] if their suffixes share the first 2**k symbols.
        self.ranks = [symbols]
        while (prefix_length := 1 << (len(self.ranks) - 1)) < words.counts.max():
            rank_pairs = self.ranks[-1] * len(symbols) + np.roll(
                self.ranks[-1], -prefix_length
            )
            self.ranks.append(np.unique(rank_pairs, return_inverse=True)[1])
        self.suffixes = np.argsort(self.ranks[-1])
        self.places = np.empty_like(self.suffixes)
        self.places[self.suffixes] = np.arange(len(symbols))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """For each position, return the length in words of its longest match elsewhere in the block."""
        neighbours = self.suffixes.take(
            self.places[positions] + np.array([[-1], [1]]), mode="wrap"
        )
        lcp = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self.ranks))):
            lcp += (ranks[positions + lcp] == ranks[neighbours + lcp]) * (1 << level)
        return lcp.max(axis=0)

    def greedy_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Parse all passages in lockstep and return each factor's position and length (0 for an unmatched word)."""
        positions, lengths = [], []
        cursors, ends = self.starts, self.ends
        while len(cursors):
            positions.append(cursors)
            lengths.append(self.longest_match(cursors))
            cursors = cursors + np.maximum(lengths[-1], 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(positions), np.concatenate(lengths)

    def long_factors(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, offset and length of matches that together cover every repeated window.

        A greedy parse can split a long match, so windows that cross a factor boundary are checked again.
        """
        positions, lengths = self.greedy_factors()
        passage_ids = np.searchsorted(self.ends, positions)
        first = np.maximum(positions - window + 1, self.starts[passage_ids])
        last = np.minimum(positions - 1, self.ends[passage_ids] - window)
        crossing = np.flatnonzero(
            np.bincount(concat_ranges(first, np.maximum(last - first + 1, 0)))
        )

        positions = np.append(positions, crossing)
        lengths = np.append(lengths, self.longest_match(crossing))
        positions = positions[lengths >= window]
        lengths = lengths[lengths >= window]
        passage_ids = np.searchsorted(self.ends, positions)
        return passage_ids, positions - self.starts[passage_ids], lengths


def _candidate_passages(
    texts: DataFrame, window: int, block_passages: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once. Only hashes are shuffled to find them."""
    schema = f"{SPAN_SCHEMA}, anchor bigint, occurrences bigint"
    anchors = materialize(
        texts.mapInArrow(partial(_find_anchors, window=window), schema)
    )
    repeated_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            *named_exprs(
                occurrences="sum(occurrences)", crowded=f"count(*) > {block_passages}"
            )
        )
        .where("occurrences > 1")
        .drop("occurrences")
    )
    candidates = salted_join(anchors, repeated_anchors, "anchor", "inner").groupBy(
        DOCUMENT_KEY
    )
    candidates = candidates.agg(
        *named_exprs(passages="collect_set(struct(start, length, anchor, crowded))")
    )
    schema = (
        f"{SPAN_SCHEMA}, anchor bigint, crowded boolean, twin boolean, words binary"
    )
    return materialize(
        join_by_document(texts, candidates, "inner").mapInArrow(
            partial(_extract_passages, window=window), schema
        )
    )


def _duplicate_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return word spans that cover exactly the repeated windows. Spans may overlap."""
    columns = [*DOCUMENT_KEY, "start", "length"]
    blocks = passages.where("words IS NOT NULL AND NOT crowded").select(
        *columns, "anchor", "words"
    )
    blocks = blocks.repartition("anchor").sortWithinPartitions("anchor")
    factors = blocks.mapInArrow(
        partial(_factorize_passages, window=window), SPAN_SCHEMA
    )

    # A single window is a long factor if and only if it repeats, and counting avoids sending all copies to one task.
    windows = passages.where("words IS NOT NULL AND crowded")
    repeated_windows = materialize(
        windows.groupBy("words").count().where("count > 1").select("words")
    )
    full_matches = salted_join(
        windows, repeated_windows, "words", "left_semi"
    ).unionByName(passages.where("twin"))
    return factors.unionByName(full_matches.select(columns))


def _find_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per passage. ``occurrences`` is 2 if the anchor repeats within the passage itself."""
    anchor_length = max(window // 3, 1)
    for block in row_blocks(batches):
        words = Words.of(block["text"], CASE_SENSITIVE_TABLE)
        window_starts = words.run_starts(window)
        if not len(window_starts):
            continue
        hashes = ngram_hashes(words.hashes(), anchor_length)
        anchor_positions = _sliding_argmin(hashes, window - anchor_length + 1)[
            window_starts
        ]
        anchors = hashes[anchor_positions]
        indices = np.arange(len(window_starts))
        is_passage_start = change_mask(anchors) | np.isin(
            window_starts, words.bounds, kind="table"
        )
        # The anchor never changes in periodic text, so cap each passage at ``window`` windows.
        is_passage_start = (
            indices - np.maximum.accumulate(indices * is_passage_start)
        ) % window == 0
        first = np.flatnonzero(is_passage_start)
        last = np.flatnonzero(np.roll(is_passage_start, -1))
        rows = words.owners(window_starts[first])
        yield _build_span_batch(
            block,
            rows,
            start=window_starts[first] - words.bounds[rows],
            length=last - first + window,
            anchor=anchors[first].view(np.int64),
            occurrences=np.where(
                anchor_positions[first] == anchor_positions[last], 1, 2
            ),
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the candidate passages from their texts.

    Duplicate passages within a block are flagged as ``twin``, and only the first keeps its ``words``.
    A passage with a skewed anchor is split into its windows, each with a 128-bit digest as ``words``.
    """
    for block in row_blocks(batches):
        words = Words.of(block["text"], CASE_SENSITIVE_TABLE)
        rows = block["passages"].value_parent_indices().to_numpy()
        starts, lengths, anchors, is_skewed = (
            np.asarray(field) for field in block["passages"].flatten().flatten()
        )
        passage_texts = _join_words(words, words.bounds[rows] + starts, lengths)
        codes = (
            pa.array(passage_texts, pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate, is_first = np.bincount(codes)[codes] > 1, change_mask(
            np.maximum.accumulate(codes)
        )

        selected = np.flatnonzero(is_duplicate | ~is_skewed)
        payloads = pa.array(
            [
                passage_texts[i] if is_first[i] and not is_skewed[i] else None
                for i in selected
            ],
            pa.binary(),
        )
        fields = {
            "anchor": anchors[selected],
            "crowded": is_skewed[selected],
            "twin": is_duplicate[selected],
            "words": payloads,
        }
        yield _build_span_batch(
            block,
            rows[selected],
            start=starts[selected],
            length=lengths[selected],
            **fields,
        )

        window_counts = np.where(is_first & is_skewed, lengths - window + 1, 0)
        passage_ids = np.repeat(np.arange(len(rows)), window_counts)
        starts = concat_ranges(starts, window_counts)
        lengths = np.full(len(passage_ids), window)
        digests = map(
            xxhash.xxh3_128_digest,
            _join_words(words, words.bounds[rows[passage_ids]] + starts, lengths),
        )
        fields = {
            "anchor": anchors[passage_ids],
            "crowded": is_skewed[passage_ids],
            "twin": ~is_skewed[passage_ids],
        }
        fields["words"] = pa.array(digests, pa.binary())
        yield _build_span_batch(
            block, rows[passage_ids], start=starts, length=lengths, **fields
        )


def _join_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Return the words of each span, joined by single spaces."""
    byte_ranges = map(
        slice, words.starts[starts].tolist(), words.ends[starts + lengths - 1].tolist()
    )
    spans = (words.data[byte_range] for byte_range in byte_ranges)
    return [b" ".join(span.split()) if b"  " in span else span for span in spans]


def _factorize_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Factorize the passages of each block against the rest of that block."""
    for block in group_blocks(batches, "anchor", "words"):
        encoded = block["words"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
        yield block.select([*DOCUMENT_KEY, "start", "length"]).filter(counts[codes] > 1)

        passage_ids, offsets, lengths = ReferenceBlock(encoded.dictionary).long_factors(
            window
        )
        is_unique = counts[passage_ids] == 1
        rows = first_rows[passage_ids[is_unique]]
        yield _build_span_batch(
            block,
            rows,
            start=block["start"].to_numpy()[rows] + offsets[is_unique],
            length=lengths[is_unique],
        )


def _build_span_batch(
    block: pa.RecordBatch, rows: np.ndarray, **fields: object
) -> pa.RecordBatch:
    return pa.record_batch(
        {**{name: block[name].take(rows) for name in DOCUMENT_KEY}, **fields}
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove the spans from their texts, preserving the whitespace between the remaining words."""
    for texts, spans in (
        (texts[rows], spans[rows])
        for texts, spans in batches
        for rows in block_slices(texts)
    ):
        words = Words.of(texts, CASE_SENSITIVE_TABLE)
        starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
        starts = starts + np.repeat(
            words.bounds[:-1], spans.value_lengths().fill_null(0)
        )
        removed = merge_spans(words, starts, starts + lengths)

        cleaned = as_bytes(texts)
        n_removed = np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(removed.value_lengths()):
            span_starts, span_ends = (
                words.bounds[row] + field.to_numpy()
                for field in removed[row].values.flatten()
            )
            keep_starts = np.append(0, words.ends[span_ends - 1] - words.offsets[row])
            keep_ends = np.append(
                words.starts[span_starts] - words.offsets[row], len(cleaned[row])
            )
            head, *rest = map(
                cleaned[row].__getitem__, map(slice, keep_starts, keep_ends)
            )
            cleaned[row] = b"".join([head, *map(bytes.lstrip, rest)]).rstrip()
            n_removed[row] = (span_ends - span_starts).sum()
        text = pa.array(cleaned, pa.binary(), mask=np.asarray(texts.is_null())).view(
            pa.string()
        )
        yield struct_array(
            text=text, n_words=words.counts, n_removed=n_removed, removed=removed
        )
