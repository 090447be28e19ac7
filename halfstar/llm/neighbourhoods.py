"""Words in a reduced alphabet and their one-edit neighbourhoods: the work of :mod:`halfstar.llm.spelling`'s tasks.

A reduced word is known by its *key*, a polynomial in its symbols. The key of an edited word follows
from the keys of its prefixes, so a neighbourhood costs time in proportion to the word's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.words import (
    GOLDEN_RATIO_64,
    binary_array,
    block_slices,
    change_mask,
    lengths_to_offsets,
    concat_ranges,
)

BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
NEIGHBOURS_PER_BATCH = 1 << 19

REDUCED_SCHEMA = "word string, reduced binary, key bigint"
NEIGHBOURS_SCHEMA = "origin bigint, key bigint"


@dataclass(frozen=True)
class ReducedAlphabet:
    """Hashes letters to the symbols 1 to ``size``, by code point modulo ``size``. Symbol 0 terminates a word."""

    size: int

    def reduce(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each ``word`` with its reduced form and key, as :data:`REDUCED_SCHEMA` rows."""
        for words in (
            batch["word"][rows]
            for batch in batches
            for rows in block_slices(batch["word"])
        ):
            code_points, offsets = _code_points(words)
            symbols = (code_points % self.size + 1).astype(
                np.min_scalar_type(self.size)
            )
            symbols[offsets[1:] - 1] = 0
            reduced = binary_array(symbols, offsets * symbols.itemsize).cast(
                pa.binary()
            )
            keys = _prefix_keys(symbols, offsets)[0][offsets[1:] - 1]
            yield pa.record_batch(
                {"word": words, "reduced": reduced, "key": keys.view(np.int64)}
            )

    def neighbourhoods(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield :data:`NEIGHBOURS_SCHEMA` rows for each ``reduced`` word and its distinct one-edit variants."""
        for batch in batches:
            for rows in block_slices(
                batch["reduced"], max(NEIGHBOURS_PER_BATCH // (2 * self.size), 1)
            ):
                symbols = np.frombuffer(
                    b"".join(batch["reduced"][rows].to_pylist()),
                    np.min_scalar_type(self.size),
                )
                for origins, keys in self._edits(symbols):
                    yield pa.record_batch(
                        {"origin": origins.view(np.int64), "key": keys.view(np.int64)}
                    )

    def _edits(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_letter = symbols > 0
        offsets = np.append(0, np.flatnonzero(~is_letter) + 1)
        prefix_keys, powers = _prefix_keys(symbols, offsets)
        word_keys = np.repeat(prefix_keys[~is_letter], np.diff(offsets))
        suffix_keys = word_keys - prefix_keys - symbols * powers

        yield word_keys[~is_letter], word_keys[~is_letter]
        # Within a run of one symbol, deleting or inserting that symbol gives the same word at every position.
        deletable = is_letter & change_mask(symbols)
        yield word_keys[deletable], (prefix_keys + suffix_keys * BASE_INVERSE)[
            deletable
        ]
        substitution_keys = prefix_keys + suffix_keys
        insertion_keys = prefix_keys + (word_keys - prefix_keys) * GOLDEN_RATIO_64
        for symbol in range(1, self.size + 1):
            for partial_keys, mask in (
                (substitution_keys, is_letter & (symbols != symbol)),
                (insertion_keys, symbols != symbol),
            ):
                yield word_keys[mask], (partial_keys + np.uint64(symbol) * powers)[mask]


def one_edit_apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose ``word`` and ``other`` differ by exactly one inserted, deleted or substituted code point.

    This holds when their common prefix and common suffix cover all but one letter of the longer word.
    """
    for pairs in (
        batch[rows] for batch in batches for rows in block_slices(batch["word"])
    ):
        (left_chars, left_offsets), (right_chars, right_offsets) = _code_points(
            pairs["word"]
        ), _code_points(pairs["other"])
        min_lengths, max_lengths = np.sort(
            [np.diff(left_offsets) - 1, np.diff(right_offsets) - 1], axis=0
        )
        positions = concat_ranges(np.zeros_like(min_lengths), min_lengths + 1)
        pair_indices = np.repeat(np.arange(len(pairs)), min_lengths + 1)
        affix_lengths = 0
        for left_starts, right_starts, deltas in (
            (left_offsets[:-1], right_offsets[:-1], positions),
            (left_offsets[1:] - 2, right_offsets[1:] - 2, -positions),
        ):
            chars_match = (
                left_chars[left_starts[pair_indices] + deltas]
                == right_chars[right_starts[pair_indices] + deltas]
            )
            affix_lengths += np.minimum.reduceat(
                np.where(chars_match, min_lengths[pair_indices], positions),
                lengths_to_offsets(min_lengths + 1)[:-1],
            )
        words_differ = np.asarray(pc.not_equal(pairs["word"], pairs["other"]))
        yield pairs.filter(
            words_differ
            & (max_lengths - min_lengths <= 1)
            & (affix_lengths >= max_lengths - 1)
        )


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, with a separator after each word, and the word offsets."""
    code_points = np.frombuffer(
        " ".join([*words.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)


def _prefix_keys(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each symbol, the key of the preceding prefix of its word and the power of the base at its position."""
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(), GOLDEN_RATIO_64))[
        concat_ranges(np.zeros_like(lengths), lengths)
    ]
    terms = symbols * powers
    prefix_sums = np.cumsum(terms) - terms
    return prefix_sums - np.repeat(prefix_sums[offsets[:-1]], lengths), powers
