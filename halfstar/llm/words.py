"""Splitting and hashing the texts of an Arrow batch inside a task, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION_AND_WHITESPACE = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)

# A task works on this much text at a time, which keeps its arrays small whatever the size of a batch.
BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
VECTORISED_WORD_BYTES = 32


def make_translation_table(
    separators: bytes = WHITESPACE, lower: bool = False
) -> bytes:
    """A table for :meth:`Words.of` that turns ``separators`` into spaces and may lower-case A to Z."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower else table


@dataclass(frozen=True)
class Words:
    """The words of several texts, laid end to end.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and has the
    words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, table: bytes) -> Words:
        """Split texts by an :func:`alphabet`. A null text has no words."""
        raw = as_bytes(texts)
        data = b" ".join([b"", *raw, b" " * 8]).translate(table)
        inside = np.frombuffer(data, np.uint8) != SPACE
        starts, ends = (
            (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        offsets = np.cumsum([1, *(len(text) + 1 for text in raw)])
        return Words(data, starts, ends, offsets, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of the words at ``positions`` belongs to."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def run_starts(self, length: int) -> np.ndarray:
        """Every position at which ``length`` words of one text begin."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def spelled(self, positions: np.ndarray | slice = slice(None)) -> pa.Array:
        """The bytes of the words at ``positions``."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, edges).take(
            2 * np.arange(len(self.starts))[positions]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        eight_from = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix(
            (eight_from[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, VECTORISED_WORD_BYTES, 8):
            left = lengths[longer] - done
            more = (
                eight_from[self.starts[longer] + done]
                & LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix(hashes[longer] ^ more)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text, none for a null one."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def binary_array(data: bytes | np.ndarray, edges: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte ``edges``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(edges, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position that has enough words after it, the hash of the ``length`` words from there."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + count]
    return mix(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several stretches begins if they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    edges = lengths_to_offsets(lengths)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Mark the first value and each one that differs from the one before."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def merge_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Merge ranges of word positions into each text's maximal spans, counted from its first word."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    owners = words.owners(starts)
    opens = change_mask(owners) | (starts > np.roll(reach, 1))
    owners = owners[opens]
    first_word = words.bounds[owners]
    spans = struct_array(
        start=starts[opens] - first_word, end=reach[np.roll(opens, -1)] - first_word
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(len(words.bounds))), spans
    )


def struct_array(**fields: object) -> pa.StructArray:
    """An Arrow struct column from its fields."""
    return pa.record_batch(fields).to_struct_array()


def block_slices(texts: pa.Array, most_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of rows with about ``most_bytes`` of text. No text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(
        change_mask(lengths_to_offsets(sizes)[:-1] // most_bytes)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


def text_blocks(
    columns: Iterable[pa.Array], most_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """The texts that a task is given, in blocks of bounded size."""
    return (
        texts[rows] for texts in columns for rows in block_slices(texts, most_bytes)
    )


def row_blocks(
    batches: Iterable[pa.RecordBatch], most_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows that a task is given, in blocks with a bounded amount of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], most_bytes)
    )


def group_blocks(
    batches: Iterable[pa.RecordBatch], key: str, payload: str
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by the integer ``key``, in blocks of bounded ``payload`` that split no key."""
    waiting: list[pa.RecordBatch] = []
    for block in (
        batch[rows] for batch in batches for rows in block_slices(batch[payload])
    ):
        keys = block[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (waiting and waiting[-1][key][0] != block[key][0]):
            yield pa.concat_batches([*waiting, block[:last_group]])
            waiting = []
        waiting.append(block[last_group:])
    if waiting:
        yield pa.concat_batches(waiting)
