"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from halfstar.llm.words import (
    SPACE,
    as_bytes,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_blocks,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each distinct word is encoded once per block of this size.
TEXT_BLOCK_BYTES = 16 << 20
WORDS_PER_CALL = 256
# A byte-level BPE token never spans a letter followed by one of these characters.
SPLIT_PUNCTUATION = b".,:;!?"
# The pre-tokenizer never splits a word that matches this pattern, so its expensive regex can be skipped.
LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Those words are batched into one call, delimited by a character that appears in no BPE merge.
SEPARATOR = "\x01"
# The possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = bytes(
    {chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()}
)
LETTERS = string.ascii_letters.encode()


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split documents longer than ``max_tokens`` into chunks.

    Only a document's first chunk can be shorter than ``max_tokens``. A null or empty text yields one chunk
    containing just ``end_id``. Every row is encoded, including duplicates and rows with a null id, and an
    empty input yields no chunks. Columns other than ``doc_id`` and ``text`` are ignored.

    :param tokenizer_file: path to a ``tokenizers`` library file. Executors do not need access to it.
    :return: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs at least one token")
    tokenize = partial(
        _tokenize_and_chunk,
        definition=Path(tokenizer_file).read_text("utf-8"),
        end_id=end_id,
        max_tokens=max_tokens,
    )
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    ).mapInArrow(tokenize, PIECES_SCHEMA)


class Encoder:
    """A tokenizer wrapper that encodes each distinct word once per block, when doing so cannot change the ids."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_word_splitting_safe(json.loads(definition))
        if self.by_word:
            self.unsplit = Tokenizer(self.tokenizer.model)
            self.unsplit.pre_tokenizer = _byte_level_pre_tokenizer()
            (self.separator_id,) = self.unsplit.encode(SEPARATOR).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            ids = [
                np.array(
                    *_encode_batch(self.tokenizer, [text.decode()]), TOKEN_ID_DTYPE
                )
                for text in as_bytes(texts)
            ]
            return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
        words, text_offsets = _dictionary_encode_words(texts)
        ids, order = self._encode_words(words.dictionary.cast(pa.large_string()))
        ids = ids.take(np.argsort(order)).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _encode_words(self, words: pa.Array) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return the token ids of each word and the order in which the words were encoded."""
        is_latin = np.asarray(pc.match_substring_regex(words, LATIN_WORD_PATTERN))
        joined_batches = (
            SEPARATOR.join([*batch, ""])
            for batch in batched(words.filter(is_latin).to_pylist(), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                _encode_batch(self.unsplit, [text])[0] for text in joined_batches
            ),
            TOKEN_ID_DTYPE,
        )
        separators = np.flatnonzero(ids == self.separator_id)
        offsets = np.append(0, separators - np.arange(len(separators)))
        parts = [pa.LargeListArray.from_arrays(offsets, np.delete(ids, separators))]
        for batch in batched(words.filter(~is_latin).to_pylist(), WORDS_PER_CALL):
            parts.append(pa.array(_encode_batch(self.tokenizer, batch), parts[0].type))
        return pa.concat_arrays(parts), np.argsort(~is_latin, kind="stable")


def _encode_batch(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _byte_level_pre_tokenizer() -> pre_tokenizers.ByteLevel:
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def _is_word_splitting_safe(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never span :func:`_safe_split_points`."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    ((separator, _),) = _byte_level_pre_tokenizer().pre_tokenize_str(SEPARATOR)
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not model.get("ignore_merges")
        and [token for token in model["vocab"] if separator in token] == [separator]
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts and the offsets that delimit each text's words."""
    raw = as_bytes(texts)
    data = np.frombuffer(b"".join(raw), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, raw)))
    raw.clear()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_safe_split_points(data)] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, text_offsets
    )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Find spaces that are definitely not followed by whitespace, and punctuation that follows an ASCII letter."""
    spaces = np.flatnonzero(data[:-1] == SPACE)
    punctuation = np.flatnonzero(_byte_mask(data[1:], SPLIT_PUNCTUATION)) + 1
    return np.append(
        spaces[~_byte_mask(data[spaces + 1], WHITESPACE_LEAD_BYTES)],
        punctuation[_byte_mask(data[punctuation - 1], LETTERS)],
    )


def _byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition)
    for block in row_blocks(batches, TEXT_BLOCK_BYTES):
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        # Spark reuses Python workers, so Arrow would otherwise retain their largest buffers indefinitely.
        pa.default_memory_pool().release_unused()
        num_chunks = -(-doc_lengths // max_tokens)
        row_idx = np.repeat(np.arange(len(block)), num_chunks)
        chunk_idx = concat_ranges(np.zeros_like(num_chunks), num_chunks)
        ends = doc_lengths[row_idx] - (num_chunks[row_idx] - 1 - chunk_idx) * max_tokens
        lengths = np.minimum(ends, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": binary_array(
                    ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )
