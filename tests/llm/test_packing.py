"""Test tokenization against the reference tokenizer, and sequence packing against its constraints and lower bounds."""

import json
import math
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.jobs import packing_report
from halfstar.llm.packing import BestFitConfig, pack_pieces
from halfstar.llm.tokens import Encoder, default_tokenizer_path, tokenize_documents
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"  \n\t\u00a0\u3000\x1c\x85\x01.,!×é😀",
    "'s",
    "the",
    "12",
    "<|endoftext|>",
]


@cache
def encoder():
    return Encoder(Path(default_tokenizer_path()).read_text("utf-8"))


def expected_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(range(len(ids), 0, -max_tokens)[::-1]):
            start = max(end - max_tokens, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def get_sequence_lengths(packed_df):
    """Return the piece lengths of each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.select("sequence_id", "offset", "length").collect()):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def make_pieces_df(spark, lengths):
    rows = [(i // 2 or None, 0, length) for i, length in enumerate(lengths)]
    return create_small_df(spark, rows, "doc_id bigint, piece int, length bigint")


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    assert encoder().by_word
    ids, offsets = encoder().encode(pa.array(texts, pa.string()))
    expected = [
        encoder().tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_normalizer_disables_per_word_encoding():
    definition = json.loads(Path(default_tokenizer_path()).read_text("utf-8")) | {
        "normalizer": {"type": "NFKD"}
    }
    nfkd_encoder = Encoder(json.dumps(definition))
    assert not nfkd_encoder.by_word
    assert (
        nfkd_encoder.encode(pa.array(["ﬁne café"]))[0].tolist()
        == nfkd_encoder.tokenizer.encode("ﬁne café").ids
    )


@pytest.mark.parametrize(
    ("fit", "lengths", "sequences"),
    [
        (BestFitConfig(10), [6, 7, 3], [0, 1, 1]),
        (BestFitConfig(10, rule="dot"), [6, 7, 3], [0, 1, 0]),
        (BestFitConfig(10), [6, 6, 3], [0, 1, 0]),
        (BestFitConfig(10, documents=2), [1, 1, 1], [0, 0, 1]),
        (BestFitConfig(10, attention=40), [5, 4, 3], [0, 1, 0]),
        (BestFitConfig(10, documents=4, weights=(0, 1, 0)), [8, 3, 3, 1], [0, 1, 1, 1]),
    ],
)
def test_best_fit_assigns_expected_sequences(fit, lengths, sequences):
    assert fit.place(np.array(lengths))[0].tolist() == sequences


@pytest.mark.side_by_side
def test_edge_case_pieces_match_tokenizer_ids(spark):
    rows = [*make_edge_case_documents(), (1, " the" * 1023), (2, " the" * 1024)]
    docs_df = documents(spark, rows).selectExpr("*", "'other' AS length")
    assert_same_rows(
        tokenize_documents(docs_df, default_tokenizer_path(), 2, 1024),
        list(expected_pieces(rows, 1024)),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_all_capacity_limits_across_shards(spark, rule):
    lengths = sorted(np.random.default_rng(0).integers(1, 60, 3000).tolist())
    sequences = get_sequence_lengths(
        pack_pieces(
            make_pieces_df(spark, lengths),
            BestFitConfig(100, 5, 5000, rule),
            shard_pieces=700,
        )
    )
    assert sorted(length for sequence in sequences for length in sequence) == lengths
    assert all(
        sum(s) <= 100 and len(s) <= 5 and np.dot(s, s) <= 5000 for s in sequences
    )
    assert len(sequences) <= 1.15 * sum(lengths) / 100


@pytest.mark.side_by_side
@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(make_pieces_df(spark, [3, length]), BestFitConfig(10))


@pytest.mark.side_by_side
def test_preserves_extra_columns(spark):
    assert_preserves_columns(
        lambda df: pack_pieces(df, BestFitConfig(10)),
        make_pieces_df(spark, [10, 4, 6, 3]),
        "offset",
    )


@pytest.mark.side_by_side
def test_report_packing_is_near_optimal(spark, medium_data):
    report_df = packing_report(spark, medium_data)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(read_table_rows(medium_data), 1024)
    ]
    assert_same_rows(report_df.drop("sequence_id", "offset"), expected)
    token_counts = list(map(sum, get_sequence_lengths(report_df)))
    assert max(token_counts) <= 1024 and len(token_counts) <= 1.005 * math.ceil(
        sum(token_counts) / 1024
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 11), min_size=1, max_size=40),
    st.sampled_from(["norm", "dot"]),
)
def test_best_fit_matches_brute_force(lengths, rule):
    # Power-of-two capacities keep the costs exact in floating point, so ties are exact too.
    capacity = (16, 4, 128)
    weights = (1.0, 0.5, 2.0)
    sequences = []
    expected = []

    def utilization(pieces):
        return [
            used / limit
            for used, limit in zip(
                (sum(pieces), len(pieces), np.dot(pieces, pieces)), capacity
            )
        ]

    def placement_cost(pieces, length):
        if rule == "norm":
            return sum(
                weight * (1 - used) ** 2
                for weight, used in zip(weights, utilization([*pieces, length]))
            )
        return -sum(
            weight * (1 - used) * demand
            for weight, used, demand in zip(
                weights, utilization(pieces), utilization([length])
            )
        )

    for length in lengths:
        candidates = [
            i
            for i, pieces in enumerate(sequences)
            if max(utilization([*pieces, length])) <= 1
        ]
        best_index = min(
            candidates,
            key=lambda i: placement_cost(sequences[i], length),
            default=len(sequences),
        )
        if not candidates:
            sequences.append([])
        expected.append((best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)
    assert (
        list(
            zip(
                *BestFitConfig(*capacity, rule, weights).place(np.array(lengths)),
                strict=True
            )
        )
        == expected
    )
