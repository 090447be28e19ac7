"""Test repeated passage removal against brute-force n-gram counts."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.jobs import repeated_passage_report
from halfstar.llm.substrings import ReferenceBlock, remove_repeated_passages
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def expected_deduplicated_words(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield words, [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_matches_reference(session, rows, window, **options):
    cleaned_rows = remove_repeated_passages(
        documents(session, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_rows
    ]
    reference = zip(
        rows,
        expected_deduplicated_words([text for _, text in rows], window),
        strict=True,
    )
    expected = [
        (doc_id, len(words), len(words) - len(kept_words), kept_words)
        for (doc_id, _), (words, kept_words) in reference
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(
    st.lists(
        st.lists(st.sampled_from("ab"), min_size=4, max_size=12).map(" ".join),
        min_size=1,
        max_size=5,
    )
)
def test_long_factors_cover_exactly_the_repeated_windows(passages):
    removal_masks = [np.zeros(len(passage.split()), bool) for passage in passages]
    for passage, offset, length in zip(
        *ReferenceBlock(pa.array(passages)).long_factors(4), strict=True
    ):
        removal_masks[passage][offset : offset + length] = True
    actual = [
        np.array(passage.split())[~mask].tolist()
        for passage, mask in zip(passages, removal_masks, strict=True)
    ]
    assert actual == [
        kept_words for _, kept_words in expected_deduplicated_words(passages, 4)
    ]


def test_finds_match_spanning_greedy_factor_boundary():
    block = ReferenceBlock(pa.array(["x a b c d", "x a b y", "a b c d"]))
    positions, lengths = block.greedy_factors()
    assert lengths[positions < 5].tolist() == [3, 2]
    assert (0, 1, 4) in zip(*block.long_factors(4), strict=True)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("session", "block_passages"), [("roomy", 1000), ("cramped", 3)]
)
@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (6, 4), (12, 2)])
def test_matches_reference_on_random_repetitive_texts(
    sessions, session, block_passages, window, vocabulary
):
    rows = [
        (
            seed,
            make_random_text(seed, seed, vocabulary).replace(
                " ", " \n"[: 1 + seed % 2]
            ),
        )
        for seed in range(80)
    ]
    assert_matches_reference(
        sessions[session], rows, window, block_passages=block_passages
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_passages", [1000, 5])
def test_matches_reference_on_injected_duplicates_and_edge_cases(spark, block_passages):
    shared_passage = make_random_text(1, 60)
    intra_doc_passage = make_random_text(2, 35)
    rows = [
        (
            seed,
            f"{make_random_text(seed, seed % 40)} {shared_passage}\n{make_random_text(-seed - 500, seed % 7)}",
        )
        for seed in range(10, 200)
    ]
    rows += [
        (1, f"{intra_doc_passage} between {intra_doc_passage}"),
        (2, f"p {make_random_text(3, 34)} q"),
        (3, f"r {make_random_text(3, 34)} s"),
    ]
    rows += [
        (4, "once " * 35),
        (5, "twice " * 36),
        (6, "tick tock " * 400),
        (7, shared_passage.upper()),
    ]
    assert_matches_reference(
        spark, rows + make_edge_case_documents(), 35, block_passages=block_passages
    )


@pytest.mark.side_by_side
def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "One\ttwo\na b c\nthree  four"),
        (2, "a  b c end"),
        (3, None),
        (4, " as\nit is "),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows), 3)
    cleaned_df = cleaned_df.select("doc_id", "text", "removed.start", "removed.end")
    expected = [
        (1, "One\ttwo\nthree  four", [2], [5]),
        (2, "end", [0], [3]),
        *((*row, [], []) for row in rows[2:]),
    ]
    assert_same_rows(cleaned_df, expected)


@pytest.mark.side_by_side
def test_preserves_extra_columns(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, "b c d e")])
    assert_preserves_columns(
        lambda df: remove_repeated_passages(df, 3), docs_df, "n_removed"
    )


@pytest.mark.side_by_side
def test_report_hashes_remaining_words(spark, medium_data):
    ids, texts = zip(*read_table_rows(medium_data), strict=True)
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (words, kept_words) in zip(
            ids, expected_deduplicated_words(texts, 35), strict=True
        )
    ]
    assert_same_rows(repeated_passage_report(spark, medium_data), expected)
