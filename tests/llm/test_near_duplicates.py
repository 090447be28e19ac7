"""Test near-duplicate groups against a brute-force pairwise comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import near_duplicates
from halfstar.llm.jobs import near_duplicate_report
from halfstar.llm.minhash import BAND_HASHES, SimilarityConfig, filter_candidate_pairs
from halfstar.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows


def expected_duplicate_groups(rows, width):
    tokenized = [split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    groups = [{idx} for idx in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and 9 * len(a & b) >= 4 * (len(a) + len(b))
        ):
            merged = groups[i] | groups[j]
            for idx in merged:
                groups[idx] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        min_doc_id = min(
            (rows[idx][0] for idx in group if rows[idx][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def make_signature_pairs(num_shared, num_unique):
    """Compare MinHash signatures for 500 pairs of sets with ``num_shared`` common words and ``num_unique`` unique words each."""
    config = SimilarityConfig(shingle_words=1)
    texts = [
        " ".join(
            f"{pair}-{word}"
            for word in range(
                side * num_unique, side * num_unique + num_shared + num_unique
            )
        )
        for pair in range(500)
        for side in (0, 1)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    left = np.arange(0, 1000, 2)
    passed, _ = filter_candidate_pairs(
        signatures, left, left + 1, np.zeros(1000, int), config.least_matches()
    )
    return signatures[left] == signatures[left + 1], passed


def test_pairs_at_threshold_share_a_band_and_pass_sequential_test():
    matches, passed = make_signature_pairs(80, 10)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.mean(axis=1).std() == pytest.approx(
        (0.8 * 0.2 / matches.shape[1]) ** 0.5, rel=0.15
    )
    assert (
        matches.reshape(500, -1, BAND_HASHES).all(axis=2).any(axis=1).all()
        and len(passed) == 500
    )


def test_pairs_well_below_threshold_are_pruned():
    assert len(make_signature_pairs(50, 25)[1]) == 0


def test_pruning_bounds_match_beta_posterior():
    grid = np.linspace(0, 1, 200_001)
    for num_hashes, min_matches in SimilarityConfig().least_matches().items():
        densities = [
            grid**matches * (1 - grid) ** (num_hashes - matches)
            for matches in (min_matches - 1, min_matches)
        ]
        prob_below_bound, prob_at_bound = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below_bound < 1e-5 <= prob_at_bound


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("session", "tile_nodes"), [("roomy", 256), ("roomy", 12), ("cramped", 3)]
)
def test_groups_near_threshold_match_reference_for_any_tile_size(
    sessions, session, tile_nodes
):
    rows = [
        (seed, apply_random_edits(make_random_text(seed % 2, 90), seed, 1 + seed % 3))
        for seed in range(120)
    ]
    rows += [
        (
            500 + step,
            " ".join(make_random_text(7, 400).split()[8 * step : 8 * step + 100]),
        )
        for step in range(30)
    ]
    rows += [(1000 + copy, make_random_text(8, 40)) for copy in range(80)]
    marked = mark_near_duplicates(
        documents(sessions[session], rows), tile_nodes=tile_nodes
    )
    assert_same_rows(marked.drop("text"), list(expected_duplicate_groups(rows, 5)))


def test_templated_pages_match_reference_without_all_pairs_comparison(
    spark, monkeypatch
):
    template = make_random_text(0, 84)
    chunk_counts = []
    rows = [
        (page, f"{template} {make_random_text(page, 16 + page % 9)}")
        for page in range(1, 301)
    ]
    # Documents 401 and 402 share 80 shingles and have 5 and 15 unique ones, so they are exactly at the threshold.
    rows += [
        (401, f"{template} {make_random_text(401, 5)}"),
        *[(402, f"{template} {make_random_text(402, 15)}")] * 2,
    ]
    rows += [(500 + page, f"{text} again") for page, text in rows[:20]]
    original_crossing_tiles = near_duplicates._crossing_tiles

    def spy_crossing_tiles(members, mixed_buckets):
        chunk_counts.append(mixed_buckets.selectExpr("max(other_chunks)").first()[0])
        return original_crossing_tiles(members, mixed_buckets)

    monkeypatch.setattr(near_duplicates, "_crossing_tiles", spy_crossing_tiles)
    expected = list(expected_duplicate_groups(rows, 5))
    assert (402, 95, 401, False) in expected
    assert_same_rows(
        mark_near_duplicates(documents(spark, rows), tile_nodes=2).drop("text"),
        expected,
    )
    assert 0 < max(chunk_counts) <= near_duplicates.CROWDED_ABOVE


def test_duplicate_rows_appear_once_per_tile(spark, monkeypatch):
    rows = [
        (1, f"{make_random_text(1, 60)} more"),
        *[(2, make_random_text(1, 60)), (None, f"{make_random_text(1, 60)} too")] * 200,
    ]
    max_copies = []
    original_by_tile = near_duplicates._by_tile

    def spy_by_tile(tiles):
        max_copies.append(
            tiles.groupBy("tile", "node").count().selectExpr("max(count)").first()[0]
        )
        return original_by_tile(tiles)

    monkeypatch.setattr(near_duplicates, "_by_tile", spy_by_tile)
    assert_same_rows(
        mark_near_duplicates(documents(spark, rows)).drop("text"),
        list(expected_duplicate_groups(rows, 5)),
    )
    assert set(max_copies) == {1}


@pytest.mark.side_by_side
def test_handles_short_texts_exact_threshold_and_edge_cases(spark):
    rows = [
        (1, "a b"),
        (2, "A\nB"),
        (3, "a b c"),
        (None, "a b"),
        (4, "É"),
        (5, "é"),
        (6, ""),
        (7, None),
    ]
    rows += [
        (8, "p q r s t u v w"),
        (9, "p q r s t u v w x"),
        (10, "i j k l m n o"),
        (11, "i j k l m n o z"),
    ]
    rows += make_edge_case_documents()
    assert_same_rows(
        mark_near_duplicates(documents(spark, rows)).drop("text"),
        list(expected_duplicate_groups(rows, 5)),
    )


@pytest.mark.side_by_side
def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(2, "same text"), (2, "same text"), (3, "Same text"), (4, None), (5, None)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        [(2, "same text"), (4, None), (5, None)],
    )


@pytest.mark.side_by_side
def test_deduplication_without_broadcast_handles_hot_keys_and_null_or_duplicate_ids(
    cramped,
):
    expected = [(1, "a b"), (2, "c d"), (None, "e f"), (None, None)]
    rows = [*expected, (None, "A b"), *[(2, "a  B"), (2, "c d"), (None, None)] * 60]
    assert_same_rows(drop_near_duplicates(documents(cramped, rows)), expected)


@pytest.mark.side_by_side
def test_preserves_extra_columns(spark):
    assert_preserves_columns(
        mark_near_duplicates, documents(spark, [(1, "a b"), (2, "a b")]), "kept"
    )


@pytest.mark.side_by_side
def test_report_uses_four_word_shingles(spark, medium_data):
    assert_same_rows(
        near_duplicate_report(spark, medium_data),
        list(expected_duplicate_groups(read_table_rows(medium_data), 4)),
    )
