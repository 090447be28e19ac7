"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from halfstar.llm.hash_arrays import (
    PARTIAL_SUMS_SCHEMA,
    compute_partial_sums,
    write_table,
)
from halfstar.llm.jobs import perplexity_report
from halfstar.llm.language_model import (
    load_language_model,
    score_documents,
    train_language_model,
)
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    spelled,
    read_table_rows,
    split_words,
)


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney, with ``None`` as the start token and the empty string as the end token."""

    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        counts, self.levels = (
            Counter(ngram for text in texts for ngram in self.grams(text)),
            [],
        )
        for _ in range(order):
            n, totals, discount_mass = Counter(counts.values()), Counter(), Counter()
            estimable = (1, 2, 3) if n[1] * n[2] * n[3] * n[4] else ()
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in estimable
            ]
            discounts = (
                [0, *discounts]
                if discounts and min(discounts) > 0
                else [0, 0.5, 1, 1.5]
            )
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                discount_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, totals, discount_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[None] * (self.order - 1), *split_words(text, lower=True), ""]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        prob = 1 / (len(self.tokens) + 1)
        for length, (counts, discounts, totals, discount_mass) in enumerate(
            self.levels, 1
        ):
            count = counts[ngram[-length:]]
            context = ngram[-length:-1]
            if totals[context]:
                prob = (
                    count - discounts[min(count, 3)] + discount_mass[context] * prob
                ) / totals[context]
        return prob

    def scores(self, texts):
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        for ngrams in map(self.grams, texts):
            counts = [self.tokens[ngram[-1]] for ngram in ngrams]
            base_score = sum(
                math.log10((count + 1) / smoothed_total) for count in counts
            )
            yield len(ngrams), sum(map(bool, counts)), base_score, sum(
                math.log10(self.chance(ngram)) for ngram in ngrams
            )


def make_skewed_texts(count):
    rng = random.Random(1)
    return [
        " ".join(spelled(int(rng.paretovariate(0.5))) for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


def assert_scores_match_reference(rows, texts, reference):
    actual = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    np.testing.assert_allclose(
        actual, list(reference.scores(texts)), rtol=1e-7, atol=1e-7
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNey(make_skewed_texts(100), 3)
    for context in [(None, None), (None, "b"), ("b", "b"), ("new", "b"), ("b", "new")]:
        assert sum(
            reference.chance((*context, token)) for token in [*reference.tokens, "new"]
        ) == pytest.approx(1)


@pytest.mark.side_by_side
@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_sharded_models_of_any_order_match_reference(spark, order):
    rows = [
        *enumerate(make_skewed_texts(400)),
        *make_edge_case_documents()[: None if order == 3 else -1],
    ]
    model = train_language_model(documents(spark, rows[50:]), order, shard_bytes=60_000)
    assert model.levels[0].table.shards > 2
    scored = score_documents(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert_scores_match_reference(
        scored,
        [row.text for row in scored],
        ReferenceKneserNey([text for _, text in rows[50:]], order),
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("session", "shard_bytes"), [("roomy", 4 << 20), ("cramped", 100_000)]
)
def test_model_too_large_to_memory_map_matches_reference(
    sessions, session, shard_bytes
):
    # Pad the texts so that a small number of tokens spans several blocks.
    padded = [
        (doc_id, text + " " * 25_000)
        for doc_id, text in enumerate(make_skewed_texts(400))
    ]
    rows = [*padded, *make_edge_case_documents()[:-1], *[(7, "b b c")] * 200]
    spark = sessions[session]
    model = train_language_model(
        documents(spark, rows[50:]), shard_bytes=shard_bytes, mapped_shards=1
    )
    scored = score_documents(documents(spark, rows), model, mapped_shards=1).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    assert_scores_match_reference(
        scored,
        [row.text for row in scored],
        ReferenceKneserNey([text for _, text in rows[50:]], 3),
    )


@pytest.mark.side_by_side
def test_shuffle_scoring_handles_long_texts_extra_columns_and_empty_input(spark):
    docs = documents(spark, make_edge_case_documents())
    model = train_language_model(docs, order=2)
    mapped_df = score_documents(docs, model)
    shuffled_df = score_documents(docs, model, mapped_shards=0)
    assert shuffled_df.dtypes == mapped_df.dtypes and Counter(
        shuffled_df.collect()
    ) == Counter(mapped_df.collect())
    assert score_documents(documents(spark, []), model, mapped_shards=0).collect() == []
    short_docs = documents(spark, [(1, "a b c"), (2, None)])
    assert_preserves_columns(
        lambda df: score_documents(df, model, mapped_shards=0), short_docs, "score"
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("texts", [[], [None], ["a a b"]])
def test_tiny_models_can_be_saved_and_loaded(spark, tmp_path, texts):
    model_dir = str(tmp_path / "a model")
    train_language_model(documents(spark, list(enumerate(texts))), folder=model_dir)
    model = load_language_model(spark, model_dir)
    docs = documents(spark, [(1, "a b c"), (2, None)])
    scored = score_documents(docs, model).collect()
    assert_scores_match_reference(
        scored, [row.text for row in scored], ReferenceKneserNey(texts, 3)
    )
    assert_preserves_columns(lambda df: score_documents(df, model), docs, "score")


@pytest.mark.side_by_side
def test_write_table_merges_compressed_and_uncompressed_partial_sums(spark, tmp_path):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2_000, np.uint64)
    rows = [
        row
        for subset in (hashes, hashes[:30])
        for batch in compute_partial_sums(
            subset, [np.ones(len(subset)), np.full(len(subset), 0.25)], 3
        )
        for row in batch.to_pylist()
    ]
    assert {row["packed"] for row in rows} == {True, False}
    partial_sums = create_small_df(
        spark, [tuple(row.values()) for row in rows], PARTIAL_SUMS_SCHEMA
    )
    table, _ = write_table(
        partial_sums,
        str(tmp_path / "t"),
        3,
        2,
        lambda sums: (sums, [0]),
        whole_hashes=True,
    )
    assert table.get(hashes).T.tolist() == [[2, 0.5]] * 30 + [[1, 0.25]] * 1_970


@pytest.mark.side_by_side
@pytest.mark.parametrize("whole_hashes", [False, True])
def test_table_lookup_returns_sums_and_zero_for_missing_hashes(
    spark, tmp_path, whole_hashes
):
    present, absent = np.random.default_rng(0).integers(
        0, 2**64, (2, 20_000), np.uint64
    )
    present[:2] = 0, 2**64 - 1
    hashes = np.concatenate([present, present[:100]])
    rows = [
        tuple(row.values())
        for batch in compute_partial_sums(hashes, [np.ones(len(hashes))], 7)
        for row in batch.to_pylist()
    ]
    partial_sums = create_small_df(spark, rows * 2, PARTIAL_SUMS_SCHEMA)
    table, _ = write_table(
        partial_sums,
        str(tmp_path / "t"),
        7,
        1,
        lambda sums: (sums, [0]),
        whole_hashes=whole_hashes,
    )
    assert (
        table.get(present)[0].tolist() == [4] * 100 + [2] * 19_900
        and not table.get(absent).any()
    )


@pytest.mark.side_by_side
def test_report_trains_on_six_of_seven_folds(spark, small_data):
    texts = dict(read_table_rows(small_data))
    report = perplexity_report(spark, small_data).collect()
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    assert (
        len(report) == len(texts)
        and {row.doc_id for row in report if row.held_out} == held_out
    )
    assert {row.train_tokens for row in report} == {reference.tokens.total()}
    assert_scores_match_reference(
        report, [texts[row.doc_id] for row in report], reference
    )
    assert sum(row.score - row.base_score for row in report if row.held_out) > 0
