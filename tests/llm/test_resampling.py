"""Test importance weights against reference n-gram counts, and sampling against its expected probabilities."""

import math
from collections import Counter
from itertools import pairwise
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from halfstar.llm.jobs import quality_selection
from halfstar.llm.resampling import ImportanceModel, fit_importance, resample
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

UNIFORM_MODEL = ImportanceModel(np.zeros(16))


def ngrams(text):
    words = split_words(text, lower=True)
    return [*words, *pairwise(words)]


def log_likelihood(counts, text):
    return sum(
        math.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**18)
        for ngram in ngrams(text)
    )


def test_log_weight_equals_log_likelihood_ratio(spark):
    raw_rows = [
        (seed, make_random_text(seed, seed, 3 + seed % 4)) for seed in range(1, 40)
    ] + [(40, "A b"), (41, None)]
    model = fit_importance(documents(spark, raw_rows[3::4]), documents(spark, raw_rows))
    target_counts = Counter(
        ngram for _, text in raw_rows[3::4] for ngram in ngrams(text)
    )
    raw_counts = Counter(ngram for _, text in raw_rows for ngram in ngrams(text))
    texts = [text for _, text in raw_rows[:-1]]
    expected = np.array(
        [
            log_likelihood(target_counts, text) - log_likelihood(raw_counts, text)
            for text in texts
        ]
    )
    np.testing.assert_allclose(model.log_weights(pa.array(texts), None), expected)
    np.testing.assert_allclose(
        model.log_weights(pa.array(texts), 10)[[4, 19]], expected[[4, 19]] * [1, 0.5]
    )


def test_samples_documents_in_proportion_to_weights(spark):
    docs_df = documents(spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(40_000)])
    model = fit_importance(documents(spark, list(enumerate("aaab"))), docs_df)
    sample_counts = Counter(
        row.text for row in resample(docs_df, model, 0.04).where("kept").collect()
    )
    assert sample_counts.total() == 1600 and sample_counts["a"] / 1600 == pytest.approx(
        0.75, abs=0.035
    )


def gumbel_noise(doc_id, text, seed=0):
    state = 42
    for value in (doc_id, xxhash.xxh64_intdigest(text.encode(), 42), seed):
        state = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), state)
    return -math.log(-math.log(((state >> 12) + 0.5) / 2**52))


def test_selection_matches_gumbel_top_k_of_unnormalized_weights(spark, tmp_path):
    rows = [(seed, make_random_text(seed, 5 + 17 * seed, 4)) for seed in range(60)]
    labels = [(doc_id, int(doc_id % 3 == 0), 0) for doc_id, _ in rows]
    target_counts, raw_counts = (
        Counter(ngram for _, text in subset for ngram in ngrams(text))
        for subset in (rows[::3], rows)
    )
    weights = {
        doc_id: log_likelihood(target_counts, text) - log_likelihood(raw_counts, text)
        for doc_id, text in rows
    }
    ranked_rows = sorted(rows, key=lambda row: -weights[row[0]] - gumbel_noise(*row))
    expected = [
        (doc_id, weights[doc_id], rank, rank <= 20)
        for rank, (doc_id, _) in enumerate(ranked_rows, 1)
    ]
    assert_same_rows(
        quality_selection(spark, write_corpus(tmp_path, documents=rows, labels=labels)),
        expected,
    )


def test_breaks_ties_by_ascending_id_with_nulls_first(spark):
    ranked_df = resample(
        documents(spark, [(2, ""), (None, " "), (1, None), (3, "word")]),
        UNIFORM_MODEL,
        1,
    )
    assert_same_rows(
        ranked_df.select("doc_id", "rank"), [(3, 1), (None, 2), (1, 3), (2, 4)]
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(doc_id, "same") for doc_id in range(50)])
    sampled_df = resample(docs_df, UNIFORM_MODEL, 0.5)
    assert_same_rows(resample(docs_df.repartition(7), UNIFORM_MODEL, 0.5), sampled_df)
    assert sorted(resample(docs_df, UNIFORM_MODEL, 0.5, seed=1).collect()) != sorted(
        sampled_df.collect()
    )


def test_returns_all_edge_case_rows_and_never_samples_texts_without_words(spark):
    rows = make_edge_case_documents()
    model = fit_importance(documents(spark, []), documents(spark, rows))
    expected = [(doc_id, bool(split_words(text))) for doc_id, text in rows]
    assert_same_rows(
        resample(documents(spark, rows), model, 1).select("doc_id", "kept"), expected
    )


def test_preserves_extra_columns(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    assert_preserves_columns(
        lambda df: resample(df, UNIFORM_MODEL, 0.5), docs_df, "rank"
    )


def test_unnormalized_selection_agrees_with_training_labels(spark, large_data):
    labels = read_table_rows(large_data, "labels", "doc_id", "quality")
    kept_by_id = {
        row.doc_id: row.kept for row in quality_selection(spark, large_data).collect()
    }
    bad_keep_rate, good_keep_rate = (
        mean(kept_by_id[doc_id] for doc_id, quality in labels if quality == label)
        for label in (0, 1)
    )
    assert good_keep_rate > 0.93 and bad_keep_rate < 0.3


def test_length_normalized_selection_agrees_with_held_out_labels(
    spark, large_data, tmp_path
):
    labels = read_table_rows(large_data, "labels", "doc_id", "quality", "toxic")
    data_dir = write_corpus(
        tmp_path, documents=read_table_rows(large_data), labels=labels[::2]
    )
    kept_by_id = {
        row.doc_id: row.kept
        for row in quality_selection(spark, data_dir, example_words=256).collect()
    }
    bad_keep_rate, good_keep_rate = (
        mean(
            kept_by_id[doc_id]
            for doc_id, quality, _ in labels[1::2]
            if quality == label
        )
        for label in (0, 1)
    )
    assert good_keep_rate > 0.93 and bad_keep_rate < 0.3
