"""Test language identification accuracy and calibration on held-out texts."""

import random
import re
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.corpus import read_corpus
from halfstar.llm.jobs import language_report
from halfstar.llm.language_id import (
    LanguageIdentifier,
    TrainingConfig,
    fit_language_identifier,
    identify_languages,
    sample_training_data,
)
from halfstar.llm.words import GOLDEN_RATIO_64
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SCRIPTS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "han": "山川日月木水火土"}


def make_multiscript_texts(count):
    """Generate ``count`` synthetic labelled texts in each of three scripts."""
    rng = random.Random(0)
    return [
        (
            doc_id,
            " ".join("".join(rng.choices(SCRIPTS[lang], k=4)) for _ in range(20)),
            lang,
        )
        for doc_id, lang in enumerate(list(SCRIPTS) * count)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text", "lang")
    report = language_report(spark, medium_data)
    predictions = {row.doc_id: row for row in report.collect()}
    assert all(
        pred.held_out == is_held_out(doc_id) and 0 <= pred.score <= 1
        for doc_id, pred in predictions.items()
    )
    assert (
        mean(
            predictions[doc_id].lang_pred == lang
            for doc_id, _, lang in rows
            if is_held_out(doc_id)
        )
        > 0.98
    )
    # Deliberately corrupt the held-out labels to check that they do not leak into training.
    corrupted_rows = [
        (doc_id, text, "wrong" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    assert_same_rows(
        language_report(spark, write_corpus(tmp_path, documents=corrupted_rows)), report
    )


def test_short_text_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, medium_data
):
    model = fit_language_identifier(
        read_corpus(spark, medium_data).where("doc_id % 3 > 0")
    )
    rows = read_table_rows(medium_data, "documents", "text", "lang")[::3]
    snippets = [
        (" ".join(text.split()[start : start + 1 + start % 2]), lang)
        for text, lang in rows
        for start in range(0, 30, 3)
    ]
    texts, labels = zip(
        *((text, lang) for text, lang in snippets if any(map(str.isalpha, text))),
        strict=True,
    )
    predictions = model.predict(pa.array(texts)).to_pylist()
    correct = [
        pred["lang_pred"] == lang
        for pred, lang in zip(predictions, labels, strict=True)
    ]
    accepted = [
        is_correct
        for is_correct, pred in zip(correct, predictions, strict=True)
        if pred["accepted"]
    ]
    assert mean(pred["score"] for pred in predictions) == pytest.approx(
        mean(correct), abs=0.03
    )
    assert mean(accepted) > max(mean(correct), 0.96) and len(accepted) > 0.8 * len(
        correct
    )


def test_edge_cases_get_a_trained_language_unless_they_have_no_letters(spark):
    rows = [
        *make_multiscript_texts(10),
        (None, "abc", None),
        (1, None, "void"),
        (2, "123", "void"),
    ]
    model = fit_language_identifier(
        create_small_df(spark, rows * 2, LABELLED_SCHEMA), TrainingConfig(steps=200)
    )
    docs = documents(
        spark, [*make_edge_case_documents(), (1, "12 😀 ?"), (2, "βγδ"), (3, "日月山")]
    )
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(make_edge_case_documents()) + 3
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SCRIPTS
            if has_letters
            else (row.lang_pred, row.score, row.accepted) == ("und", 0, False)
        )
    assert {(2, "greek"), (3, "han")} <= {
        (row.doc_id, row.lang_pred) for row in predictions
    }
    assert_preserves_columns(
        lambda df: identify_languages(df, model),
        documents(spark, [(1, "abc")]),
        "score",
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "only")], ("only", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_identifier(
        create_small_df(spark, rows, LABELLED_SCHEMA), TrainingConfig(steps=10)
    )
    assert_same_rows(
        identify_languages(documents(spark, [(1, "xyz")]), model).select(
            "lang_pred", "score"
        ),
        [expected],
    )


def test_sample_respects_per_language_and_byte_limits(spark):
    docs = create_small_df(
        spark,
        [*make_multiscript_texts(40), (-1, "long " * 5000, "latin")],
        LABELLED_SCHEMA,
    )
    assert set(
        Counter(
            sample_training_data(docs, TrainingConfig(per_language=7))[
                "lang"
            ].to_pylist()
        ).values()
    ) == {7}
    sample = sample_training_data(docs, TrainingConfig(sample_bytes=2000))
    assert (
        1700 < len("".join(sample["text"].to_pylist()).encode()) <= 2000
        and len(sample["lang"].unique()) == 3
    )


def test_learns_language_with_long_texts_when_short_texts_could_fill_sample(spark):
    rows = [
        (doc_id, f"{text} " * 60, lang)
        for doc_id, text, lang in make_multiscript_texts(1500)
        if lang != "greek"
    ]
    rows += [
        (doc_id, f"{text} " * 430, lang)
        for doc_id, text, lang in make_multiscript_texts(30)
        if lang == "greek"
    ]
    model = fit_language_identifier(create_small_df(spark, rows, LABELLED_SCHEMA))
    _, texts, labels = zip(*make_multiscript_texts(1510)[-30:], strict=True)
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == list(labels)


def test_learns_language_whose_only_text_exceeds_sample_budget(spark):
    docs = create_small_df(
        spark,
        [(1, "abc def " * 1_200_000, "latin"), (2, "αβγ δεζ", "greek")],
        LABELLED_SCHEMA,
    )
    predictions = identify_languages(
        docs, fit_language_identifier(docs, TrainingConfig(steps=100))
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"), [(1, "latin"), (2, "greek")]
    )


def test_prediction_is_softmax_of_mean_subword_embedding():
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(4, 256)).astype(np.float32)
    weights = rng.normal(size=(4, 3)).astype(np.float32)
    model = LanguageIdentifier(
        ["a", "b", "c"], embeddings, weights, min_score=0.6, sharpness=0.7, growth=0.5
    )

    def reference_predict(text):
        words = [
            b" " + word + b" "
            for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        ]
        subwords = [
            word[start : start + size]
            for word in words
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ]
        buckets = [
            int.from_bytes(subword, "little") * int(GOLDEN_RATIO_64) % 2**64 >> 56
            for subword in subwords
        ]
        exp_logits = np.exp(
            embeddings[:, buckets].mean(axis=1) @ weights * 0.7 * len(buckets) ** 0.5
        )
        score = exp_logits.max() / exp_logits.sum()
        return {
            "lang_pred": "abc"[exp_logits.argmax()],
            "score": pytest.approx(score, abs=1e-4),
            "accepted": score >= 0.6,
        }

    texts = [
        "x",
        "It's 2 o'clock, Émile",
        *(text for _, text, _ in make_multiscript_texts(10)),
    ]
    assert model.predict(pa.array(texts)).to_pylist() == list(
        map(reference_predict, texts)
    )


def test_ties_are_broken_by_language_sort_order():
    uniform_model = LanguageIdentifier(
        ["de", "en"], np.zeros((2, 16), np.float32), np.ones((2, 2), np.float32), 0.9
    )
    assert uniform_model.predict(pa.array(["so"])).to_pylist() == [
        {"lang_pred": "de", "score": 0.5, "accepted": False}
    ]
