"""Test phrase counts and collocation scores against a brute-force Python reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.llm.collocations import (
    PhraseRules,
    count_phrases,
    find_collocations,
    plan_suffix_partitions,
    top_collocations,
)
from halfstar.llm.jobs import collocation_report
from halfstar.llm.suffixes import SUFFIX_BATCH_SCHEMA, frequent_prefixes
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    ASCII_LOWER,
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_random_text,
    spelled,
    write_corpus,
)
from tests.support import assert_same_rows

TEXTS_SCHEMA = "lang string, text string"
SUFFIX_STRATEGY = st.lists(st.integers(1, 4), min_size=1, max_size=3)


def counted(rows, max_words):
    """Count every phrase per language. The empty phrase holds the language's total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, *words[start:end]) for end in ends
                )
    return counts


def ranked(rows, rules, top):
    counts = counted(rows, rules.max_words)
    absorbed = set()
    scored = []
    candidates = [
        key
        for key, count in counts.items()
        if len(key) > 2 and count >= rules.min_count
    ]
    for lang, *words in candidates:
        size = len(words)
        subphrases = [
            (lang, *words[start : start + span])
            for span in range(2, size)
            for start in range(size - span + 1)
        ]
        absorbed.update(
            key
            for key in subphrases
            if 100 * counts[lang, *words] >= rules.absorbed_percent * counts[key]
        )
    for lang, *words in set(candidates) - absorbed:
        freq = counts[lang, *words]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, _, part_counts = min(
            (10**6 * freq * freq // (split[0] * split[1]), k, split)
            for k, split in enumerate(splits)
        )
        scored.append((lang, " ".join(words), freq, *part_counts, counts[lang,], score))
    ranks = Counter()
    for lang, *row in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], *row


def make_skewed_text(seed, length):
    """Generate text from a small vocabulary with skewed word frequencies and every separator type."""
    rng = random.Random(seed)
    words = [
        "the",
        "The",
        "of",
        "New York",
        "É",
        "é",
        "￮",
        "😀",
        "a\x00b",
        "a b",
        "as well as",
        *"uvwxyz",
    ]
    separators = rng.choices(
        [" ", "  ", "\t", *".,;:!?\n\v\f\r"], [40, 5, 5, *[1] * 10], k=length
    )
    return "".join(
        rng.choices(words, [1 / (1 + rank) for rank in range(len(words))])[0] + sep
        for sep in separators
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(SUFFIX_STRATEGY, st.integers(1, 3)), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_frequent_prefixes_match_brute_force_counts(suffixes, min_count):
    expected = Counter()
    for words, weight in suffixes:
        expected.update({tuple(words[: end + 1]): weight for end in range(len(words))})
    symbols = np.array([[*words, 0, 0][:3] for words, _ in suffixes]).ravel()
    actual = frequent_prefixes(
        symbols, np.array([weight for _, weight in suffixes]), 3, 0, min_count
    )
    actual = sorted(
        (tuple(symbols[start : start + length]), count)
        for start, length, count in actual
    )
    assert actual == sorted(item for item in expected.items() if item[1] >= min_count)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("session", "rules", "top"),
    [
        ("roomy", PhraseRules(), 2000),
        ("cramped", PhraseRules(bucket_suffixes=400), 25),
        (
            "roomy",
            PhraseRules(
                max_words=5, min_count=3, absorbed_percent=80, bucket_suffixes=300
            ),
            2000,
        ),
        ("roomy", PhraseRules(max_words=2, min_count=1, bucket_suffixes=2000), 2000),
    ],
)
def test_ranking_matches_reference(sessions, session, rules, top):
    rows = [
        (
            ["en", "en", "de", None, "und", ""][seed % 6],
            make_skewed_text(seed, 10 * seed),
        )
        for seed in range(60)
    ]
    rows += rows[20:25]
    docs = create_small_df(sessions[session], rows, TEXTS_SCHEMA).repartition(3)
    assert_same_rows(
        top_collocations(find_collocations(docs, rules), top),
        list(ranked(rows, rules, top)),
    )


@pytest.mark.side_by_side
def test_count_phrases_handles_edge_cases_and_conflicting_column_names(spark):
    rows = [(None, text) for _, text in make_edge_case_documents()] + [
        ("xx", "?!"),
        ("en", make_random_text(1, 500_000, 30)),
    ]
    extra_cols = (
        lit(0).alias(name)
        for name in [*CONFLICTING_COLUMNS, "phrase", "length", "f", "n", "bucket"]
    )
    counts = counted(rows, 3)
    expected = [
        (key[0], " ".join(key[1:]), len(key) - 1, freq, counts[key[:1]])
        for key, freq in counts.items()
        if freq > 1
    ]
    actual = count_phrases(
        create_small_df(spark, rows, TEXTS_SCHEMA).select("*", *extra_cols),
        PhraseRules(min_count=2),
    )
    assert_same_rows(actual, [row for row in expected if row[2]])


@pytest.mark.side_by_side
def test_score_is_exact_when_products_exceed_64_bits(spark):
    docs = spark.range(50).selectExpr(
        "'en' AS lang", "concat(repeat('a b,', 100000), if(id = 0, 'a', '')) AS text"
    )
    assert_same_rows(
        find_collocations(docs),
        [("en", "a b", 5_000_000, 5_000_001, 5_000_000, 10_000_001, 999_999)],
    )


@pytest.mark.side_by_side
def test_hot_bigram_suffixes_are_spread_across_buckets(spark):
    rows = [
        ("en", " ".join(f"of the {spelled(100 * seed + i)}" for i in range(100)))
        for seed in range(200)
    ]
    docs = create_small_df(spark, rows, TEXTS_SCHEMA)
    rules = PhraseRules(bucket_suffixes=2000)
    suffix_batches = docs.mapInArrow(
        plan_suffix_partitions(docs, rules).parcels, SUFFIX_BATCH_SCHEMA
    )
    bucket_sizes = suffix_batches.groupBy("routed_by", "bucket").agg(
        F.sum(F.length("weights") / 4)
    )
    assert max(size for *_, size in bucket_sizes.collect()) < rules.bucket_suffixes


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . ")]])
def test_corpus_without_words_returns_empty_report(spark, tmp_path, rows):
    assert (
        collocation_report(spark, write_corpus(tmp_path, documents=rows)).collect()
        == []
    )
