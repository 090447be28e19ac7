"""Test spelling variant grouping against brute-force enumeration of single edits. All words and typos here are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from halfstar.llm.jobs import spelling_report
from halfstar.llm.neighbourhoods import ReducedAlphabet, one_edit_apart
from halfstar.llm.spelling import (
    SpellingConfig,
    group_variants,
    find_one_edit_pairs,
    word_occurrences,
)
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    ASCII_LOWER,
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    write_corpus,
)
from tests.support import assert_same_rows


def generate_edits(word, alphabet):
    splits = [
        (word[:i], word[i + n_deleted :])
        for i in range(len(word) + 1)
        for n_deleted in (0, 1)
    ]
    return {
        prefix + letter + suffix
        for prefix, suffix in splits
        for letter in ["", *alphabet]
    } - {word}


def variants(words):
    counts = {
        word: n for word, n in Counter(words).items() if n >= 3 and len(word) >= 5
    }
    alphabet, parents = set("".join(counts)), {}
    neighbours = {
        word: sorted(generate_edits(word, alphabet) & counts.keys()) for word in counts
    }
    for word, candidates in neighbours.items():
        if (
            candidates
            and counts[best := max(candidates, key=counts.get)] >= 2 * counts[word]
        ):
            parents[word] = best
    for word, n in counts.items():
        root = word
        while root in parents:
            root = parents[root]
        yield word, parents.get(word), root, n, len(neighbours[word]), counts.get(
            parents.get(word)
        )


def occurrences(spark, words):
    return create_small_df(
        spark, [(word,) for word in words], "word string"
    ).repartition(3)


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text("abc", max_size=7), min_size=1, max_size=5, unique=True))
def test_neighbourhood_contains_each_edit_once(words):
    def reduce_words(words):
        return pa.Table.from_batches(
            ReducedAlphabet(3).reduce([pa.record_batch({"word": words})])
        )

    actual = pa.Table.from_batches(
        ReducedAlphabet(3).neighbourhoods(reduce_words(words).to_batches())
    )
    keys_by_word = [
        reduce_words([word, *generate_edits(word, "abc")])["key"].to_pylist()
        for word in words
    ]
    assert_same_rows(
        actual, [(word_keys[0], key) for word_keys in keys_by_word for key in word_keys]
    )


def test_one_edit_apart_accepts_exactly_single_edits():
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé ", repeat=length)
    ]
    pairs = pa.RecordBatch.from_pylist(
        [{"word": word, "other": other} for word, other in product(words, words)]
    )
    expected = [
        (word, other)
        for word in words
        for other in generate_edits(word, "aé ")
        if len(other) < 5
    ]
    assert_same_rows(pa.Table.from_batches(one_edit_apart([pairs])), expected)


@pytest.mark.side_by_side
def test_resolves_variants_to_root_and_breaks_ties_lexicographically(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 99,
        "colot": 6,
        "dolot": 3,
        "bolor": 11,
        "tolour": 2,
    }
    counts |= {"graze": 3, "grace": 6, "grÀze": 6}
    expected = [
        ("colour", None, "colour", 24, 1, None),
        ("color", "colour", "colour", 12, 3, 24),
        ("colot", "color", "colour", 6, 2, 12),
        ("dolot", "colot", "colour", 3, 1, 6),
        ("bolor", None, "bolor", 11, 1, None),
        ("graze", "grace", "grace", 3, 2, 6),
        ("grace", None, "grace", 6, 1, None),
        ("grÀze", None, "grÀze", 6, 1, None),
    ]
    assert_same_rows(
        group_variants(occurrences(spark, [None, *Counter(counts).elements()])),
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("session", "spelling"),
    [
        ("roomy", SpellingConfig()),
        ("cramped", SpellingConfig(symbols=2, crowded_above=6)),
    ],
)
def test_variant_groups_match_brute_force(sessions, session, spelling):
    rng, words = random.Random(0), []
    for _ in range(1500):
        words += ["".join(rng.choices("abié", k=rng.randint(4, 8)))] * int(
            1.5 ** rng.randrange(13)
        )
    assert_same_rows(
        group_variants(occurrences(sessions[session], words), spelling),
        list(variants(words)),
    )


@pytest.mark.side_by_side
def test_finds_all_pairs_in_skewed_bucket(spark):
    words = {"".join(letters) for letters in product("aiqy", repeat=6)} | {
        "aiqyab",
        "aiqya",
        "baiqyab",
    }
    expected = [
        (word, other)
        for word in words
        for other in generate_edits(word, "abiqy") & words
        if word < other
    ]
    assert_same_rows(find_one_edit_pairs(occurrences(spark, words)), expected)


@pytest.mark.side_by_side
def test_compares_very_long_words_without_truncation(spark):
    word = "".join(random.Random(0).choices("acgt", k=200_000))
    words = [
        word,
        word[:150_000] + word[150_001:],
        f"x{word[1:-1]}x",
        "x" * 70_000,
        "x" * 70_001,
    ]
    lengths_df = find_one_edit_pairs(occurrences(spark, words)).selectExpr(
        "length(word) + length(other)"
    )
    assert_same_rows(lengths_df, [(399_999,), (140_001,)])


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = (
        make_edge_case_documents() + [(1, "ÉCOLE école Ecole×2, l'École ÿœuvres")] * 3
    )
    extra_columns = [
        lit(0).alias(name)
        for name in [*CONFLICTING_COLUMNS, "n", "form", "root", "key"]
    ]
    words_df = word_occurrences(
        documents(spark, rows).select("*", lit(0).alias("word"), *extra_columns)
    )
    words = [
        word
        for _, text in rows
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").translate(ASCII_LOWER))
    ]
    assert_same_rows(
        group_variants(words_df.select("*", *extra_columns)), list(variants(words))
    )


@pytest.mark.side_by_side
def test_empty_corpus_has_no_variants(spark, tmp_path):
    assert spelling_report(spark, write_corpus(tmp_path)).collect() == []


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="each other's form"):
        SpellingConfig(dominance=1)
