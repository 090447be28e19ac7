"""Test text statistics against a pure-Python reference, and boilerplate removal on hand-computed cases."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from halfstar.llm.jobs import quality_report
from halfstar.llm.quality_rules import QualityLimits, apply_quality_rules
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    split_words,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
PAGES_SCHEMA = "doc_id bigint, source string, text string"


def expected_quality_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rows = [
        (seed, make_random_text(seed, seed, 3).replace("a ", "a\n"))
        for seed in range(70)
    ]
    rows += [
        (100, "a#b *$\n \n \n%&|<>\r\n%&|<>\n%&|<>"),
        (101, "w " * 6),
        *make_edge_case_documents(),
    ]
    result_df = apply_quality_rules(
        documents(spark, rows).withColumn("source", lit(None).cast("string"))
    )
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *expected_quality_stats(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
@pytest.mark.parametrize("host", ["big", None])
def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    sessions, session, host
):
    bodies = {seed: make_random_text(seed, 12) for seed in range(60)}
    menu = make_random_text(100, 60)
    rows = [
        (
            seed,
            host,
            f"Page {seed} of 40!\n{bodies[seed]}\n\n---\n  page 7 OF 9\n{menu}",
        )
        for seed in range(40)
    ]
    expected = [(seed, f"{bodies[seed]}\n\n---", 3, True) for seed in range(40)]
    # Not boilerplate: a line exactly at the threshold for its host, and many exact duplicates of one document.
    unchanged_rows = [
        (seed, "small", f"Page 1 of 2\n{bodies[seed]}") for seed in (41, 42, 43)
    ] + [(44, host, bodies[44])] * 50
    rows += [*unchanged_rows, (50, host, f"{menu}\nfew own words"), (None, host, None)]
    expected += [(doc_id, text, 0, True) for doc_id, _, text in unchanged_rows]
    expected += [(50, "few own words", 1, False), (None, None, 0, False)]
    result_df = apply_quality_rules(
        create_small_df(sessions[session], rows, PAGES_SCHEMA),
        QualityLimits(3, min_left_percent=15),
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines", "kept"), expected
    )


@pytest.mark.parametrize(
    ("limits", "rejected"), [(QualityLimits(3, 0.25), 0), (QualityLimits(3, 0.2), 5)]
)
def test_boilerplate_threshold_scales_with_host_size(spark, limits, rejected):
    rows = [
        (
            seed,
            "host",
            f"{make_random_text(seed, 12)}\n{make_random_text(100, 60 * (seed < 5))}",
        )
        for seed in range(20)
    ]
    assert (
        apply_quality_rules(create_small_df(spark, rows, PAGES_SCHEMA), limits)
        .where("depleted")
        .count()
        == rejected
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_removes_boilerplate_from_small_section_of_large_host(sessions, session):
    # Each line is in under 1% of the host's documents. The second is exactly at the threshold, and the third is too short to be a phrase.
    lines = (
        [make_random_text(10_000, 60)] * 51
        + [make_random_text(10_001, 60)] * 50
        + ["Further reading"] * 60
    )
    rows = [
        (seed, "hot", f"{make_random_text(seed, 12)}\n{line}")
        for seed, line in enumerate(lines)
    ]
    rows += [rows[60]] * 5 + [
        (seed, "hot", make_random_text(seed, 12)) for seed in range(len(lines), 7000)
    ]
    affected_df = apply_quality_rules(
        create_small_df(sessions[session], rows, PAGES_SCHEMA)
    ).where("n_removed_lines > 0 OR NOT kept")
    assert_same_rows(
        affected_df.select("doc_id", "text", "depleted"),
        [(seed, make_random_text(seed, 12), True) for seed in range(51)],
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_cleaned_text_and_kept_flag_match_brute_force(sessions, session):
    rng, rows = random.Random(0), []
    shared_lines = [make_random_text(1000 + i, 1 + i % 3 * 9) for i in range(30)]
    for doc_id in range(400):
        lines = [
            line for i, line in enumerate(shared_lines) if rng.random() < 0.5 / (1 + i)
        ]
        lines = [
            rng.choice([line, line.title(), f"{line}!", f"{line} {doc_id}"])
            for line in lines
        ]
        text = "\n".join([*lines, "--", make_random_text(doc_id, rng.randrange(25))])
        rows.append((doc_id, rng.choice(["big", "big", "big", "small", None]), text))
    rows += rows[:30]

    def normalize_line(line):
        return re.sub("[0-9]+", "0", "".join(filter(str.isalnum, line.lower())))

    distinct_pages = {(host, text) for _, host, text in rows}
    pages_per_host = Counter(host for host, _ in distinct_pages)
    line_counts, phrase_counts = (
        Counter(
            (host, line_key)
            for host, text in distinct_pages
            for line_key in {
                normalize_line(line)
                for line in text.split("\n")
                if len(split_words(line)) >= min_words
            }
        )
        for min_words in (0, 3)
    )

    def expected_row(doc_id, host, text):
        def is_boilerplate(line_key):
            return line_key and (
                line_counts[host, line_key] > max(4, 0.1 * pages_per_host[host])
                or phrase_counts[host, line_key] > 8
            )

        cleaned = "\n".join(
            line
            for line in text.split("\n")
            if not is_boilerplate(normalize_line(line))
        )
        n_words = len(split_words(text))
        n_remaining = len(split_words(cleaned))
        return (
            doc_id,
            cleaned,
            not expected_quality_stats(text)[-1]
            and n_remaining >= 10
            and 100 * n_remaining >= 20 * n_words,
        )

    limits = QualityLimits(4, 0.1, phrase_documents=8)
    expected = [expected_row(*row) for row in rows]
    result_df = apply_quality_rules(
        create_small_df(sessions[session], rows, PAGES_SCHEMA), limits
    )
    assert_same_rows(result_df.select("doc_id", "text", "kept"), expected)
    assert 100 < sum(kept for *_, kept in expected) < 350


def test_preserves_extra_columns(spark):
    assert_preserves_columns(
        apply_quality_rules,
        create_small_df(spark, [(1, "host", "a b")], PAGES_SCHEMA),
        "n_words",
    )


def test_report_keeps_good_documents(spark, medium_data):
    report_df = quality_report(spark, medium_data)
    expected = [
        (doc_id, *expected_quality_stats(text))
        for doc_id, text in read_table_rows(medium_data)
    ]
    assert_same_rows(report_df.select("doc_id", *COUNT_COLUMNS), expected)
    outcomes = Counter((row.base_failed, row.kept) for row in report_df.collect())
    assert (
        not outcomes[True, True]
        and outcomes[False, False] < 0.02 * outcomes[False, True]
    )
