"""Test source mixing against sequential Sainte-Lague apportionment, and blocks against their source documents."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm.jobs import mixing_report
from halfstar.llm.mixing import (
    MixConfig,
    apportion_blocks,
    fixed_weights,
    mix_sources,
    round_robin_weights,
    tempered_weights,
)
from halfstar.storage.store import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_random_text,
    read_table_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

PAGES_SCHEMA = "doc_id bigint, text string, source string"


def expected_token_targets(sizes, weights, max_repeats=3):
    """Allocate all tokens by weight, redistributing the excess until no source exceeds its repeat limit."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped),
        )
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped
            if scale * weights[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_meets_rotating_targets(usage, rows, tolerance):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_token_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    usage = usage.toArrow()
    assert_same_rows(
        usage.select(["doc_id", "size", "source_size", "target"]), expected
    )
    for row in usage.to_pylist():
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    assert all(
        abs(sampled_tokens[source] - target) < tolerance
        for source, target in targets.items()
    )


def make_traceable_pages():
    """Generate pages in which every word encodes its document ID and position."""
    lengths = {
        "big": [700, 3, 40, 1, 250, 0, 90],
        "small": [20, 9, 30],
        "medium": [150, 60],
        None: [5, 6],
    }
    pages = [(source, length) for source, sizes in lengths.items() for length in sizes]
    return [
        (doc_id, "\n".join(f"{doc_id}:{pos}" for pos in range(length)), source)
        for doc_id, (source, length) in enumerate(pages)
    ]


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_quotas_match_sequential_sainte_lague_apportionment(sessions, session):
    targets = {
        "a": 530.0,
        "b": 240.0,
        "c": 230.0,
        "d": 230.0,
        "tiny": 3.0,
        "none": 0.0,
        None: 230.0,
    }
    allocated, expected = Counter(), Counter()
    for block in range(round(sum(targets.values()) / 10)):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        expected[block // 7, next_source] += 1
    sources = create_small_df(
        sessions[session], list(targets.items()), "source string, target double"
    )
    quotas = apportion_blocks(
        sources.withColumn("source_size", lit(1000)),
        MixConfig(block_tokens=10, shard_blocks=7),
    )
    assert_same_rows(
        quotas.select("shard", "source", "quota"),
        [(*key, quota) for key, quota in expected.items()],
    )


def test_report_meets_token_target_for_every_source(spark, medium_data):
    rows = read_table_rows(medium_data, "documents", "doc_id", "text", "source")
    assert_meets_rotating_targets(
        mixing_report(spark, medium_data), rows, MixConfig().block_tokens
    )


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_handles_edge_cases_and_multi_round_excess_redistribution(sessions, session):
    rows = [
        (doc_id, text, ["hot", None, "", "￮"][i % 4])
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    rows += [(i, make_random_text(i, 2**i), f"s{i}") for i in range(16)]
    rows += [(7, "twice over", "😀")] * 300 + [(8, "", "void")]
    extra_cols = (
        lit(0).alias(name)
        for name in [*CONFLICTING_COLUMNS, "size", "target", "taken", "weight"]
    )
    docs = create_small_df(sessions[session], rows, PAGES_SCHEMA).select(
        "*", *extra_cols
    )
    usage = mix_sources(docs, round_robin_weights([1, 2, 3])).usage()
    assert_meets_rotating_targets(usage, rows, 2 * MixConfig().block_tokens)


def test_blocks_have_equal_size_and_match_reported_usage(spark):
    docs = create_small_df(spark, make_traceable_pages(), PAGES_SCHEMA)
    config = MixConfig(block_tokens=16, shard_blocks=10)
    mix = mix_sources(docs, tempered_weights(0), config)
    word_counts = Counter()
    sizes_by_source = defaultdict(list)
    blocks = mix.texts(docs).collect()
    for block in sorted(blocks, key=lambda block: block.block):
        words = [word for text in block.texts for word in text.split()]
        word_counts.update(words)
        sizes_by_source[block.source].append(len(words))
    assert (
        all(set(sizes[:-1]) == {16} for sizes in sizes_by_source.values())
        and sizes_by_source["big"][-1] == 16
    )
    *full_shard_sizes, _ = (
        count for _, count in sorted(Counter(block.shard for block in blocks).items())
    )
    assert set(full_shard_sizes) == {10}
    expected = [
        (doc_id, sum(word_counts[word] for word in text.split()))
        for doc_id, text, _ in make_traceable_pages()
    ]
    assert_same_rows(mix.usage().select("doc_id", "taken"), expected)
    for source, repeats in {"big": {0, 1}, "medium": {2, 3}}.items():
        assert {
            word_counts[word]
            for _, text, page_source in make_traceable_pages()
            if page_source == source
            for word in text.split()
        } == repeats


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs = create_small_df(spark, make_traceable_pages() * 2, PAGES_SCHEMA)

    def compute_usage(docs, seed):
        return (
            mix_sources(
                docs, tempered_weights(0.5), MixConfig(0.5, block_tokens=8, seed=seed)
            )
            .usage()
            .toArrow()
        )

    baseline = compute_usage(docs, 0)
    reseeded = compute_usage(docs, 1)
    assert_same_rows(compute_usage(docs.repartition(5), 0), baseline)
    assert sorted(reseeded["taken"].to_pylist()) != sorted(
        baseline["taken"].to_pylist()
    )


def test_uses_explicit_sizes_and_skips_sources_without_weight(spark):
    docs = create_small_df(
        spark,
        [(10, "", "a"), (100, "", "b"), (1000, "", "c"), (None, "", "a")],
        PAGES_SCHEMA,
    )
    mix = mix_sources(
        docs,
        fixed_weights({"a": 1, "b": 2}),
        MixConfig(max_repeats=2, block_tokens=10),
        col("doc_id"),
    )
    assert_same_rows(
        mix.usage().select("size", "taken"), [(10, 20), (100, 200), (1000, 0), (0, 0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, tmp_path, rows):
    report = mixing_report(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(report, [(doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in rows])
