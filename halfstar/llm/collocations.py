"""Collocation mining: find phrases whose words are strongly associated, such as names and idioms.

Texts are split into segments at punctuation and line breaks, and segments into words at spaces and tabs,
with ASCII letters lowercased. Phrases never cross segments, and all counts are per language.
:mod:`halfstar.llm.suffixes` counts the actual words; hashes are used only for partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, pmod

from halfstar.functions.expressions import named_exprs
from halfstar.llm.suffixes import (
    COUNTS_SCHEMA,
    SUFFIX_BATCH_SCHEMA,
    PREFIX_SAMPLE_SCHEMA,
    SuffixPartitioner,
    count_bucket,
    sight_prefixes,
)
from halfstar.operators.joins import lookup_join, salted_join
from halfstar.operators.ranking import top_k
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialize, materialize_with_metrics

UNKNOWN_LANGUAGE = "und"
# The fraction of a bucket that a prefix must fill to be hot, and its expected sample count at that threshold.
HOT_SHARE, HOT_SIGHTINGS = 0.125, 32
# Any prefix outside this many most frequent ones accounts for only a few suffixes per million.
MAX_HOT_PREFIXES = 1 << 19


@dataclass(frozen=True)
class PhraseRules:
    """Criteria for selecting candidate phrases.

    :param max_words: maximum phrase length in words, which is also the suffix sort depth.
    :param min_count: minimum number of occurrences of a phrase.
    :param absorbed_percent: a phrase is dropped if a longer candidate containing it reaches at least this
        percentage of its count.
    :param bucket_suffixes: approximate number of suffixes a task sorts at once. Does not affect results.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    bucket_suffixes: int = 1 << 21

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase needs at least two words and one occurrence")


DEFAULT_RULES = PhraseRules()


def count_phrases(docs: DataFrame, rules: PhraseRules = DEFAULT_RULES) -> DataFrame:
    """Count all words and phrases that occur at least ``min_count`` times, including overlapping occurrences.

    Only ``text`` and ``lang`` are read, so other column names cannot collide. Null languages become ``und``.
    Null and empty texts contribute no words, long texts are not truncated, and duplicate rows are each
    counted. Input with no words yields no rows.

    :return: ``lang``, the single-spaced ``phrase``, its ``length`` in words, its count ``f``,
        and the language's total word count ``n``.
    """
    texts_df = docs.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    partitioner = plan_suffix_partitions(texts_df, rules)
    bucket_key = ["lang", "routed_by", "bucket"]
    counts_df = materialize(
        texts_df.mapInArrow(partitioner.parcels, SUFFIX_BATCH_SCHEMA)
        .repartition(
            max(partitioner.buckets, get_shuffle_partitions(docs.sparkSession)),
            *bucket_key,
        )
        .groupBy(bucket_key)
        .applyInArrow(
            lambda suffix_batches: count_bucket(
                suffix_batches, rules.max_words, rules.min_count
            ),
            COUNTS_SCHEMA,
        )
        .withColumn("phrase", col("phrase").cast("string"))
    )
    word_totals_df = materialize(
        counts_df.where("length = 0").groupBy("lang").agg(*named_exprs(n="sum(f)"))
    )
    return lookup_join(counts_df.where("length > 0"), word_totals_df, "lang")


def find_collocations(docs: DataFrame, rules: PhraseRules = DEFAULT_RULES) -> DataFrame:
    """Score frequent phrases of two or more words that are not subsumed by a longer phrase.

    A phrase with count ``a`` is split into two parts with counts ``l`` and ``r``. Each split is scored as
    ``a * a / (l * r)`` in integer millionths using exact arithmetic, reaching one million when the parts
    only occur together. The lowest-scoring split is used, with ties going to the earliest. Edge cases are
    handled as in :func:`count_phrases`.

    :return: ``lang``, ``phrase``, ``a``, ``l``, ``r``, the language's total word count ``n``, and ``score``.
    """
    counts_df = count_phrases(docs, rules)
    candidates_df = counts_df.where("length > 1").selectExpr(
        "* EXCEPT (f)", "f AS a", "split(phrase, ' ') AS words"
    )

    subphrases_sql = "transform(sequence(1, length - span + 1), at -> array_join(slice(words, at, span), ' '))"
    longer_counts_df = (
        candidates_df.where("length > 2")
        .withColumn("span", expr("explode(sequence(2, length - 1))"))
        .selectExpr("lang", f"explode({subphrases_sql}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(*named_exprs(longer="max(a)"))
    )
    joined_df = candidates_df.join(longer_counts_df, ["lang", "phrase"], "left")
    splits_df = materialize(
        joined_df.where(
            f"longer IS NULL OR 100 * longer < {rules.absorbed_percent} * a"
        )
        .withColumn("k", expr("explode(sequence(1, length - 1))"))
        .select(
            *("lang", "phrase", "a", "n", "k"),
            *named_exprs(
                head="substring_index(phrase, ' ', k)",
                tail="substring_index(phrase, ' ', k - length)",
            ),
        )
    )
    scored_df = splits_df
    part_counts_df = counts_df.where(col("length") < rules.max_words).select(
        "lang", "phrase", "f"
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        scored_df = salted_join(
            scored_df,
            part_counts_df.toDF("lang", part_col, count_col),
            ["lang", part_col],
            "inner",
            origin=splits_df,
        )
    score_sql = (
        "(CAST(a AS DECIMAL(19)) * a * 1000000) div (CAST(l AS DECIMAL(19)) * r)"
    )
    return (
        scored_df.groupBy("lang", "phrase", "a", "n")
        .agg(*named_exprs(weakest=f"min(struct({score_sql} AS score, k, l, r))"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language with their ``rank``, breaking ties by frequency, then byte order."""
    order_by = [desc("score"), desc("a"), "phrase"]
    # Take the top k within each salt bucket first, so that no single task ranks an entire language.
    salted_df = collocations.withColumn(
        "share",
        pmod(F.hash("phrase"), get_shuffle_partitions(collocations.sparkSession)),
    )
    ranked_df = top_k(
        top_k(salted_df, ["lang", "share"], order_by, k), ["lang"], order_by, k
    )
    return ranked_df.selectExpr(
        "lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank, share)"
    )


def plan_suffix_partitions(
    texts_df: DataFrame, rules: PhraseRules
) -> SuffixPartitioner:
    """Sample the texts to estimate the suffix bucket count and find hot prefixes that would skew a bucket."""
    hot_threshold = HOT_SHARE * rules.bucket_suffixes
    sample_fraction = min(1.0, HOT_SIGHTINGS / hot_threshold)
    sample_df = texts_df.mapInArrow(
        partial(sight_prefixes, depth=rules.max_words, share=sample_fraction),
        PREFIX_SAMPLE_SCHEMA,
    )
    prefix_counts_df, metrics = materialize_with_metrics(
        sample_df.groupBy("prefix", "length").count(),
        words="coalesce(sum(if(length = 1, count, 0)), 0)",
    )
    hot_prefixes_df = (
        prefix_counts_df.where(col("count") >= hot_threshold * sample_fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_PREFIXES)
    )
    num_buckets = max(
        1, math.ceil(metrics["words"] / sample_fraction / rules.bucket_suffixes)
    )
    return SuffixPartitioner(
        rules.max_words, num_buckets, hot_prefixes_df.toArrow()["prefix"].to_numpy()
    )
