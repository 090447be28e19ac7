"""Group misspellings and spelling variants under the canonical form of a word.

Word pairs at edit distance 1 are found by reduced-alphabet neighbourhood generation (Boytsov,
"Indexing Methods for Approximate Dictionary Searching", 2011). Hashing letters to a few symbols
makes a word's one-edit neighbourhood small enough to enumerate. Hashing never increases edit
distance, so joining the neighbourhoods with the reduced vocabulary has no false negatives, and
comparing the original strings removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from halfstar.functions.expressions import double, named_exprs
from halfstar.llm.neighbourhoods import (
    NEIGHBOURS_SCHEMA,
    REDUCED_SCHEMA,
    ReducedAlphabet,
    one_edit_apart,
)
from halfstar.operators.joins import fits_broadcast, lookup_join, salted_join
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialize, materialize_with_metrics
from halfstar.storage.sizes import select_cached

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
# Words in oversized buckets are searched again with an alphabet this many times larger.
ALPHABET_REFINEMENT_FACTOR = 4


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for which words are compared and when one counts as a variant of another.

    :param min_length: minimum word length. Shorter words are too often one edit from an unrelated word.
    :param min_count: minimum word frequency. Rarer words are excluded.
    :param dominance: a canonical form must be at least this many times as frequent as its variant.
    :param symbols: size of the reduced alphabet. Does not affect results.
    :param crowded_above: a bucket with more words than this is oversized. Does not affect results.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2.0
    symbols: int = 8
    crowded_above: int = 32

    def __post_init__(self) -> None:
        if self.dominance <= 1:
            raise ValueError(
                "the dominance must be above 1, or two words could be each other's form"
            )
        if min(self.symbols, self.crowded_above, self.min_count) < 1:
            raise ValueError("symbols, crowded_above and min_count must be at least 1")


DEFAULT_SPELLING_CONFIG = SpellingConfig()


def word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for every match in the full text, with ASCII letters lowercased.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    tokens = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    # lower() is much faster than translate(), but also lowercases accented letters, so use it for ASCII words only.
    lowercased = when(octet_length("word") == length("word"), lower("word"))
    return tokens.withColumn(
        "word",
        lowercased.otherwise(translate("word", ascii_uppercase, ascii_lowercase)),
    )


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = DEFAULT_SPELLING_CONFIG
) -> DataFrame:
    """Count each ``word`` and map it to its most frequent one-edit neighbour, if that meets ``dominance``.

    Ties are broken by code point order. Null words are skipped, long words are not truncated, and
    every row is counted, including duplicates. Other columns are ignored, and empty input produces
    empty output.

    :return: each ``word`` that meets the length and frequency thresholds; its canonical ``form`` or
        null; the ``root`` of its chain of forms, or the word itself if it has no form; its count ``n``;
        its number of one-edit neighbours ``n_near``; and its form's count ``form_n``.
    """
    counts = (
        occurrences.where(length("word") >= config.min_length)
        .groupBy("word")
        .agg(*named_exprs(n="count(*)"))
    )
    words = materialize(counts.where(col("n") >= config.min_count))
    pairs = find_one_edit_pairs(words, config)
    neighbour_stats = (
        pairs.union(pairs.select("other", "word"))
        .join(words.toDF("other", "n"), "other")
        .groupBy("word")
        .agg(
            *named_exprs(n_near="count(*)", best="min(struct(-n AS rarity, other, n))")
        )
    )
    is_dominant = f"best.n >= {double(config.dominance)} * n"
    form_cols = named_exprs(
        form=f"if({is_dominant}, best.other, NULL)",
        form_n=f"if({is_dominant}, best.n, NULL)",
    )
    forms = materialize(
        words.join(neighbour_stats, "word", "left").select(
            "word", "n", "n_near", *form_cols
        )
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word",
        "form",
        "coalesce(root, word) root",
        "n",
        "coalesce(n_near, 0) n_near",
        "form_n",
    )


def find_one_edit_pairs(
    words: DataFrame, config: SpellingConfig = DEFAULT_SPELLING_CONFIG
) -> DataFrame:
    """Return each pair of the distinct ``word`` values at edit distance 1 once, as ``word`` and ``other``.

    Words that reduce to the same string form a *bucket*. Two oversized buckets are never compared
    pairwise. Instead, their words are searched again with a larger alphabet, which splits the buckets.
    """
    pair_dfs, alphabet_size = [], config.symbols
    while words is not None:
        pairs, words = _search_buckets(
            words, ReducedAlphabet(alphabet_size), config.crowded_above
        )
        pair_dfs.append(pairs)
        alphabet_size *= ALPHABET_REFINEMENT_FACTOR
    return materialize(reduce(DataFrame.union, pair_dfs).distinct())


def _search_buckets(
    words: DataFrame, alphabet: ReducedAlphabet, max_bucket_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the one-edit pairs with a word outside the oversized buckets, and those buckets' words, if any."""
    num_partitions = get_shuffle_partitions(words.sparkSession)
    words = materialize(
        words.select("word").mapInArrow(alphabet.reduce, REDUCED_SCHEMA)
    )
    vocabulary, metrics = materialize_with_metrics(
        words.groupBy("key", "reduced").agg(
            *named_exprs(parts=f"int(ceil(count(*) / {max_bucket_size}))")
        ),
        crowded="count_if(parts > 1)",
    )
    oversized = vocabulary.where("parts > 1").select("reduced", "parts")
    words = (
        lookup_join(words, oversized, "reduced")
        if metrics["crowded"]
        else words.withColumn("parts", lit(1))
    )
    buckets = materialize(
        words.groupBy(
            "key",
            "reduced",
            *named_exprs(
                crowded="coalesce(parts, 1) > 1", part="pmod(hash(word), parts)"
            ),
        )
        .agg(*named_exprs(words="collect_list(word)"))
        .select("key", "crowded", "words")
    )

    # Each reduced word expands to over a hundred neighbours, so repartition the small input first.
    origins = (
        vocabulary.where("parts = 1")
        .select("reduced")
        .repartition(num_partitions, "reduced")
    )
    bucket_keys = select_cached(vocabulary, "key", "parts")
    bucket_pairs = (
        origins.mapInArrow(alphabet.neighbourhoods, NEIGHBOURS_SCHEMA)
        .join(
            bucket_keys.hint("broadcast" if fits_broadcast(bucket_keys) else "merge"),
            "key",
        )
        .where("origin <= key OR parts > 1")
    )
    probes = bucket_pairs.join(
        buckets.where("NOT crowded").selectExpr("key AS origin", "words AS others"),
        "origin",
    )
    candidates = (
        salted_join(buckets, probes, "key", "inner")
        .withColumn("word", explode("words"))
        .withColumn("other", explode("others"))
        .select(*named_exprs(word="least(word, other)", other="greatest(word, other)"))
    )
    pairs = candidates.mapInArrow(one_edit_apart, "word string, other string")
    return pairs, (
        buckets.where("crowded").select(explode("words").alias("word"))
        if metrics["crowded"]
        else None
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form by pointer jumping. Each self-join doubles the path length."""
    roots = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        updated = salted_join(roots, roots.toDF("root", "further"), "root")
        updated = updated.selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        updated, metrics = materialize_with_metrics(updated, moved="count_if(moved)")
        roots = updated.drop("moved")
        changed = metrics["moved"]
    return roots
