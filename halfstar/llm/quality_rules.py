"""Rule-based quality filtering: remove per-host boilerplate lines and flag repetitive documents.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.functions.expressions import named_exprs
from halfstar.llm.corpus import (
    WORD_PATTERN,
    with_text_hash,
    let,
    isolate_columns,
    expand_struct,
)
from halfstar.operators.joins import lookup_join
from halfstar.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
PAGE_KEY = ["source", "text_hash"]


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    :param line_documents: a boilerplate line must appear in more than this many of its host's documents.
    :param line_share: a boilerplate line must also appear in more than this fraction of its host's documents.
    :param min_words: minimum word count of a document, both before and after boilerplate removal.
    :param min_left_percent: minimum percentage of words that must remain after boilerplate removal.
    :param max_repeat_percent: maximum percentage of words covered by repeated 5-grams.
    :param phrase_documents: ``line_share`` is waived for a phrase found in more than this many documents.
    :param phrase_words: minimum word count for a line to count as a phrase.
    """

    line_documents: int = 10
    line_share: float = 0.01
    min_words: int = 10
    min_left_percent: int = 20
    max_repeat_percent: int = 20
    phrase_documents: int = 50
    phrase_words: int = 3


DEFAULT_LIMITS = QualityLimits()


@isolate_columns("text", "source")
def apply_quality_rules(
    docs: DataFrame, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Remove each host's boilerplate lines and add quality flags to every document.

    ``source`` identifies the host; all null sources are treated as one host. Lines are normalized
    before comparison: lowercased, stripped of punctuation and whitespace, and with numbers masked.
    A line without a letter or digit is never boilerplate. Identical texts, including duplicate rows,
    count as one document, so duplication alone does not create boilerplate. A count equal to a limit
    does not violate it. Null and empty texts are left unchanged and rejected, and long texts are not
    truncated. See :mod:`halfstar.llm.corpus` for other row and column edge cases.

    :return: ``docs`` with the cleaned ``text``; the :func:`text_statistics` of the original text;
        ``n_removed_lines`` and ``n_removed_words``; ``base_failed`` if the original was too short or
        repetitive; ``depleted`` if too little text remains; and ``kept`` if neither flag is set.
    """
    with_stats = expand_struct(with_text_hash(docs), text_statistics(col("text")))
    lines = materialize(_hash_lines(docs))
    removals = materialize(_find_boilerplate_lines(lines, limits))
    pages = lines.where("position = 0")
    joined = lookup_join(with_stats, removals, PAGE_KEY, null_safe=True, origin=pages)
    joined = joined.fillna(0, ["n_removed_lines", "n_removed_words"])

    n_words = col("n_words")
    n_left = col("n_words") - col("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_left < n_words) & (
        (n_left < limits.min_words) | (100 * n_left < limits.min_left_percent * n_words)
    )
    flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    text = when(col("positions").isNull(), col("text")).otherwise(
        _remove_lines("text", "positions")
    )
    return joined.withColumns({"text": text, **flags}).drop("text_hash", "positions")


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics. Words are split on ASCII whitespace, and null is treated as empty.

    The fields are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in repeated 5-grams).
    """
    text = coalesce(text, lit(""))
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW,
                let(_ngram_hashes(words), _count_repeated_words),
            ).otherwise(0),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_stats)


def _ngram_hashes(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return transform(
        starts,
        lambda i: xxhash64(*(words[i + offset] for offset in range(REPEAT_WINDOW))),
    )


def _count_repeated_words(runs: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == get(ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    sorted_ngrams = sort_array(
        transform(runs, lambda ngram, i: struct(ngram.alias("hash"), i.alias("start")))
    )
    all_distinct = size(array_distinct(runs)) == size(runs)
    return when(all_distinct, 0).otherwise(
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one narrow row per line: page key, ``position``, ``words`` count and normalized ``line_hash``."""
    exploded = posexplode(split(coalesce("text", lit("")), "\n"))
    lines = with_text_hash(docs).select(*PAGE_KEY, exploded.alias("position", "line"))
    normalized = regexp_replace(
        regexp_replace(lower("line"), r"[^\p{L}\p{M}\p{N}]+", ""), r"\p{N}+", "0"
    )
    line_hash = let(normalized, lambda line: when(line != "", xxhash64(line)))
    return lines.withColumns(
        {"line_hash": line_hash, "words": regexp_count("line", lit(WORD_PATTERN))}
    ).drop("line")


def _find_boilerplate_lines(lines: DataFrame, limits: QualityLimits) -> DataFrame:
    """For each page with boilerplate, return the ``positions`` of those lines and their line and word counts."""
    hosts = (
        lines.where("position = 0")
        .groupBy("source")
        .agg(*named_exprs(host_documents="count(DISTINCT text_hash)"))
    )
    hosts = materialize(hosts.where(col("host_documents") > limits.line_documents))
    lines = lines.where("line_hash IS NOT NULL")
    line_counts = (
        lines.groupBy(*PAGE_KEY, "line_hash")
        .agg(*named_exprs(words="max(words)"))
        .groupBy("source", "line_hash")
        .agg(
            *named_exprs(
                documents="count(*)",
                as_phrase=f"count_if(words >= {limits.phrase_words})",
            )
        )
    )
    frequent_lines = materialize(
        line_counts.where(col("documents") > limits.line_documents)
    )
    exceeds_share = col("documents") > limits.line_share * col("host_documents")
    boilerplate = materialize(
        lookup_join(frequent_lines, hosts, "source", "inner", null_safe=True)
        .where(exceeds_share | (col("as_phrase") > limits.phrase_documents))
        .select("source", "line_hash")
    )
    return (
        lookup_join(
            lines, boilerplate, ["source", "line_hash"], "left_semi", null_safe=True
        )
        .groupBy(PAGE_KEY)
        .agg(*named_exprs(removed="sort_array(collect_set(struct(position, words)))"))
        .selectExpr(
            *PAGE_KEY,
            "removed.position AS positions",
            "bigint(size(removed)) AS n_removed_lines",
            "aggregate(removed, 0L, (total, line) -> total + line.words) AS n_removed_words",
        )
    )


def _remove_lines(text_col: str, positions_col: str) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), col(positions_col))
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return let(split(text_col, "\n"), join_remaining)
