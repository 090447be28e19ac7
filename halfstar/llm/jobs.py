"""Report jobs that run each operator over the full tables in a data directory.

Reports contain counts and digests instead of text, so results are cheap to store and compare across runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from halfstar.llm.chat import format_conversations, extract_trained_texts, parse_turns
from halfstar.llm.collocations import PhraseRules, find_collocations, top_collocations
from halfstar.llm.corpus import read_corpus
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.language_id import fit_language_identifier, identify_languages
from halfstar.llm.language_model import score_documents, train_language_model
from halfstar.llm.minhash import SimilarityConfig
from halfstar.llm.mixing import MixConfig, mix_sources, round_robin_weights
from halfstar.llm.near_duplicates import mark_near_duplicates
from halfstar.llm.packing import BestFitConfig, pack_pieces
from halfstar.llm.privacy import DETECTORS, GENERALISED, REMOVED, sanitise
from halfstar.llm.quality_rules import apply_quality_rules
from halfstar.llm.resampling import fit_importance, resample
from halfstar.llm.sieve import filter_by_keys
from halfstar.llm.spelling import SpellingConfig, group_variants, word_occurrences
from halfstar.llm.substrings import remove_repeated_passages
from halfstar.llm.tokens import default_tokenizer_path, tokenize_documents

END_ID = 2
TRAINING_SEQUENCE = BestFitConfig(tokens=1024, documents=128, attention=1024**2)


def repeated_passage_report(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Count the words removed from each document as repeated passages, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus(spark, data_dir), window)
    # Skip single spaces when normalizing whitespace: they are the common case and need no replacement.
    normalized = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents into chunks and assign each chunk a position in a packed training sequence."""
    docs = read_corpus(spark, data_dir)
    chunks = tokenize_documents(
        docs,
        tokenizer_file or default_tokenizer_path(),
        END_ID,
        TRAINING_SEQUENCE.longest_piece,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), TRAINING_SEQUENCE
    )


def quality_selection(
    spark: SparkSession,
    data_dir: str,
    share: float | None = None,
    seed: int = 0,
    example_words: int | None = None,
) -> DataFrame:
    """Select documents similar to those labelled high-quality and non-toxic, using importance resampling.

    ``share`` defaults to the high-quality fraction of the labelled documents, or 1 if there are no labels.
    With few labels the raw importance ratio is biased against long documents; ``example_words`` corrects for this.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels")
    if share is None:
        share = labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()[0]
    target_ids = labels.where("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    model = fit_importance(filter_by_keys(docs, target_ids), docs)
    return resample(docs, model, share, seed, example_words).drop("text")


def contamination_report(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the contaminated words and matched benchmark items in each document."""
    matches = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), window
    )
    item_exprs = [
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    ]
    return matches.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents to measure accuracy."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out")
    )
    model = fit_language_identifier(docs.where("NOT held_out"))
    return identify_languages(docs, model).drop("text", "lang")


def perplexity_report(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with an n-gram model trained on the corpus, holding out a seventh of the documents."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", _in_fold(2, of=7).alias("held_out")
    )
    model = train_language_model(docs.where("NOT held_out"), order)
    count_cols = ["n_tokens", "n_known", f"{model.train_tokens}L AS train_tokens"]
    return score_documents(docs, model).selectExpr(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or mostly their host's boilerplate."""
    evaluated = apply_quality_rules(read_corpus(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and mark the first in each cluster as kept."""
    marked = mark_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and the text in the loss spans."""
    formatted = format_conversations(conversations)
    text = col("text")
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(text),
            "trained": array_join(extract_trained_texts(text, col("loss_spans")), ""),
        }
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII by kind, and list the spans of the PII and of the terms that reveal it."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def join_spans(*kinds: str) -> Column:
        return array_join(concat(*map(format_spans, kinds)), ",")

    return sanitise(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(join_spans(*DETECTORS), 256).alias("base_sha256"),
        join_spans(*DETECTORS, GENERALISED, REMOVED).alias("spans"),
    )


def collocation_report(
    spark: SparkSession, data_dir: str, top: int = 2000, **rules: int
) -> DataFrame:
    """Rank each language's bigrams and trigrams by how strongly their parts co-occur."""
    return top_collocations(
        find_collocations(read_corpus(spark, data_dir), PhraseRules(**rules)), top
    )


def mixing_report(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (1, 2, 3),
    **recipe: Any,
) -> DataFrame:
    """Mix the sources with ``weights`` assigned round-robin, and count the words sampled from each document."""
    return mix_sources(
        read_corpus(spark, data_dir), round_robin_weights(weights), MixConfig(**recipe)
    ).usage()


def spelling_report(spark: SparkSession, data_dir: str, **spelling: Any) -> DataFrame:
    """Map each word to its canonical spelling if it is within edit distance 1 of a much more frequent word."""
    return group_variants(
        word_occurrences(read_corpus(spark, data_dir)), SpellingConfig(**spelling)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
