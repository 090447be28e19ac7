"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py --data DIR --output DIR``.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns and update ``n_chars`` whenever ``text`` changes. Empty input
yields empty output, long texts are not truncated, and extra columns pass through regardless of their
names. Each stage documents how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from halfstar.llm.corpus import read_corpus, isolate_columns
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.jobs import END_ID, TRAINING_SEQUENCE
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.packing import pack_pieces
from halfstar.llm.privacy import sanitise
from halfstar.llm.quality_rules import apply_quality_rules
from halfstar.llm.tokens import default_tokenizer_path, tokenize_documents
from halfstar.session import create_session
from halfstar.sources.tables import compute_table_fingerprints
from halfstar.storage.store import Store


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that fail the quality rules.

    Null and empty texts are dropped. Null sources are treated as a single host, and duplicate rows are
    kept or dropped together. Limits are inclusive.
    """

    @isolate_columns("text", "source", "n_chars")
    def apply_filter(docs: DataFrame) -> DataFrame:
        return _recompute_counts(
            apply_quality_rules(docs).where("kept"), "n_removed_lines > 0", docs.columns
        )

    return apply_filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows.

    The similarity threshold is inclusive. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table. Null and empty texts are kept.

    Rows are evaluated independently, so there are no ties and duplicate rows are kept or dropped together.
    """

    @isolate_columns("doc_id", "text")
    def decontaminate(docs: DataFrame) -> DataFrame:
        flagged_df = find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
        return flagged_df.where("NOT contaminated").select(docs.columns)

    return decontaminate(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact personal data and the terms that reveal it. No rows are dropped, and null texts stay null.

    Duplicate rows are redacted identically, and disclosure thresholds are inclusive.
    """

    @isolate_columns("doc_id", "text", "n_chars")
    def redact(docs: DataFrame) -> DataFrame:
        return _recompute_counts(sanitise(docs), "size(spans) > 0", docs.columns)

    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence.

    All rows are packed, including duplicates, and null text is treated as empty. Best-fit ties go to
    the oldest sequence. Only ``doc_id`` and ``text`` are read.
    """
    chunks_df = tokenize_documents(
        docs, default_tokenizer_path(), END_ID, TRAINING_SEQUENCE.longest_piece
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), TRAINING_SEQUENCE
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result and reading it back for the next stage.

    A rerun with the same ``output`` directory and unchanged input skips completed stages.
    """
    fingerprints = compute_table_fingerprints(spark, sf_dir, "documents", "benchmark")
    store = Store(spark, output).resume(**fingerprints)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_counts(
    docs: DataFrame, changed_condition: str, columns: list[str]
) -> DataFrame:
    if "n_chars" in columns:
        docs = docs.withColumn(
            "n_chars", expr(f"if({changed_condition}, length(text), n_chars)")
        )
    return docs.select(columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder with documents and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="the folder to keep each stage's table in",
    )
    options = parser.parse_args()
    run(create_session("halfstar corpus"), options.data, options.output).drop(
        "ids"
    ).show()
