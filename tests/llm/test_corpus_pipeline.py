"""Test the pipeline stages on injected cases, and behavior common to all jobs. All personal data here is synthetic."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import jobs
from halfstar.llm.corpus import read_corpus
from halfstar.llm.tokens import default_tokenizer_path
from halfstar.storage.store import Store
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_random_text,
    write_corpus,
)
from tests.support import assert_same_rows, configured, plan_of

REPORT_JOBS = [
    jobs.repeated_passage_report,
    jobs.packing_report,
    jobs.quality_selection,
    jobs.contamination_report,
    jobs.language_report,
    jobs.quality_report,
    jobs.near_duplicate_report,
    jobs.perplexity_report,
    jobs.personal_data_report,
    corpus_pipeline.run,
]


@pytest.mark.side_by_side
def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, tmp_path, despite_stops
):
    clean_texts = {doc_id: make_random_text(doc_id, 80) for doc_id in range(20)} | {
        20: make_random_text(20, 1500)
    }
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_texts.items()
    }
    texts |= {
        30: "too short",
        31: "again and again " * 20,
        32: clean_texts[1],
        33: f"{clean_texts[2]} more",
    }
    texts |= {
        34: f"{make_random_text(34, 30)} {make_random_text(99, 12)}",
        35: f"{make_random_text(35, 30)} ann@example.com",
    }
    rows = [(doc_id, text, "en", "host", len(text)) for doc_id, text in texts.items()]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, make_random_text(99, 20))]
    )
    output_dir = tmp_path / "out"
    packed_rows = despite_stops(
        output_dir, lambda: corpus_pipeline.run(spark, data_dir, str(output_dir))
    ).collect()

    stage_dfs = [
        Store(spark, str(output_dir)).read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_injected_ids = [
        {row.doc_id for row in df.collect()} - set(clean_texts) for df in stage_dfs
    ]
    assert remaining_injected_ids == [{32, 33, 34, 35}, {34, 35}, {35}, {35}]
    assert all(df.dtypes == read_corpus(spark, data_dir).dtypes for df in stage_dfs)
    assert all(df.where("n_chars != length(text)").isEmpty() for df in stage_dfs)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    for doc_id, text in (
        clean_texts | {35: f"{make_random_text(35, 30)} [EMAIL]"}
    ).items():
        *token_ids, end_id = np.frombuffer(
            b"".join(row.ids for row in sorted(packed_rows) if row.doc_id == doc_id),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(token_ids), end_id) == (text, jobs.END_ID)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 7),
        ("near_duplicates", 12),
        ("decontamination", 13),
        ("personal_data", 13),
    ],
)
def test_stages_preserve_schema_with_edge_cases_and_conflicting_column_names(
    spark, tmp_path, name, rows
):
    data_dir = write_corpus(tmp_path, documents=make_edge_case_documents())
    extra_cols = [
        *CONFLICTING_COLUMNS,
        "kept",
        "spans",
        "n_words",
        "contaminated",
        "component_id",
    ]
    docs = read_corpus(spark, data_dir).select(
        "*", *(lit(col_name).alias(col_name) for col_name in extra_cols)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    assert [list(row[-len(extra_cols) :]) for row in result.collect()] == [
        extra_cols
    ] * rows


@pytest.mark.side_by_side
def test_packing_handles_edge_cases_and_conflicting_column_names(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_edge_case_documents())
    extra_cols = [
        *CONFLICTING_COLUMNS,
        "ids",
        "piece",
        "length",
        "offset",
        "sequence_id",
        "ids_crc32",
    ]
    docs = read_corpus(spark, data_dir)
    conflicting_docs = docs.select(
        "*", *(lit(col_name).alias(col_name) for col_name in extra_cols)
    )
    expected, packed = (
        corpus_pipeline.pack_sequences(spark, df, data_dir)
        for df in (docs, conflicting_docs)
    )
    assert_same_rows(packed, expected)
    assert packed.where("piece = 0").count() == len(make_edge_case_documents())


@pytest.mark.side_by_side
@pytest.mark.parametrize("job", REPORT_JOBS)
def test_empty_tables_return_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_texts_without_personal_data_are_not_shuffled(cramped, small_data):
    plan = plan_of(
        corpus_pipeline.remove_personal_data(
            cramped, read_corpus(cramped, small_data), small_data
        )
    )
    pii_branch, clean_branch = plan.split("\n   +- ")
    assert (
        "Union" in pii_branch
        and "RLIKE" in pii_branch.partition("Exchange")[2].partition("FileScan")[0]
    )
    assert "documents.parquet" in clean_branch and "Exchange" not in clean_branch


def test_chat_texts_are_shuffled_once_and_never_materialized(spark, small_data, plans):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        final_plan = plan_of(
            jobs.chat_round_trip(read_corpus(spark, small_data, "conversations"))
        )
    scans = [
        line
        for plan in [*plans, final_plan]
        for line in plan.splitlines()
        if "text:string" in line
    ]
    assert final_plan.count("Exchange") == 1 and all(
        "conversations.parquet" in scan for scan in scans
    )
    assert not any("text#" in plan.rpartition("Exchange")[0] for plan in plans)


def test_native_operators_use_no_python_udfs(spark, small_data, plans):
    chats = jobs.chat_round_trip(read_corpus(spark, small_data, "conversations"))
    plans += map(
        plan_of,
        [
            chats,
            jobs.quality_report(spark, small_data),
            jobs.personal_data_report(spark, small_data),
        ],
    )
    assert len(plans) > 10
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian")
    )
