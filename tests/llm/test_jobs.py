"""Test the exact reports against their DuckDB reference queries, and test the CLI."""

import runpy
import sys

import duckdb
import pytest

from halfstar.llm import jobs, jobs_sql
from halfstar.storage.store import Store
from tests.support import assert_same_rows


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.repeated_passage_report, jobs_sql.REPEATED_PASSAGE_REPORT),
        (jobs.contamination_report, jobs_sql.CONTAMINATION_REPORT),
        (jobs.near_duplicate_report, jobs_sql.NEAR_DUPLICATE_REPORT),
        (jobs.collocation_report, jobs_sql.COLLOCATION_REPORT),
        (jobs.spelling_report, jobs_sql.SPELLING_REPORT),
    ],
    ids=["passages", "contamination", "near_duplicates", "collocations", "spelling"],
)
def test_report_matches_duckdb_query(spark, small_data, job, statement):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{small_data}/{name}.parquet'")
    actual = job(spark, small_data).toArrow()
    expected = conn.sql(statement).to_arrow_table()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_report_runs_from_cli(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "llm",
            "contamination_report",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
        ],
    )
    runpy.run_module("halfstar.llm", run_name="__main__")
    stored = Store(spark, str(tmp_path)).read("contamination_report")
    assert_same_rows(stored, jobs.contamination_report(spark, small_data))
