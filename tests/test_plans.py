"""Tests for the scans, shuffles and joins in each job's physical plans."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from halfstar.plans import exploration, quality, splitting, tuning
from halfstar.streaming import adapting
from tests.support import configured, plan_of


@pytest.fixture
def plans_of(spark, small_data, monkeypatch):
    """Return a function that runs a job and returns the plans of its Parquet writes and its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    def run_job(job, **kwargs):
        plans.clear()
        result_df = job(spark, small_data, **kwargs)
        return [*plans, plan_of(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return run_job


def find_rating_scans(plans):
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "rating:double" in line
    ]


@pytest.mark.parametrize("grid", [[1.0], [step / 8 for step in range(41)]])
def test_lambda_sweep_scans_train_three_times_and_test_once_for_any_grid(
    plans_of, grid
):
    assert len(find_rating_scans(plans_of(tuning.lambda_sweep, grid=grid))) == 4


def test_rating_frequencies_writes_no_tables_and_reuses_exchange(
    spark, small_data, plans_of
):
    assert len(plans_of(exploration.rating_frequencies)) == 1
    frequencies_df = exploration.rating_frequencies(spark, small_data)
    frequencies_df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        frequencies_df.explain("formatted")
    assert "ReusedExchange" in explain_output.getvalue()


def test_stratified_sample_has_no_shuffle_or_sort(plans_of):
    assert not any(
        "Exchange" in plan or "Sort" in plan
        for plan in plans_of(splitting.stratified_sample)
    )


@pytest.mark.parametrize(
    ("job", "most"),
    [
        (tuning.cross_validated_lambda, 4),
        (splitting.holdout_split, 4),
        (adapting.stream_weekly_refit, 2),
    ],
)
def test_ratings_scan_count_is_bounded(spark, plans_of, monkeypatch, job, most):
    action_plans = []

    def with_plan_recording(action):
        return lambda df: action_plans.append(plan_of(df)) or action(df)

    for action_name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            DataFrame, action_name, with_plan_recording(getattr(DataFrame, action_name))
        )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plans = plans_of(job) + action_plans
    assert 2 <= sum(plan.count("/ratings.parquet") for plan in plans) <= most


def test_dense_core_aggregates_only_edges_of_removed_nodes(plans_of):
    _, _, *iteration_plans = plans_of(quality.dense_rating_core)
    aggregation_plans = [
        plan[plan.index("partial_count") :]
        for plan in iteration_plans
        if "partial_count" in plan
    ]
    assert aggregation_plans and all(
        plan.count("LeftSemi") == 2 for plan in aggregation_plans
    )


@pytest.mark.parametrize("job", [exploration.genre_ranking])
def test_plans_have_no_cross_join_or_python_udf(plans_of, job):
    for plan in plans_of(job):
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "Arrow")
        )
