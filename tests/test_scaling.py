"""Tests for what jobs write and shuffle at scale, simulated on small inputs by lowering size thresholds."""

import re
import tracemalloc
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from halfstar.cli import find_jobs
from halfstar.models import ordinal
from halfstar.operators import joins
from halfstar.operators.key_filter import split_by_bloom_filter
from halfstar.session import DEFAULT_ROWS_PER_TASK
from halfstar.sources.tables import read_valid_ratings
from halfstar.storage import keyed
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.store import Store, create_small_df
from halfstar.streaming import adapting
from tests.support import assert_same_rows, plan_of, write_data

JOBS = find_jobs()


class WrittenTable(NamedTuple):
    plan: str
    types: dict[str, str]
    rows: int

    @property
    def has_arrays_by_user(self):
        return "user_id" in self.types and "array<double>" in self.types.values()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session in which every stored table exceeds the auto-broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_data(
        tmp_path_factory.mktemp("few"),
        ratings=[
            (i, i % 11, i % 7, 1 + i * i % 9 / 2, 1_300_000_000 + i * 10**6)
            for i in range(70)
        ],
        movies=[
            (i, f"Film {i} ({2000 + i % 2})", ("A|B", "B", "C|A")[i % 3])
            for i in range(7)
        ],
        probe_ratings=[(1, 1, 2, 4.0, 1_400_000_000), (2, 2, 3, 2.0, 1_400_000_000)],
    )


@pytest.fixture
def written(monkeypatch):
    """Record the plan, column types and row count of each ``DataFrameWriter.parquet`` write during a test."""
    tables = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        original_write(writer, path, **options)
        row_count = ds.dataset(urlparse(path).path).count_rows()
        tables.append(
            WrittenTable(plan_of(writer._df), dict(writer._df.dtypes), row_count)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return tables


@pytest.fixture
def eight_rows_a_task(monkeypatch):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 8 / DEFAULT_ROWS_PER_TASK)


def get_fixed_partition_counts(key, *plans):
    """Return the partition counts of the shuffles on ``key`` that Spark cannot coalesce."""
    return set(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM",
                "".join(plans),
            ),
        )
    )


def test_cross_validation_does_not_materialize_user_effects(large, data, written):
    assert (
        JOBS["cross_validated_lambda"](large, data, grid=[0, 2])
        .where("mean_rmse > 0")
        .count()
        == 2
    )
    assert written and not any(table.has_arrays_by_user for table in written)


def test_yearly_backtest_has_no_per_user_aggregation(large, data, written):
    result_df = JOBS["yearly_backtest"](large, data)
    plans = [plan_of(result_df), *(table.plan for table in written)]
    assert_same_rows(
        result_df.select("test_year", "n_train", "n_test"),
        [(2012, 26, 31), (2013, 57, 13)],
    )
    assert not any(
        "Aggregate" in line and "user_id" in line
        for plan in plans
        for line in plan.splitlines()
    )


@pytest.mark.parametrize("job", ["estimated_penalties"])
def test_split_tuning_does_not_materialize_user_effects_per_penalty(
    large, data, written, job
):
    assert JOBS[job](large, data, grid=[0, 2]).count() > 0
    assert not any(table.has_arrays_by_user for table in written)


def test_genre_preference_partition_counts_scale_with_row_count(
    large, data, written, eight_rows_a_task
):
    assert JOBS["genre_preference_strengths"](large, data).count() == 3
    plans = [table.plan for table in written]
    assert get_fixed_partition_counts("user_id", *plans) == {
        9
    } and get_fixed_partition_counts("rater", *plans) == {5}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).toDF("key")
    keys_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS key")
    candidate_keys, rejected_keys = (
        {row.key for row in split_df.collect()}
        for split_df in split_by_bloom_filter(df, keys_df, 1000)
    )
    assert set(range(0, 20_000, 20)) <= candidate_keys and len(candidate_keys) < 2000
    assert rejected_keys == set(range(20_000)) - candidate_keys


def test_keyed_table_shuffles_once_on_initial_load_and_never_for_unchanged_rows(
    large, written, eight_rows_a_task
):
    table = KeyedTable(Store(large), "table", "key bigint, value bigint", ["key"])
    table.start_from(
        large.range(40).selectExpr("id % 20 AS key", "id AS value"), ["value"]
    )
    assert sum(write.plan.count("Exchange hashpartitioning") for write in written) == 1
    changes = [(1, -1, False), (2, 0, True), (100, 5, False)]
    table.upsert(create_small_df(large, changes, f"{table.schema}, deleted boolean"))
    assert_same_rows(
        table.read(), [(0, 0), (1, -1), *((key, key) for key in range(3, 20)), (100, 5)]
    )
    *_, last_branch = re.split(r"\n {3}\+- ", written[-1].plan)
    plan_above_scan = last_branch.partition("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_ordinal_fit_does_not_allocate_rows_by_weights_matrix(monkeypatch):
    rng = np.random.default_rng(1)
    num_rows = 20_000
    peak_bytes = []
    labels = rng.integers(0, 10, num_rows)
    features = np.vstack([np.ones(num_rows), rng.normal(size=(6, num_rows))])

    def sum_with_memory_tracing(batch, batch_fn, length):
        tracemalloc.start()
        sums = batch_fn(batch)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return sums

    monkeypatch.setattr(ordinal, "sum_arrays", sum_with_memory_tracing)
    weights, losses = ordinal.fit_ordinal_weights(
        pa.record_batch([labels, *features], list("vabcdefg"))
    )
    odds = np.exp(features.T @ weights)
    assert (odds / odds.sum(axis=1, keepdims=True)).mean(axis=0) == pytest.approx(
        np.bincount(labels) / num_rows, abs=1e-4
    )
    assert len(losses) <= 3 and max(peak_bytes) < num_rows * weights.nbytes


def test_weekly_fit_partition_counts_scale_with_row_count(
    large, data, written, monkeypatch, eight_rows_a_task
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    ratings_df = read_valid_ratings(large, data)
    totals_df = ratings_df.selectExpr("movie_id", "1L AS n", "rating AS total")
    events_df = create_small_df(large, [], adapting.WEEKLY_PREDICTIONS_SCHEMA)
    assert (
        adapting._fit_weekly_models(
            ratings_df, totals_df, events_df, ["2025-01-06"], 5
        )["2025-01-06"].n_train
        == 70
    )
    assert (
        get_fixed_partition_counts("movie_id", written[-1].plan)
        == get_fixed_partition_counts("user_id", written[-1].plan)
        == {9}
    )


def test_holdout_split_movie_join_partition_count_scales_with_row_count(
    large, data, written, monkeypatch, eight_rows_a_task
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert JOBS["holdout_split"](large, data).count() == 70
    assert get_fixed_partition_counts(
        "movie_id", *(table.plan for table in written if "title" in table.types)
    ) == {9}


def test_large_keyed_table_writes_small_upserts_as_deltas_and_compacts_on_large_upsert(
    spark, written, monkeypatch
):
    monkeypatch.setattr(keyed, "SMALLEST_FILE_BYTES", 1000)
    table = KeyedTable(Store(spark), "table", "key bigint, value bigint", ["key"])
    table.upsert(spark.range(9000).selectExpr("id AS key", "id AS value"))
    expected, initial_write_count = {key: key for key in range(9000)}, len(written)
    for change in [
        (1, -1, False),
        (2, 0, True),
        (3, 0, True),
        (-5, 5, False),
        (2, -2, False),
    ]:
        table.upsert(
            create_small_df(spark, [change], f"{table.schema}, deleted boolean")
        )
    assert max(write.rows for write in written[initial_write_count:]) == 4
    expected = {key: value for key, value in expected.items() if key != 3} | {
        1: -1,
        2: -2,
        -5: 5,
    }
    assert_same_rows(table.read(), list(expected.items()))
    assert_same_rows(
        table.read(spark.range(5).toDF("key")), [(0, 0), (1, -1), (2, -2), (4, 4)]
    )
    assert_same_rows(
        table.read(spark.range(5).toDF("key"), before=5), [(0, 0), (1, -1), (4, 4)]
    )

    table.upsert(spark.range(10, 9000).selectExpr("id AS key", "-id AS value"))
    assert written[-1].rows == len(expected)
    assert_same_rows(
        table.read(), list((expected | {key: -key for key in range(10, 9000)}).items())
    )


def test_variance_estimation_avoids_user_effects_join_on_large_input(
    spark, large, data, written
):
    result_df = JOBS["estimated_penalties"](large, data, grid=[1])
    assert not any(
        "Join [user_id" in table.plan for table in written if "within" in table.types
    )
    assert_same_rows(result_df, JOBS["estimated_penalties"](spark, data, grid=[1]))
