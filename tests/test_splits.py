"""Tests for stratified sampling and the splits built on it."""

import hashlib
import math
from collections import Counter

import pytest
from halfstar.plans.splitting import holdout_split, tuning_split
from halfstar.sources.tables import read_table
from halfstar.storage.store import Store
from tests.support import assert_same_rows


def make_uniform_ratings(spark, num_rows, num_partitions=3):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id AS rating_id", "(id % 10 + 1) / 2 AS rating"
    )


def collect_sampled_ids(df):
    return {row.rating_id for row in df.where("drawn").collect()}


def test_holdout_split_is_idempotent_and_keeps_or_quarantines_every_row(
    spark, awkward_data, tmp_path
):
    first_run_df, second_run_df = (
        holdout_split(spark, awkward_data, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(first_run_df, second_run_df)
    quarantine_df = Store(spark, str(tmp_path)).read("quarantine")
    assert {row.reason for row in quarantine_df.collect()} == {
        "missing_rating",
        "off_scale",
    }
    ratings_df = read_table(spark, awkward_data, "ratings")
    assert_same_rows(
        first_run_df.select(ratings_df.columns).union(quarantine_df.drop("reason")),
        ratings_df,
    )


def test_tuning_split_reports_dropped_row_count(spark, awkward_data, tmp_path):
    split_counts = Counter(
        row.side for row in tuning_split(spark, awkward_data, str(tmp_path)).collect()
    )
    assert split_counts["dropped"] > 0
    assert_same_rows(
        Store(spark, str(tmp_path)).read("tuning_sizes"), list(split_counts.items())
    )
