"""Test that lookup joins match plain joins, broadcast only small tables, and salt hot keys otherwise."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from halfstar.operators import joins
from halfstar.operators.joins import (
    fits_broadcast,
    repartition_with_salt,
    get_hot_keys,
    lookup_join,
    tiled_join,
)
from halfstar.storage.files import estimate_size_bytes
from halfstar.storage.scratch import materialize
from tests.support import assert_same_rows, configured, plan_of


def make_skewed_tables(session):
    df = session.range(600, numPartitions=12).selectExpr(
        "id",
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id WHEN 2 THEN -1 ELSE 7 END AS key",
    )
    lookup_df = session.createDataFrame(
        [(7, "hot"), (7, "twin"), (None, "null"), (13, "cold")], "key long, name string"
    )
    return df, lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_lookup_join_matches_plain_join(sessions, session, null_safe, how):
    df, lookup_df = make_skewed_tables(sessions[session])
    condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how, null_safe=null_safe),
        df.join(lookup_df, condition, how).drop(lookup_df.key),
    )


def test_only_hot_keys_are_salted(cramped):
    df, _ = make_skewed_tables(cramped)
    assert_same_rows(get_hot_keys(df, ["key"]), [(7, 16), (-1, 5), (None, 5)])


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(cramped):
    duplicates_df = cramped.range(1200, numPartitions=12).selectExpr("7L AS key")
    joined_df = lookup_join(duplicates_df, cramped.range(10).toDF("key"), "key")
    partition_sizes = Counter(joined_df.select(spark_partition_id()).collect()).values()
    assert sum(partition_sizes) == 1200 and max(partition_sizes) <= 600


def test_small_lookup_table_is_broadcast(spark):
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(*make_skewed_tables(spark), "key")
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_large_lookup_table_is_prefiltered_by_semi_join_when_input_is_small(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    df = spark.range(-2, 3).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(5000).selectExpr("nullif(id, 0) AS key", "id AS value")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        joined_df = lookup_join(df, lookup_df, "key", how, null_safe=True)
        assert "LeftSemi, BuildRight" in plan_of(joined_df)
        assert_same_rows(
            joined_df,
            df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
                lookup_df.key
            ),
        )


def test_repartition_with_salt_splits_only_hot_keys(cramped):
    df = cramped.range(1200, numPartitions=12).selectExpr(
        "if(id % 2 = 0, -1, id % 100) AS key"
    )
    partitions_per_key = dict(
        repartition_with_salt(df, "key")
        .select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
        .collect()
    )
    assert partitions_per_key.pop(-1) > 1 and set(partitions_per_key.values()) == {1}


def test_broadcast_size_is_measured_in_bytes_not_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(2).selectExpr("repeat('x', 6000) AS text")
        )
        assert not fits_broadcast(
            spark.range(2).selectExpr("array_repeat(0L, 700) AS numbers")
        )
        assert not fits_broadcast(
            spark.range(2).selectExpr("array(repeat('x', 6000)) AS labels")
        )


def test_table_that_is_small_only_when_compressed_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100_000)
    lookup_df = materialize(
        spark.range(100, numPartitions=1).selectExpr(
            "id AS key", "repeat('x', 5000) AS title"
        )
    )
    joined_df = lookup_join(make_skewed_tables(spark)[0], lookup_df, "key")
    assert (
        estimate_size_bytes(lookup_df) < 100_000
        and "SortMergeJoin" in plan_of(joined_df)
        and joined_df.count() == 600
    )


def test_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(*make_skewed_tables(spark), "key", "full")


@pytest.mark.parametrize("session", ["roomy", "cramped"])
def test_tiled_join_matches_plain_join(sessions, session):
    left_df, _ = make_skewed_tables(sessions[session])
    right_df = left_df.where("id < 100").toDF("other", "key")
    assert_same_rows(
        tiled_join(left_df, right_df, "key"),
        left_df.join(right_df, "key").select("id", "key", "other"),
    )


def test_tiled_join_spreads_single_key_of_small_input_across_all_partitions(spark):
    df = materialize(spark.range(3000, numPartitions=1).selectExpr("id", "7 AS key"))
    partition_sizes = (
        tiled_join(df, df.toDF("other", "key"), "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 4
        and sum(size for _, size in partition_sizes) == 3000**2
    )
