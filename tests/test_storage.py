"""Tests for the versioned store, keyed tables, event deduplication and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from halfstar.session import run_concurrently
from halfstar.storage import files
from halfstar.storage.keyed import KEPT_VERSIONS, KeyedTable
from halfstar.storage.ledger import EventDeduplicator
from halfstar.storage.scratch import (
    SHUFFLE_CLEANUP_CONF,
    borrowed,
    materialize,
    materialize_with_metrics,
    materialize_and_cleanup,
    new_scratch_path,
    scratch_scope,
)
from halfstar.storage.store import Store, create_small_df
from tests.support import assert_same_rows, configured


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_failed_publish_leaves_previous_version_intact(spark, store):
    store.publish("model", {"a": spark.range(1), "b": spark.range(1)}, {"mu": 1.5})
    with pytest.raises(SparkRuntimeException):
        store.publish(
            "model",
            {
                "a": spark.range(2),
                "b": spark.range(2).selectExpr("int(raise_error('stop')) AS id"),
            },
        )
    assert (store.read("model", "a").count(), store.latest("model").info) == (
        1,
        {"mu": 1.5},
    )
    store.publish("model", {"a": spark.range(3)})
    assert [version.table("a").count() for version in store.versions("model")] == [1, 3]


def test_numbered_version_is_written_only_once(spark, store):
    for version_number, num_rows in [(1, 1), (2, 2), (1, 50)]:
        store.write("log", spark.range(num_rows), number=version_number)
    assert store.read_all("log", "id bigint").count() == 3


def test_completed_stage_is_not_recomputed(spark, store):
    store.stage(
        "stage",
        lambda: spark.range(4).selectExpr("id", "'x' AS side"),
        partition_by="side",
    )
    assert store.stage("stage", pytest.fail).where("side = 'x'").count() == 4


def test_reading_missing_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="no complete version of model"):
        store.read("model")


def test_resume_rejects_changed_settings(store):
    store.resume(lam=5).resume(lam=5)
    with pytest.raises(ValueError, match="use a new folder"):
        store.resume(lam=4)


def test_keyed_table_inserts_updates_deletes_and_ignores_replays(spark, store):
    table = KeyedTable(store, "table", "key int, value string", ["key"])
    assert table.read().count() == 0
    batches = [
        (0, [(1, "a", False), (2, "b", False), (3, "c", False), (5, "e", False)]),
        (1, [(1, None, False), (2, None, True), (3, None, True)]),
        (2, [(3, "back", False), (4, "d", False)]),
        (1, [(4, "replayed", False)]),
        (3, [(4, "newer", False)]),
    ]
    for batch_id, rows in batches:
        table.upsert(
            create_small_df(spark, rows, "key int, value string, deleted boolean"),
            batch_id,
        )
    assert_same_rows(table.read(), [(1, None), (3, "back"), (4, "newer"), (5, "e")])
    assert_same_rows(
        table.read(matching=create_small_df(spark, [(2,), (4,), (4,)], "key int")),
        [(4, "newer")],
    )


def count_buckets(df):
    return len({Path(file).parent.name for file in df.inputFiles()})


def test_small_upsert_reads_and_writes_only_affected_bucket(cramped, tmp_path):
    table = KeyedTable(
        Store(cramped, str(tmp_path)), "table", "key bigint, value bigint", ["key"]
    )
    for num_rows in (100, 1000):
        table.upsert(cramped.range(num_rows).selectExpr("id AS key", "0L AS value"))
    for value in range(1, 5):
        table.upsert(create_small_df(cramped, [(7, value)], table.schema))
    buckets_per_version = {
        version.number: count_buckets(version.table())
        for version in table.store.versions("table")
    }
    assert buckets_per_version == {1: 4, 2: 1, 3: 1, 4: 1, 5: 1}
    lookup_df = table.read(matching=create_small_df(cramped, [(7,)], "key int"))
    full_df = table.read()
    assert (count_buckets(lookup_df), count_buckets(full_df)) == (1, 4)
    assert_same_rows(lookup_df, [(7, 4)])
    assert_same_rows(full_df.selectExpr("count(*)", "sum(value)"), [(1000, 4)])
    assert_same_rows(table.read(before=4).where("value > 0"), [(7, 2)])


def test_skewed_day_spans_several_buckets_but_not_all(spark, store):
    table = KeyedTable(store, "table", "day bigint, id bigint", ["day", "id"])
    with configured(spark, {"spark.sql.shuffle.partitions": 16}):
        table.upsert(spark.range(5000).selectExpr("least(id, 100) AS day", "id"))
    skewed_day_df = table.read(matching=create_small_df(spark, [(100,)], "day int"))
    assert (
        skewed_day_df.count(),
        count_buckets(skewed_day_df),
        count_buckets(table.read()),
    ) == (4900, 4, 16)


def test_keyed_table_deletes_only_its_own_superseded_versions(spark, store):
    first_writer, second_writer = (
        KeyedTable(store, "table", "key int, value int", ["key"]) for _ in range(2)
    )
    for value, table in enumerate(
        [first_writer, *[second_writer] * (KEPT_VERSIONS + 1)]
    ):
        table.upsert(create_small_df(spark, [(1, value)], table.schema))
    assert [version.number for version in store.versions("table")] == [
        0,
        *range(2, KEPT_VERSIONS + 2),
    ]
    second_writer.upsert(
        create_small_df(
            spark, [(1, 0, True)], f"{second_writer.schema}, deleted boolean"
        )
    )
    assert second_writer.read().isEmpty()


def test_deduplicator_buckets_each_day_and_is_idempotent_on_replay(
    spark, store, tmp_path
):
    deduplicator = EventDeduplicator(store, "ledger")
    events_df = spark.range(50_000).selectExpr(
        "id AS event_id", "timestamp_seconds(id) AS received_at"
    )
    for batch_id, batch_filter in [
        (1, "event_id < 30000"),
        *[(2, "event_id BETWEEN 30000 AND 39999")] * 2,
    ]:
        deduplicator.record(events_df.where(batch_filter), batch_id)
    assert [
        deduplicator.unseen(events_df, before).count() for before in (1, 2, 3, None)
    ] == [50_000, 20_000, 10_000, 10_000]
    assert len(list(tmp_path.glob("ledger/day=1970-01-01/bucket=*"))) > 4


def test_latest_version_lookup_avoids_listing_all_versions(store, monkeypatch):
    version_numbers = [*range(0, 300, 5), 10_050, 12_345]
    listed_names = []
    original_names_in = files.names_in
    for number in version_numbers:
        store.publish("log", {}, number=number)
    assert [version.number for version in store.versions("log")] == version_numbers
    monkeypatch.setattr(
        files,
        "names_in",
        lambda *args: listed_names.extend(names := original_names_in(*args)) or names,
    )
    assert (
        store.latest("log").number == 12_345
        and len(listed_names) < len(version_numbers) / 2
    )


def test_materialize_and_cleanup_keeps_only_result_and_leaves_conf_unchanged(spark):
    intermediate_dfs = []

    def job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("sum(id) AS total")

    result_df = materialize_and_cleanup(spark, job)
    assert (
        result_df.first().total == 3
        and not get_first_input_file(intermediate_dfs[0]).exists()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(spark.range(5), total="sum(id)")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert metrics == {"total": 10} and get_first_input_file(
        materialized_df
    ).is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_files = run_concurrently(
            spark,
            lambda num_rows: get_first_input_file(materialize(spark.range(num_rows))),
            [1, 2],
        )
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)


def test_borrowed_deletes_temporary_table_but_keeps_derived_tables(spark):
    with borrowed(spark, lambda: materialize(spark.range(3))) as temp_df:
        temp_file = get_first_input_file(temp_df)
        derived_df = materialize(temp_df.where("id > 0"))
    assert not temp_file.exists() and derived_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
