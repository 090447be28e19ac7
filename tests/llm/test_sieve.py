"""Test filtering documents by row position within files against a pure-Python filter."""

import pytest

from halfstar.llm import sieve as sieving
from halfstar.llm.corpus import read_corpus
from halfstar.llm.jobs import quality_selection
from halfstar.llm.near_duplicates import drop_near_duplicates
from halfstar.llm.sieve import filter_by_keys
from halfstar.storage.scratch import materialize
from halfstar.storage.store import create_small_df
from tests.llm.corpora import documents, make_edge_case_documents, make_random_text
from tests.support import assert_same_rows, configured, plan_of

ROWS = (
    [(doc_id, make_random_text(doc_id, 5)) for doc_id in range(90)]
    + [(7, "hot")] * 60
    + make_edge_case_documents()
)
IDS = [None, 7, 7, 9006, 123_456, -(2**63), *range(0, 90, 4)]


def make_keys_df(spark, ids):
    return create_small_df(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")


def expected_filtered_rows(rows, ids, how="left_semi", null_safe=False):
    return [
        row
        for row in rows
        if (row[0] in ids and (null_safe or row[0] is not None)) == (how == "left_semi")
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(("ids", "null_safe"), [(IDS, False), (IDS, True), ([], False)])
def test_filter_on_materialized_rows_matches_join_without_shuffle(
    cramped, how, ids, null_safe
):
    result_df = filter_by_keys(
        materialize(documents(cramped, ROWS)),
        make_keys_df(cramped, ids),
        how,
        null_safe=null_safe,
    )
    assert result_df.columns == ["doc_id", "text"] and "Exchange" not in plan_of(
        result_df
    )
    assert_same_rows(result_df, expected_filtered_rows(ROWS, ids, how, null_safe))


@pytest.mark.side_by_side
def test_empty_table_returns_no_rows(cramped):
    assert (
        filter_by_keys(
            materialize(documents(cramped, [])), make_keys_df(cramped, IDS), "left_anti"
        ).collect()
        == []
    )


@pytest.mark.side_by_side
def test_falls_back_to_join_without_unique_row_positions(cramped, tmp_path):
    rows = ROWS[:90]
    keys_df = make_keys_df(cramped, IDS)
    materialized_df = materialize(documents(cramped, rows))
    materialized_df.write.json(f"{tmp_path}/lines")
    for df in (
        materialized_df.union(materialized_df).distinct(),
        cramped.read.json(f"{tmp_path}/lines"),
        documents(cramped, rows),
    ):
        assert_same_rows(filter_by_keys(df, keys_df), expected_filtered_rows(rows, IDS))


def test_handles_split_files_multiple_sections_and_prefiltered_input(
    cramped, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieving, "SECTION_BITS", 7)
    path = f"{tmp_path}/with space"
    source_df = cramped.range(6000, numPartitions=2).selectExpr(
        "id", "sha2(string(id), 256) AS text"
    )
    source_df.write.option("parquet.block.size", 1 << 14).parquet(path)
    keys_df = cramped.range(0, 6000, 7).toDF("doc_id")
    with configured(cramped, {"spark.sql.files.maxPartitionBytes": 1 << 16}):
        docs_df = cramped.read.parquet(path).where("id >= 3500").toDF("doc_id", "text")
        result_df = filter_by_keys(docs_df, keys_df)
        assert "Exchange" not in plan_of(result_df)
        assert_same_rows(
            result_df.select("doc_id"), [(doc_id,) for doc_id in range(3500, 6000, 7)]
        )


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner"):
        filter_by_keys(documents(spark, []), make_keys_df(spark, []), "inner")


@pytest.mark.side_by_side
def test_drops_near_duplicates_without_shuffling_corpus(spark, cramped, small_data):
    broadcast_df, position_filtered_df = (
        drop_near_duplicates(read_corpus(session, small_data))
        for session in (spark, cramped)
    )
    assert (
        "Exchange" not in plan_of(position_filtered_df)
        and position_filtered_df.count() < read_corpus(spark, small_data).count()
    )
    assert_same_rows(position_filtered_df, broadcast_df)


@pytest.mark.side_by_side
def test_quality_selection_is_unchanged_without_broadcast_joins(
    spark, cramped, small_data
):
    assert_same_rows(
        quality_selection(cramped, small_data), quality_selection(spark, small_data)
    )
