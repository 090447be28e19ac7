"""Tests for merging batches of events into stored tables."""

import pytest

from halfstar.models.effects import MOVIE_AND_USER, fit_effects
from halfstar.plans.updates import (
    CurrentRatings,
    IncrementalUserEffects,
    current_ratings_upsert,
    fold_in_user_effects,
)
from halfstar.plans.updates_sql import CURRENT_RATINGS_UPSERT, FOLD_IN_USER_EFFECTS
from halfstar.sources.tables import SCHEMAS, read_valid_ratings, read_table
from halfstar.storage.store import Store, create_small_df
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, create_duckdb_views, write_data

pytestmark = pytest.mark.side_by_side

EVENTS_SCHEMA = (
    "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint"
)


def test_stale_event_does_not_restore_deleted_rating_and_replay_writes_nothing(spark):
    store = Store(spark)
    table = CurrentRatings(store)
    table.start_from(
        create_small_df(
            spark, [(9, 1, 1, 3.0, 100), (10, 1, 2, 3.0, 100)], SCHEMAS["ratings"]
        )
    )
    changes = [
        (1, 1, 1, None, 300),
        (2, 1, 2, 4.0, 100),
        (3, 1, 3, 2.0, None),
        (4, 1, 3, 99.0, 500),
    ]
    for batch in (changes, [(5, 1, 1, 5.0, 200), (6, 1, 2, 1.0, 10**12)], changes):
        table.merge(create_small_df(spark, batch, EVENTS_SCHEMA))
        assert_same_rows(
            table.read(),
            [(1, 2, 4.0, 100, "rating_feed"), (1, 3, 2.0, None, "rating_feed")],
        )
    assert [
        version.table().count() for version in store.versions("current_ratings")
    ] == [2, 3]


def test_current_ratings_upsert_recovers_from_interruptions_and_is_idempotent(
    spark, awkward_data, tmp_path, despite_stops
):
    result_df = despite_stops(
        tmp_path, lambda: current_ratings_upsert(spark, awkward_data, str(tmp_path))
    )
    assert_same_rows(
        result_df,
        create_duckdb_views(awkward_data).sql(CURRENT_RATINGS_UPSERT).to_arrow_table(),
    )
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(
        current_ratings_upsert(spark, awkward_data, str(tmp_path)), result_df
    )
    assert (
        set(tmp_path.rglob("*")) == paths_before_rerun
        and len(Store(spark, str(tmp_path)).versions("current_ratings")) == 4
    )


def test_fold_in_deduplicates_overlapping_batches(spark, awkward_data):
    effects = IncrementalUserEffects(
        Store(spark),
        fit_effects(read_valid_ratings(spark, awkward_data), effects=MOVIE_AND_USER),
    )
    for batch_filter in ("event_id < 700", "event_id > 400", "true"):
        effects.fold_in(
            read_table(spark, awkward_data, "rating_feed").where(batch_filter)
        )
    assert_same_rows(
        effects.read(),
        create_duckdb_views(awkward_data).sql(FOLD_IN_USER_EFFECTS).to_arrow_table(),
    )


def test_fold_in_runs_without_training_ratings_and_recovers_from_interruptions(
    spark, awkward_data, tmp_path, despite_stops
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    fold_in_user_effects(
        spark, write_data(tmp_path / "before", ratings=tables["ratings"]), output_dir
    )
    feed_only_dir = write_data(tmp_path / "after", rating_feed=tables["rating_feed"])
    result_df = despite_stops(
        tmp_path, lambda: fold_in_user_effects(spark, feed_only_dir, output_dir)
    )
    assert_same_rows(
        result_df,
        create_duckdb_views(awkward_data).sql(FOLD_IN_USER_EFFECTS).to_arrow_table(),
    )
