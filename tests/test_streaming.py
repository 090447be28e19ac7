"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from halfstar.models.effects import EffectsModel
from halfstar.storage.store import Store
from halfstar.streaming import activity, adapting, alerts
from tests.support import make_arrow_table, assert_same_rows, write_data

pytestmark = pytest.mark.side_by_side
NOW = 1_736_000_000
DAY, WEEK = 86_400, 604_800


def append_feed_batches(data_dir, *batches):
    """Add one file to the feed for each batch of events."""
    feed_dir = Path(data_dir, "rating_feed.parquet")
    for events in batches:
        file_index = len(list(feed_dir.iterdir()))
        pq.write_table(
            make_arrow_table("rating_feed", events), feed_dir / f"{file_index}.parquet"
        )
        os.utime(
            feed_dir / f"{file_index}.parquet",
            (feed_dir.stat().st_mtime + file_index,) * 2,
        )


def make_event(event_id, ts, rating=4.0, received=NOW):
    return event_id, 1, 1, rating, ts, datetime.fromtimestamp(received, UTC)


def test_late_event_merges_two_sessions_from_previous_run(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data",
        rating_feed=[make_event(1, 1000), make_event(2, 4600), make_event(3, 6401)],
    )
    assert (
        activity.stream_rating_sessions(spark, data_dir, str(tmp_path / "out")).count()
        == 3
    )
    append_feed_batches(data_dir, [make_event(4, 2800, rating=1.0)])
    sessions_df = activity.stream_rating_sessions(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(sessions_df, [(1, 1000, 4600, 3, 3.0), (1, 6401, 6401, 1, 4.0)])


def test_event_is_late_only_when_delay_exceeds_two_days(spark, tmp_path):
    events = [
        make_event(1, NOW - 172_800),
        make_event(2, NOW - 172_800, received=NOW + 1e-6),
        make_event(3, NOW + 999_999),
    ]
    data_dir = write_data(tmp_path / "data", rating_feed=events * 2)
    shares_df = activity.stream_daily_rating_shares(
        spark, data_dir, str(tmp_path / "out")
    )
    assert [row.n for row in shares_df.collect()] == [1, 1]
    assert_same_rows(
        Store(spark, str(tmp_path / "out")).read_all("late_events", "event_id bigint"),
        [(2,)],
    )


def test_ingest_quarantines_invalid_events_and_deduplicates_late_arrivals(
    spark, tmp_path
):
    first_batch = [
        make_event(1, 5),
        make_event(2, 5, rating=None),
        make_event(3, 5, rating=99.0),
    ]
    data_dir = write_data(tmp_path / "data", rating_feed=first_batch)
    append_feed_batches(
        data_dir,
        [make_event(4, 5, received=NOW + 10**6)],
        [make_event(5, 5, received=NOW + 10**6)],
        [*first_batch, make_event(0, 5)],
    )
    output_dir = str(tmp_path / "out")
    ratings_df = activity.stream_ingest_ratings(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert_same_rows(ratings_df.select("event_id"), [(0,), (1,), (4,), (5,)])
    quarantine_df = Store(spark, output_dir).read_all(
        "ingested", "event_id bigint, reason string", "set_aside"
    )
    assert_same_rows(quarantine_df, [(2, "withdrawal"), (3, "off_scale")])


def write_out_of_order_feed(base_dir):
    """Write one training rating of 3 and feed ratings of 5, 1 and 4 in consecutive weeks, delivering week 2 last."""
    first, second, third = (
        make_event(week, 5, rating, NOW + week * WEEK)
        for week, rating in enumerate([5.0, 1.0, 4.0], 1)
    )
    data_dir = write_data(
        base_dir / "data", ratings=[(1, 1, 1, 3.0, 5)], rating_feed=[first]
    )
    append_feed_batches(data_dir, [third], [second])
    return data_dir


def test_late_event_corrects_subsequent_predictions(spark, tmp_path):
    predictions_df = adapting.stream_online_predictions(
        spark, write_out_of_order_feed(tmp_path), files_per_batch=1
    )
    assert_same_rows(
        predictions_df,
        [(1, 1, 5.0, 1, 3.0), (2, 1, 1.0, 2, 3 + 2 / 7), (3, 1, 4.0, 3, 3.0)],
    )


def test_weekly_refit_saves_model_per_week_and_late_event_refits_only_later_weeks(
    spark, tmp_path
):
    predictions_df = adapting.stream_weekly_refit(
        spark,
        write_out_of_order_feed(tmp_path),
        str(tmp_path / "out"),
        files_per_batch=1,
    )
    assert_same_rows(
        predictions_df.select("event_id", "n_train", "pred"),
        [(1, 1, 3.0), (2, 2, 4.0), (3, 3, 3.0)],
    )
    store = Store(spark, str(tmp_path / "out"))
    weekly_versions = (
        store.versions(f"models/{row.model_week}")
        for row in sorted(predictions_df.collect())
    )
    assert [
        [EffectsModel.load(version).n_train for version in versions]
        for versions in weekly_versions
    ] == [[1], [2], [2, 3]]


def test_late_events_merge_split_and_retract_alerts(spark, tmp_path):
    # The model predicts 3 with a standard deviation of 0.5, so a day's only rating alerts when off by 1.5 stars or more.
    ratings = [(1, 1, 1, 2.5, 5), (2, 1, 1, 3.5, 5)]
    output_dir = str(tmp_path / "out")
    data_dir = write_data(tmp_path / "data", ratings=ratings)
    for events, expected_periods in [
        (
            [make_event(1, DAY, 5.0), make_event(2, 3 * DAY, 5.0)],
            [(1, 1, "up"), (3, 3, "up")],
        ),
        ([make_event(3, 4 * DAY, 1.0)], [(1, 1, "up"), (3, 3, "up"), (4, 4, "down")]),
        ([make_event(4, 2 * DAY, 5.0), make_event(5, 4 * DAY, 5.0)], [(1, 3, "up")]),
        ([make_event(6, 2 * DAY, 1.0)], [(1, 1, "up"), (3, 3, "up")]),
    ]:
        append_feed_batches(data_dir, events)
        alerts_df = alerts.stream_rating_shocks(spark, data_dir, output_dir)
        assert_same_rows(
            alerts_df.selectExpr(
                "unix_date(first_day)", "unix_date(last_day)", "direction"
            ),
            expected_periods,
        )


def test_campaign_accounts_flags_only_users_rating_mostly_in_alert_periods(
    spark, tmp_path
):
    # Days 1-2 form one alert period and day 5 another; day 3 has no alert. Exactly half of user 2's days have alerts.
    user_day_ratings = [
        (1, 1, 5.0),
        (1, 1, 5.0),
        (1, 2, 5.0),
        (1, 3, 3.0),
        (1, 5, 1.0),
        (2, 1, 5.0),
        (2, 3, 3.0),
        (3, 2, 5.0),
    ]
    events = [
        (event_id, user_id, 1, rating, day * DAY, datetime.fromtimestamp(NOW, UTC))
        for event_id, (user_id, day, rating) in enumerate(user_day_ratings)
    ]
    data_dir = write_data(
        tmp_path / "data",
        ratings=[(1, 1, 1, 2.5, 5), (2, 1, 1, 3.5, 5)],
        rating_feed=events,
    )
    alerts.stream_rating_shocks(spark, data_dir, str(tmp_path / "out"))
    accounts_df = alerts.campaign_accounts(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(accounts_df, [(1, 4, 3, 2, 2), (3, 1, 1, 1, 0)])
