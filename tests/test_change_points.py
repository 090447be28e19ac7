"""Test change point detection against brute-force segmentation and a synthetic mean shift."""

from datetime import UTC, date, datetime
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.operators.change_points import find_period_starts
from halfstar.plans.shared_sql import HAS_VALID_TIMESTAMP, DAY_EXPR, BASE_CTES
from halfstar.plans.trends import movie_mean_shifts
from tests.support import assert_same_rows, create_duckdb_views, write_data

SERIES_STRATEGY = st.lists(
    st.lists(st.sampled_from([1, 2, 3, 5]), min_size=1, max_size=3),
    min_size=1,
    max_size=7,
)


def brute_force_segment_starts(steps, penalty):
    def segmentation_cost(starts):
        segments = (
            sum(steps[start:end], []) for start, end in pairwise([*starts, len(steps)])
        )
        return sum(
            np.dot(values, values) - sum(values) ** 2 / len(values) + penalty
            for values in segments
        )

    candidate_cuts = range(1, len(steps))
    costs = {
        (0, *cuts): segmentation_cost((0, *cuts))
        for count in range(len(steps))
        for cuts in combinations(candidate_cuts, count)
    }
    min_cost = min(costs.values())
    return min(
        (starts for starts in costs if costs[starts] <= min_cost + 1e-6),
        key=lambda starts: starts[::-1],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(SERIES_STRATEGY, min_size=1, max_size=3), st.sampled_from([0, 0.5, 2, 8])
)
def test_segmentation_is_optimal_and_breaks_ties_by_earliest_last_start(
    series_list, penalty
):
    lengths = list(map(len, series_list))
    steps = sum(series_list, [])
    series_with_offsets = zip(accumulate([0, *lengths[:-1]]), series_list, strict=True)
    expected = [
        offset + start
        for offset, series in series_with_offsets
        for start in brute_force_segment_starts(series, penalty)
    ]
    counts = np.array(list(map(len, steps)))
    totals = np.array(list(map(sum, steps)), float)
    assert (
        find_period_starts(np.array(lengths), counts, totals, penalty).tolist()
        == expected
    )


@pytest.mark.side_by_side
def test_detects_synthetic_shift_and_deduplicates_events(spark, tmp_path):
    def month_start(month):
        return datetime(2024, month, 1, tzinfo=UTC)

    rows = [
        (1, rating, month) for month, rating in [(1, 4.0), (3, 4.5), (7, 1.0)] * 5
    ] + [(2, 5.0, 1), (2, 1.0, 2)]
    ratings = [
        (i, 1, movie, rating, int(month_start(month).timestamp()))
        for i, (movie, rating, month) in enumerate(rows)
    ]
    ratings += [(98, 1, 1, 99.0, 1000), (99, 1, 3, 3.0, 0)]
    feed = [(1, 1, 1, 2.5, int(month_start(9).timestamp()), month_start(9))] * 3
    expected = [
        (1, date(2024, 1, 1), date(2024, 3, 1), 10, 4.25, None),
        (1, date(2024, 7, 1), date(2024, 9, 1), 6, 1.25, -3.0),
        (2, date(2024, 1, 1), date(2024, 2, 1), 2, 3.0, None),
    ]
    assert_same_rows(
        movie_mean_shifts(
            spark, write_data(tmp_path, ratings=ratings, rating_feed=feed)
        ),
        expected,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_pruned_segmentation_matches_unpruned_reference(spark, datasets, data):
    monthly_totals = create_duckdb_views(datasets[data]).sql(f"""
        WITH {BASE_CTES}, counted AS (FROM rated UNION ALL BY NAME FROM rated_events)
        SELECT movie_id, date_trunc('month', {DAY_EXPR}) AS month, count(*) AS n, sum(rating) AS total
        FROM counted WHERE {HAS_VALID_TIMESTAMP} GROUP BY ALL ORDER BY ALL""")
    expected = []
    for movie_id, rows in monthly_totals.df().groupby("movie_id"):
        cum_n = np.append(0, rows.n.cumsum())
        cum_total = np.append(0, rows.total.cumsum())
        min_cost, best_start = np.zeros(len(cum_n)), {}
        for end in range(1, len(cum_n)):
            costs = (
                min_cost[:end]
                - (cum_total[end] - cum_total[:end]) ** 2 / (cum_n[end] - cum_n[:end])
                + 10
            )
            min_cost[end], best_start[end] = costs.min(), np.argmax(
                costs <= costs.min() + 1e-6
            )
        while end:
            start = best_start[end]
            count = int(cum_n[end] - cum_n[start])
            expected.append(
                (
                    movie_id,
                    rows.month.iloc[start].date(),
                    count,
                    float(cum_total[end] - cum_total[start]) / count,
                )
            )
            end = start
    periods = movie_mean_shifts(spark, datasets[data])
    assert_same_rows(
        periods.select("movie_id", "first_month", "n", "mean_rating"), expected
    )
