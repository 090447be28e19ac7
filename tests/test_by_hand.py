"""Test jobs on tiny datasets against hand-calculated results rather than a reference implementation."""

import math
from datetime import UTC, datetime
from statistics import mean, stdev

import pytest
from halfstar.plans import (
    evaluation,
    exploration,
    histories,
    quality,
    splitting,
    trends,
    tuning,
)
from halfstar.storage.store import Store
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, write_data

pytestmark = pytest.mark.side_by_side


def mid_year_timestamp(year):
    return int(datetime(year, 6, 1, tzinfo=UTC).timestamp())


def numbered(*rows):
    """Convert (user, movie, rating[, year]) tuples to ratings table rows with sequential IDs."""
    return [
        (rating_id, *row[:3], mid_year_timestamp(row[3] if len(row) > 3 else 2020))
        for rating_id, row in enumerate(rows)
    ]


# The mean is 3. With a penalty of 1, the movie effects are 1 and -1, and the user effects 1/2 and -1/2.
OPPOSITE_RATINGS = [(1, 1, 5.0), (2, 2, 1.0)]


def test_backtest_predicts_each_year_from_prior_years(spark, tmp_path):
    ratings = numbered(
        *OPPOSITE_RATINGS, (1, 2, 3.5, 2021), (9, 1, 2.5, 2021), (8, 8, 5.0, 2023)
    )
    # The 2021 predictions are 2.5 and 4. The 2023 user and movie are unseen, so it uses the mean of all four prior ratings.
    expected = [
        (2021, 2, 2, math.sqrt((1 + 1.5**2) / 2), 1, 1.0),
        (2023, 4, 1, 2.0, 0, None),
    ]
    assert_same_rows(
        evaluation.yearly_backtest(spark, write_data(tmp_path, ratings=ratings), lam=1),
        expected,
    )


def test_cross_validation_scores_each_fold_with_model_fit_on_other_folds(
    spark, tmp_path
):
    # Each user rates one movie twice, once in each fold. The movie and user effects recover 3/4 of a
    # deviation at a penalty of 1 and all of it at 0, and the deviations are 2 in one fold and 1 in the other.
    data_dir = write_data(
        tmp_path, ratings=numbered((1, 1, 5.0), (1, 1, 4.0), (2, 2, 1.0), (2, 2, 2.0))
    )
    errors = [2 - 0.75 * 1, 0.75 * 2 - 1]
    expected = [(0.0, 1.0, 0.0, False), (1.0, mean(errors), stdev(errors), True)]
    assert_same_rows(
        tuning.cross_validated_lambda(spark, data_dir, folds=2, grid=[0, 1]), expected
    )


def test_movie_and_user_penalties_are_tuned_separately(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        ratings=numbered(*OPPOSITE_RATINGS),
        probe_ratings=numbered((1, 2, 2.5), (9, 2, 5.0)),
    )
    # The prediction is 3 - 2 / (1 + a) + (2 - 2 / (1 + a)) / (1 + b); the unknown user is not scored.
    expected = [
        (0.0, 0.0, 1.5, False),
        (0.0, 1.0, 1.5, False),
        (1.0, 0.0, 0.5, False),
        (1.0, 1.0, 0.0, True),
    ]
    assert_same_rows(
        tuning.separate_lambda_grid(spark, data_dir, grid=[0, 1]), expected
    )


def test_leave_one_out_excludes_each_rating_from_its_own_prediction(spark, tmp_path):
    data_dir = write_data(
        tmp_path, ratings=numbered((1, 1, 5.0), (2, 1, 3.0), (3, 2, 1.0))
    )
    # The errors are 2, -2 / (1 + lam) and -2.
    assert_same_rows(
        tuning.leave_one_out_lambda(spark, data_dir, [0, 1]),
        [(0.0, 3, 2.0), (1.0, 3, math.sqrt(3))],
    )


def test_ranking_quality_computes_dcg_and_ndcg(spark, tmp_path):
    probes = numbered((7, 1, 1.0), (7, 1, 3.0), (7, 2, 4.0), (7, 9, 3.0), (8, 1, 5.0))
    dcg = 2 + 3 / math.log2(3) + 4 / 2
    ideal_dcg = 4 + 3 / math.log2(3) + 2 / 2
    data_dir = write_data(
        tmp_path, ratings=numbered(*OPPOSITE_RATINGS), probe_ratings=probes
    )
    assert_same_rows(
        evaluation.ranking_quality(spark, data_dir), [(7, 3, dcg, dcg / ideal_dcg)]
    )


def test_effect_is_significant_only_if_gain_is_consistent_across_users(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        ratings=numbered(*OPPOSITE_RATINGS),
        probe_ratings=numbered((1, 1, 5.0), (2, 2, 2.0)),
    )
    # The squared errors go from 4 to 1 to 1/4 for one user, and from 1 to 0 to 1/4 for the other.
    expected = [
        ("movie", 2, 2.0, math.sqrt(2) / 2, True),
        ("user", 2, 0.25, math.sqrt(0.5) / 2, False),
    ]
    expected += [("genres", 2, 0.0, 0.0, False), ("year", 2, 0.0, 0.0, False)]
    assert_same_rows(evaluation.effect_significance(spark, data_dir, lam=1), expected)


def test_quality_audit_reports_every_failing_row(spark, tmp_path):
    ts = mid_year_timestamp(2020)
    movies = [(1, "Fine (2000)", "A"), (2, "Undated", "")]
    ratings = [
        (1, 1, 1, 4.0, ts),
        (2, 1, 1, 4.0, ts),
        (3, 1, 1, 4.2, 0),
        (4, 2, 2, None, None),
        (5, 2, 3, 3.0, ts),
    ]
    data_dir = write_data(
        tmp_path / "data",
        ratings=[*ratings, (6, 3, 1, 3.0, mid_year_timestamp(1999))],
        movies=movies,
    )
    failing_ids = {
        "repeated_pair": [2, 3],
        "repeated_row": [2],
        "odd_rating": [3],
        "odd_ts": [3],
        "missing_rating": [4],
    }
    failing_ids |= {
        "missing_ts": [4],
        "no_year": [4],
        "no_genres": [4],
        "unlisted_movie": [5],
        "before_release": [6],
    }
    audit = quality.rating_quality_audit(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        audit, [(check, len(ids), len(ids) / 6) for check, ids in failing_ids.items()]
    )
    failures = Store(spark, str(tmp_path / "out")).read("failures")
    assert_same_rows(
        failures,
        [(rating_id, check) for check, ids in failing_ids.items() for rating_id in ids],
    )


def test_release_year_rates_count_only_years_a_movie_could_be_rated(spark, tmp_path):
    movies = [
        (1, "Old (1990)", "A"),
        (2, "Unrated (1990)", "A"),
        (3, "New (2019)", "A"),
    ]
    ratings = numbered((1, 1, 2.0, 2016), (2, 1, 4.0, 2020), (1, 3, 5.0, 2020))
    data_dir = write_data(tmp_path, ratings=ratings, movies=movies)
    assert_same_rows(
        trends.release_year_rates(spark, data_dir),
        [(1990, 2, 2, 3.0, 5, 0.2), (2019, 1, 1, 5.0, 2, 0.5)],
    )


def test_stored_profile_uses_only_the_development_split(spark, awkward_data, tmp_path):
    development_rows = sorted(
        splitting.holdout_split(spark, awkward_data, seed=4)
        .where("side = 'development'")
        .collect()
    )
    development_dir = write_data(
        tmp_path / "data",
        ratings=[row[:5] for row in development_rows],
        movies=make_edge_case_tables()["movies"],
    )
    exploration.exploration_report(spark, awkward_data, str(tmp_path / "out"), seed=4)
    profile = Store(spark, str(tmp_path / "out")).latest("profile")
    histograms = ("movie_count_histogram", "user_count_histogram")
    for name in (*histograms, "year_box_outliers", "year_box_stats", "column_summary"):
        assert_same_rows(
            profile.table(name), getattr(exploration, name)(spark, development_dir)
        )
    first_rows = [(row.rating_id, row.title) for row in development_rows[:6]]
    assert_same_rows(profile.table("preview").select("rating_id", "title"), first_rows)


def test_point_in_time_features_use_only_prior_days(spark, tmp_path):
    ratings = numbered(
        (1, 1, 5.0, 2021),
        (1, 2, 2.0, 2021),
        (1, 2, 4.0, 2022),
        (2, 2, 1.0, 2023),
        (2, 1, 99.0, 2020),
    )
    features = histories.point_in_time_features(
        spark, write_data(tmp_path, ratings=ratings)
    ).drop("day", "rating")
    no_history = (0, None, None)
    expected = [
        (0, *no_history * 2),
        (1, *no_history * 2),
        (2, 2, 3.5, 365, 1, 2.0, 365),
        (3, *no_history, 2, 3.0, 365),
    ]
    assert_same_rows(features, expected)


def test_rerating_noise_uses_each_users_changes_between_days(spark, tmp_path):
    # The first day's two ratings average to 4. The changes are then -2 and 1 after a year, and 2 after ten years.
    first_user_ratings = [
        (1, 1, 5.0, 2020),
        (1, 1, 3.0, 2020),
        (1, 1, 2.0, 2021),
        (1, 1, 3.0, 2022),
    ]
    ratings = numbered(
        *first_user_ratings, (2, 1, 1.0, 2010), (2, 1, 3.0, 2020), (3, 1, 5.0)
    )
    expected = [(100, 2, -0.5, math.sqrt(5 / 4)), (1000, 1, 2.0, math.sqrt(2))]
    assert_same_rows(
        histories.rerating_noise(spark, write_data(tmp_path, ratings=ratings)), expected
    )


def test_cohort_retention_groups_users_by_first_rating_year(spark, tmp_path):
    ratings = numbered(
        *OPPOSITE_RATINGS, (1, 2, 4.0, 2022), (1, 3, 3.0, 2022), (3, 1, 2.0, 2022)
    )
    expected = [
        (2020, 2020, 2, 2, 3.0, 1.0),
        (2020, 2022, 1, 2, 3.5, 0.5),
        (2022, 2022, 1, 1, 2.0, 1.0),
    ]
    assert_same_rows(
        histories.cohort_retention(spark, write_data(tmp_path, ratings=ratings)),
        expected,
    )


def test_duplicate_movies_match_title_variants_but_not_remakes(spark, tmp_path):
    titles = [
        "The Ferry (2003)",
        "Ferry, The (2003)",
        " FERRY!（2003）",
        "Ferry, The (1961)",
        "?",
        "!",
        None,
        None,
    ]
    movies = [(movie_id, title, None) for movie_id, title in enumerate(titles)]
    data_dir = write_data(
        tmp_path,
        movies=movies,
        ratings=numbered((1, 1, 4.0), (1, 2, 4.0), (1, 0, 99.0)),
    )
    expected = [(0, 1, 0, 2), (1, 1, 1, 2), (2, 1, 1, 2)]
    assert_same_rows(quality.duplicate_movies(spark, data_dir).drop("title"), expected)


def make_feed_events(*pairs):
    return [
        (event_id, *pair, 3.0, 1, datetime(2025, 1, 1, tzinfo=UTC))
        for event_id, pair in enumerate(pairs)
    ]


def test_split_balance_counts_ratings_per_split(spark, tmp_path):
    # The lower quartile separates the two rating values into strata. Of 10 twos, 1 goes to validation
    # and 2 of the other 9 go to test; of 30 fours, 3 go to validation and 5 to test.
    ratings = numbered(*[(1, 1, 2.0)] * 10, *[(1, 1, 4.0)] * 30)
    split_stats = {
        "validation": (1, 3, 0.0),
        "test": (2, 5, 1 / 28),
        "train": (7, 22, 1 / 116),
        "dropped": (0, 0, None),
    }
    expected = [
        (split, rating, stats[i], stats[2])
        for split, stats in split_stats.items()
        for i, rating in enumerate((2.0, 4.0))
    ]
    balance = splitting.split_balance(spark, write_data(tmp_path, ratings=ratings))
    assert_same_rows(balance.select("side", "rating", "n", "distance"), expected)
