"""Tests for quantiles, summaries and chart statistics against values computed by hand or with NumPy."""

import numpy as np
import pytest

from halfstar.operators.movies import summarize_movies, rank_genres
from halfstar.operators.profile import (
    compute_box_statistics,
    count_frequencies,
    compute_log_histogram,
    with_quartiles_and_outliers,
    summarize_columns,
)
from halfstar.storage.store import create_small_df
from tests.support import assert_same_rows

NAN = float("nan")


def column(spark, values, schema):
    return create_small_df(spark, [(value,) for value in values], schema)


def test_summary_counts_nan_and_infinity_as_missing_but_not_empty_strings(spark):
    rows = [
        (2.0, "", None),
        (4.0, None, None),
        (NAN, "a", None),
        (float("inf"), "b", None),
    ]
    summary_df = summarize_columns(
        create_small_df(spark, rows, "x double, text string, none bigint"),
        ["x", "text", "none"],
    )
    assert_same_rows(
        summary_df,
        [
            ("x", 4, 2, 2.0, 2.5, 3.0, 3.0, 3.5, 4.0),
            ("text", 4, 1, *[None] * 6),
            ("none", 4, 4, *[None] * 6),
        ],
    )


def test_frequencies_exclude_missing_values(spark):
    ratings_df = column(spark, [1.0, 1.0, 1.0, 99.0, None, NAN], "rating double")
    assert_same_rows(
        count_frequencies(ratings_df, "rating"), [(1.0, 3, 0.75), (99.0, 1, 0.25)]
    )


def test_histogram_keeps_empty_bins(spark):
    bin_counts = [2, 1, 1, 1, 1, 0, 1, 0, 0, 1]
    expected = [
        (index + 1, index / 3 - 1 / 6, index / 3 + 1 / 6, count)
        for index, count in enumerate(bin_counts)
    ]
    assert_same_rows(
        compute_log_histogram(
            column(spark, [1, 1, 2, 5, 10, 30, 100, 1000], "n bigint"), "movies"
        ),
        expected,
    )


def test_histogram_of_equal_counts_has_one_narrow_bin(spark):
    assert_same_rows(
        compute_log_histogram(column(spark, [10, 10], "n bigint"), "movies"),
        [(1, 0.95, 1.05, 2)],
    )


def test_box_plot_whiskers_exclude_outliers(spark):
    rows = (
        [(1, n) for n in (1, 2, 3, 4, 5, 100)]
        + [(2, n) for n in (1, 50, 50, 50)]
        + [(3, 9)]
    )
    flagged_df = with_quartiles_and_outliers(
        create_small_df(spark, rows, "year int, n bigint"), "year"
    )
    assert_same_rows(
        flagged_df.where("side IS NOT NULL").select("year", "n", "side"),
        [(1, 100, "high"), (2, 1, "low")],
    )
    assert_same_rows(
        compute_box_statistics(flagged_df, "year", "movies"),
        [
            (1, 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
            (2, 4, 37.75, 50.0, 50.0, 37.75, 50.0, 1),
            (3, 1, *[9.0] * 5, 0),
        ],
    )


def test_genre_means_average_over_movies_and_overall_mean_over_ratings(spark):
    rows = [(1, 5.0, "x", "A|B")] * 3 + [
        (2, 1.0, "y", "A"),
        (3, 2.0, "z", "(no genres listed)"),
    ]
    movies_df = summarize_movies(
        create_small_df(
            spark, rows, "movie_id bigint, rating double, title string, genres string"
        )
    )
    assert_same_rows(
        rank_genres(movies_df), [("A", 2, 3.0, 1, 3.6), ("B", 1, 5.0, 2, 3.6)]
    )
