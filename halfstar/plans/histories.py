"""Time-based analyses of user and movie rating history. These jobs use in-range ratings with a valid timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.functions.expressions import named_exprs, floor_power_of_ten
from halfstar.functions.times import is_valid_timestamp, utc_day
from halfstar.operators.histories import (
    find_reratings,
    aggregate_user_years,
    with_history_features,
)
from halfstar.sources.tables import read_valid_ratings


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add user and movie features to each rating as of the previous day, to avoid data leakage in training.

    For both the user and the movie, the features are rating count, mean rating and days since the last rating.
    """
    feature_cols = [
        f"{entity}_{metric}"
        for entity in ("user", "movie")
        for metric in ("n", "mean", "idle_days")
    ]
    features_df = with_history_features(
        _read_dated_ratings(spark, data_dir), user="user_id", movie="movie_id"
    )
    return features_df.select("rating_id", "day", "rating", *feature_cols)


def rerating_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate irreducible error from the differences between a user's repeated ratings of a movie.

    If two ratings are the same underlying preference plus independent noise, half their mean squared
    difference is the noise variance. Preferences also drift, so ``noise`` is reported per ``gap_band``:
    the number of days between the two ratings, rounded down to a power of ten.
    """
    reratings = find_reratings(_read_dated_ratings(spark, data_dir))
    agg_exprs = named_exprs(
        n="count(*)", mean_change="avg(change)", noise="sqrt(avg(change * change) / 2)"
    )
    return reratings.groupBy(*named_exprs(gap_band=floor_power_of_ten("gap_days"))).agg(
        *agg_exprs
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention, rating count and mean rating for user cohorts defined by year of first rating."""
    agg_exprs = named_exprs(
        users="count(*)", n="sum(n)", mean_rating="sum(total) / sum(n)"
    )
    cohort_stats = (
        aggregate_user_years(_read_dated_ratings(spark, data_dir))
        .groupBy("cohort", "year")
        .agg(*agg_exprs)
    )
    # Every user is active in their cohort's first year, so the maximum user count is the cohort size.
    return cohort_stats.withColumn(
        "retained", col("users") / F.max("users").over(Window.partitionBy("cohort"))
    )


def _read_dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_valid_ratings(spark, data_dir)
        .where(is_valid_timestamp())
        .withColumn("day", utc_day())
    )
