"""Exploratory analysis of the ratings: summary statistics and chart data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from halfstar.functions.expressions import finite_or_null, named_exprs
from halfstar.functions.ratings import is_in_rating_range
from halfstar.operators.joins import lookup_join
from halfstar.operators.movies import (
    CHART_CUTOFF_YEAR,
    count_distinct,
    summarize_movies,
    rank_genres,
)
from halfstar.operators.profile import (
    compute_box_statistics,
    count_frequencies,
    compute_log_histogram,
    with_quartiles_and_outliers,
    summarize_columns,
)
from halfstar.operators.ranking import order_by_score_desc
from halfstar.operators.splits import HOLDOUT, assign_sides, side_of
from halfstar.plans.catalogue import PREVIEW_ROWS, join_ratings_movies
from halfstar.session import run_concurrently
from halfstar.sources.tables import read_catalogue, read_valid_ratings, read_table
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import Store, Version

SUMMARY_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres"]


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the joined ratings: missing values, range, exact quartiles and mean."""
    ratings = read_table(spark, data_dir, "ratings")
    return summarize_columns(
        join_ratings_movies(spark, data_dir), SUMMARY_COLUMNS, numbers_from=ratings
    )


def rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each distinct rating value, including out-of-range values."""
    return count_frequencies(read_table(spark, data_dir, "ratings"), "rating")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of the users, movies and genres strings that have ratings."""
    return count_distinct(
        read_table(spark, data_dir, "ratings"), _load_movie_summary(spark, data_dir)
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count and mean, over all ratings and over in-range ratings only.

    The unfiltered mean, ``r``, is null if any rating is missing or non-finite, so that bad data is not silently ignored.
    """
    ratings = read_table(spark, data_dir, "ratings").withColumn(
        "valid", when(is_in_rating_range(), col("rating"))
    )
    stats = ratings.groupBy("movie_id").agg(
        *named_exprs(
            n="count(*)",
            r=f"if(count({finite_or_null('rating')}) = count(*), avg(rating), NULL)",
            n_valid="count(valid)",
            r_valid="avg(valid)",
        )
    )
    enriched = stats.join(read_table(spark, data_dir, "movies"), "movie_id", "left")
    return enriched.select(
        "movie_id", "title", "genres", "n", "r", "n_valid", "r_valid"
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings and distinct movies, and average their in-range ratings."""
    ratings = read_table(spark, data_dir, "ratings").withColumn(
        "valid", when(is_in_rating_range(), col("rating"))
    )
    return ratings.groupBy("user_id").agg(
        *named_exprs(
            n="count(*)", movies="count(DISTINCT movie_id)", r_valid="avg(valid)"
        )
    )


def movie_count_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of the number of ratings per movie, with log10 bins."""
    return compute_log_histogram(
        _count_by_key(read_table(spark, data_dir, "ratings"), "movie_id"),
        "movies",
        bins,
    )


def user_count_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of the number of ratings per user, with log10 bins."""
    return compute_log_histogram(
        _count_by_key(read_table(spark, data_dir, "ratings"), "user_id"), "users", bins
    )


def movie_counts_with_year(
    spark: SparkSession, data_dir: str, after: int = CHART_CUTOFF_YEAR
) -> DataFrame:
    """Count the ratings of each movie released after the given year."""
    return (
        _load_movie_summary(spark, data_dir)
        .where(col("year") > after)
        .select("movie_id", "year", "n")
    )


def year_box_stats(
    spark: SparkSession, data_dir: str, after: int = CHART_CUTOFF_YEAR
) -> DataFrame:
    """Compute box plot statistics of ratings per movie by release year: quartiles, whiskers and outlier count."""
    return compute_box_statistics(
        _with_year_quartiles(materialize(_load_movie_summary(spark, data_dir)), after),
        "year",
        "movies",
    )


def year_box_outliers(
    spark: SparkSession, data_dir: str, after: int = CHART_CUTOFF_YEAR
) -> DataFrame:
    """Return the movies whose rating count is a high or low outlier for their release year."""
    return _select_outliers(
        _with_year_quartiles(materialize(_load_movie_summary(spark, data_dir)), after)
    )


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genres by the average of their per-movie mean ratings, and include the overall mean rating."""
    return rank_genres(
        materialize(
            summarize_movies(
                read_valid_ratings(spark, data_dir), read_catalogue(spark, data_dir)
            )
        )
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = HOLDOUT.seed,
    validation_share: float = HOLDOUT.share,
) -> DataFrame:
    """Profile the development split, holding out the validation split, and return the key metrics.

    Publishes ``profile``, which contains the source table for every chart.
    """
    store = Store(spark, output)
    split = replace(HOLDOUT, share=validation_share, seed=seed)
    with scratch_scope(spark):
        development = materialize(
            side_of(
                assign_sides(read_valid_ratings(spark, data_dir), split), split.undrawn
            )
        )
        profile = store.publish(
            "profile",
            build_profile_tables(
                development, read_catalogue(spark, data_dir), ["rating_id"]
            ),
        )
    return _summarize_profile(profile)


def build_profile_tables(
    ratings: DataFrame, catalogue: DataFrame | None, order_by: Sequence[str]
) -> dict[str, DataFrame]:
    """Build all profile and chart tables from materialized, in-range ratings.

    :param catalogue: lookup table for title and genres, or None if the ratings already have those columns.
    :param order_by: sort columns that determine which rows appear in the preview.
    """

    def join_catalogue(df: DataFrame) -> DataFrame:
        return (
            df
            if catalogue is None
            else lookup_join(df, catalogue, "movie_id", origin=ratings)
        )

    movies = materialize(summarize_movies(ratings, catalogue))
    movies_with_quartiles = _with_year_quartiles(movies, CHART_CUTOFF_YEAR)
    builders = {
        "column_summary": lambda: summarize_columns(
            join_catalogue(ratings), SUMMARY_COLUMNS, numbers_from=ratings
        ),
        "preview": lambda: join_catalogue(
            ratings.orderBy(*order_by).limit(PREVIEW_ROWS)
        ),
        "rating_frequencies": lambda: count_frequencies(ratings, "rating"),
        "distinct_counts": lambda: count_distinct(ratings, movies),
        "movie_count_histogram": lambda: compute_log_histogram(movies, "movies"),
        "user_count_histogram": lambda: compute_log_histogram(
            _count_by_key(ratings, "user_id"), "users"
        ),
        "year_box_stats": lambda: compute_box_statistics(
            movies_with_quartiles, "year", "movies"
        ),
        "year_box_outliers": lambda: _select_outliers(movies_with_quartiles),
        "genre_ranking": lambda: rank_genres(movies),
    }
    return dict(
        zip(
            builders,
            run_concurrently(ratings.sparkSession, call, builders.values()),
            strict=True,
        )
    )


def _summarize_profile(profile: Version) -> DataFrame:
    def select_first_value(table: str, column: str, *order_by: Column | str) -> Column:
        return profile.table(table).orderBy(*order_by).limit(1).select(column).scalar()

    frequencies = profile.table("rating_frequencies")
    return profile.table("distinct_counts").select(
        frequencies.selectExpr("coalesce(sum(n), 0)").scalar().alias("n"),
        "users",
        "movies",
        frequencies.selectExpr("sum(n * rating) / sum(n)")
        .scalar()
        .alias("mean_rating"),
        select_first_value("rating_frequencies", "rating", desc("n"), "rating").alias(
            "top_rating"
        ),
        select_first_value(
            "genre_ranking", "genre", *order_by_score_desc("r", "genre")
        ).alias("best_genre"),
        select_first_value("genre_ranking", "genre", "rank").alias("worst_genre"),
        select_first_value("year_box_stats", "year", desc("median"), "year").alias(
            "peak_year"
        ),
    )


def _load_movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_movies(
        read_table(spark, data_dir, "ratings"), read_catalogue(spark, data_dir)
    )


def _count_by_key(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(*named_exprs(n="count(*)"))


def _with_year_quartiles(movies: DataFrame, after: int) -> DataFrame:
    return with_quartiles_and_outliers(movies.where(col("year") > after), "year")


def _select_outliers(movies_with_quartiles: DataFrame) -> DataFrame:
    return movies_with_quartiles.where("side IS NOT NULL").select(
        "movie_id", "title", "year", "n", "side"
    )
