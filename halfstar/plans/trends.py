"""Exact and sketch-based rating distributions by time, genre and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from halfstar.functions.catalogue import genre_labels
from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.times import is_valid_timestamp, utc_month
from halfstar.operators.change_points import segment_series
from halfstar.operators.movies import summarize_movies, explode_by_genre
from halfstar.operators.ranking import with_running_totals
from halfstar.operators.sketches import (
    find_heavy_hitters,
    rolling_distinct_count,
    sketch_columns,
)
from halfstar.sources.tables import (
    read_catalogue,
    read_valid_ratings,
    read_rated_events,
    read_table,
)
from halfstar.storage.scratch import materialize_with_metrics


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, active users, new users and mean rating for each month."""
    # Valid timestamps span about 1,500 months, which bounds the size of both windows.
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cumulative_window = Window.orderBy("month")
    return (
        _read_dated_ratings(spark, data_dir)
        .groupBy("user_id", "month")
        .agg(*named_exprs(n="count(*)", total="sum(rating)"))
        .withColumn("is_new", col("month") == first_month)
        .groupBy("month")
        .agg(
            *named_exprs(
                n="sum(n)",
                users="count(*)",
                new_users="count_if(is_new)",
                total="sum(total)",
            )
        )
        .withColumn("mean_rating", expr("total / n"))
        .withColumn(
            "running_mean",
            F.sum("total").over(cumulative_window) / F.sum("n").over(cumulative_window),
        )
        .drop("total")
    )


def movie_mean_shifts(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Detect change points in each movie's monthly mean rating and return the segments between them.

    A change point must reduce the squared error by more than ``penalty``. Deduplicated feed events are
    included with the ratings, and a month without ratings does not end a segment. A movie with no
    change points has a single segment.
    """
    sources = read_valid_ratings(spark, data_dir), read_rated_events(spark, data_dir)
    ratings = DataFrame.union(
        *(df.select("movie_id", "rating", "ts") for df in sources)
    ).where(is_valid_timestamp())
    monthly_totals = ratings.groupBy("movie_id", utc_month().alias("step")).agg(
        *named_exprs(n="count(*)", total="sum(rating)")
    )
    segments = segment_series(monthly_totals, "movie_id", penalty)
    return segments.withColumnsRenamed(
        {"first": "first_month", "last": "last_month", "mean": "mean_rating"}
    )


def genre_decade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie-weighted and rating-weighted means by genre and release decade, with subtotals.

    A null genre or decade marks a subtotal, in which a movie counts once regardless of its number of genres.
    """
    movies = (
        summarize_movies(
            read_valid_ratings(spark, data_dir), read_catalogue(spark, data_dir)
        )
        .select(
            "n",
            "total",
            genre_labels().alias("labels"),
            expr("year - year % 10 AS decade"),
        )
        .where("decade IS NOT NULL AND size(labels) > 0")
    )
    agg_exprs = named_exprs(
        movies="count(*)",
        n="sum(n)",
        r_by_movie="avg(total / n)",
        r_by_rating="sum(total) / sum(n)",
    )
    # A cube over exploded genres would count a movie once per genre in the subtotals.
    exploded = movies.withColumn("genre", expr("explode(array_append(labels, NULL))"))
    return (
        exploded.withColumn("decade", expr("explode(array(decade, NULL))"))
        .groupBy("genre", "decade")
        .agg(*agg_exprs)
    )


def release_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings per movie per year of exposure for each release year, to avoid bias against recent movies.

    Exposure runs from the later of the release year and the dataset's first rating year through the
    dataset's last rating year, with a minimum of one year. Unrated movies are included.
    """
    agg_exprs = named_exprs(
        n="count(*)",
        total="sum(rating)",
        first="year(min(month))",
        last="year(max(month))",
    )
    movie_stats, year_range = materialize_with_metrics(
        _read_dated_ratings(spark, data_dir).groupBy("movie_id").agg(*agg_exprs),
        first="coalesce(min(first), 0)",
        last="coalesce(max(last), 0)",
    )
    return (
        read_catalogue(spark, data_dir)
        .where("year IS NOT NULL")
        .join(movie_stats, "movie_id", "left")
        .groupBy("year")
        .agg(
            *named_exprs(
                movies="count(*)",
                n="coalesce(sum(n), 0)",
                mean_rating="sum(total) / sum(n)",
            )
        )
        .withColumn(
            "years_exposed",
            expr(
                f"greatest(1, {year_range['last']} - greatest(year, {year_range['first']}) + 1)"
            ),
        )
        .withColumn("yearly_rate", expr("n / movies / years_exposed"))
    )


def popularity_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by rating count, with each movie's share and cumulative share of all ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    counts = ratings.groupBy("movie_id").agg(*named_exprs(n="count(*)"))
    ranked = with_running_totals(counts, [desc("n"), "movie_id"], rank="1", held="n")
    total = double(ratings.count())
    return ranked.selectExpr(
        "movie_id",
        "n",
        "rank",
        f"n / {total} AS share",
        f"held / {total} AS cumulative_share",
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in a single pass, with approximate distinct counts and quartiles."""
    return sketch_columns(
        read_table(spark, data_dir, "ratings"), ["user_id", "movie_id", "rating", "ts"]
    )


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the movies that account for at least ``share`` of all ratings, without counting every movie."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "ratings"), "movie_id", share
    )
    return heavy_hitters.withColumnRenamed("n", "n_estimate")


def approx_rolling_audience(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Estimate the distinct users per genre and month over a trailing window of ``months`` months."""
    genre_ratings = explode_by_genre(
        _read_dated_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    return rolling_distinct_count(
        genre_ratings, "genre", "user_id", months
    ).withColumnRenamed("distinct", "users")


def _read_dated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_valid_ratings(spark, data_dir)
        .where(is_valid_timestamp())
        .withColumn("month", utc_month())
    )
