"""Statistics built on per-movie aggregates, to avoid shuffling titles and genres with the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from halfstar.functions.catalogue import (
    NO_GENRES,
    genre_labels,
    split_genres,
    extract_release_year,
)
from halfstar.functions.expressions import named_exprs, strict_sum
from halfstar.operators.joins import (
    estimate_partition_count,
    repartition_with_salt,
    lookup_join,
)
from halfstar.operators.ranking import SCORE_DECIMALS, with_running_totals

# The charts by release year start after this year; earlier years have too few movies.
CHART_CUTOFF_YEAR = 1958


def summarize_movies(
    ratings: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Return one row per rated movie with its row count ``n``, rating ``total``, ``title``, ``genres`` and ``year``.

    The total is null if any of the movie's ratings is null.

    :param catalogue: the source of title, genres and year. If omitted, ``ratings`` must include title and
        genres, and conflicting values for a movie resolve to the lexicographic minimum.
    """
    sums = named_exprs(n="count(*)", total=strict_sum("rating"))
    if catalogue is not None:
        return (
            ratings.groupBy("movie_id").agg(*sums).join(catalogue, "movie_id", "left")
        )
    partial_sums = ratings.groupBy("movie_id", "title", "genres").agg(*sums)
    merge_exprs = named_exprs(
        n="sum(n)", total=strict_sum("total"), title="min(title)", genres="min(genres)"
    )
    return (
        partial_sums.groupBy("movie_id")
        .agg(*merge_exprs)
        .withColumn("year", extract_release_year("title"))
    )


def count_distinct(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of ``users``, ``movies`` and ``genres`` strings (including null genres)."""
    user_count = ratings.agg(F.count_distinct("user_id"))
    counts = movies.agg(
        *named_exprs(
            movies="count(*)",
            genres="count(DISTINCT genres) + least(count_if(genres IS NULL), 1)",
        )
    )
    return counts.select(user_count.scalar().alias("users"), "movies", "genres")


def rank_genres(movies: DataFrame) -> DataFrame:
    """Rank the tokens of the genres strings by the average of their movies' mean ratings, in ascending order.

    ``r`` weights every movie equally, while ``overall_mean`` weights every rating equally.

    :param movies: the materialized output of :func:`summarize_movies`.
    """
    genres = (
        movies.select(explode(split_genres()).alias("genre"), expr("total / n AS r"))
        .where(col("genre") != NO_GENRES)
        .groupBy("genre")
        .agg(*named_exprs(n="count(*)", r=f"{strict_sum('r')} / count(*)"))
    )
    ranked = with_running_totals(
        genres, [F.round("r", SCORE_DECIMALS), "genre"], rank="1"
    )
    overall_mean = movies.selectExpr(f"{strict_sum('total')} / sum(n)").scalar()
    return ranked.withColumns(
        {"rank": col("rank").cast("int"), "overall_mean": overall_mean}
    )


def explode_by_genre(
    df: DataFrame, catalogue: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Explode each row into one row per distinct valid ``genre`` of its movie, dropping rows that have none."""
    labels = catalogue.select("movie_id", genre_labels().alias("labels"))
    labeled = lookup_join(df, labels, "movie_id", "inner", origin=origin)
    return labeled.withColumn("genre", explode("labels")).drop("labels")


def aggregate_by_user_and_genre(
    ratings: DataFrame, catalogue: DataFrame, *extra_cols: str, **measures: str
) -> DataFrame:
    """Compute SQL ``measures`` by ``user_id`` and ``genre`` over ratings exploded as in :func:`explode_by_genre`.

    There are nearly as many groups as ratings, so the ratings are repartitioned by user into bounded partitions
    before they are exploded. The measures may reference the catalogue columns in ``extra_cols``.
    """
    labels = catalogue.select("movie_id", *extra_cols, genre_labels().alias("labels"))
    tasks = estimate_partition_count(ratings)
    labeled = lookup_join(ratings, labels, "movie_id", "inner", tasks=tasks)
    if tasks:
        labeled = repartition_with_salt(labeled, "user_id", ratings, tasks)
    return (
        labeled.withColumn("genre", explode("labels"))
        .groupBy("user_id", "genre")
        .agg(*named_exprs(**measures))
    )
