"""Movie catalogue jobs: parse titles and genres, and join the ratings to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from halfstar.functions.catalogue import NO_GENRES, split_genres, release_text
from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import read_catalogue, read_table
from halfstar.storage.scratch import materialize

PREVIEW_ROWS = 6


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw year text from the end of each title, along with the parsed year if it is valid."""
    return read_catalogue(spark, data_dir).select(
        "movie_id", release_text().alias("release_text"), "year"
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each genres string into one row per genre with its 1-based position, excluding the ``NO_GENRES`` placeholder."""
    movies = read_table(spark, data_dir, "movies")
    exploded = movies.select(
        "movie_id", posexplode(split_genres()).alias("pos", "genre")
    )
    return exploded.where(col("genre") != NO_GENRES).selectExpr(
        "movie_id", "pos + 1 AS pos", "genre"
    )


def join_ratings_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the ratings to the movies. Title and genres are null for movies missing from the catalogue."""
    return lookup_join(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
        "movie_id",
    )


def preview_ratings(
    spark: SparkSession, data_dir: str, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` ratings by ``rating_id``, with their titles and genres."""
    first_ratings = materialize(
        read_table(spark, data_dir, "ratings").orderBy("rating_id").limit(num_rows)
    )
    return lookup_join(first_ratings, read_table(spark, data_dir, "movies"), "movie_id")
