"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.catalogue import extract_release_year
from halfstar.functions.ratings import is_in_rating_range
from halfstar.storage.files import fingerprint

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "probe_ratings": "probe_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint",
    "rating_feed": "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp",
    "rating_lines": "line_id bigint, line string",
    "movie_lines": "line_id bigint, line string",
    "rating_archives": "archive_id bigint, file_name string, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def compute_table_fingerprints(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Return a fingerprint per table that changes when any of its files is added, removed or rewritten."""
    return {name: fingerprint(spark, table_path(data_dir, name)) for name in names}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, including invalid rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_valid_ratings(
    spark: SparkSession, data_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read a ratings table, keeping only the in-range ratings that are valid model input."""
    return read_table(spark, data_dir, name).where(is_in_rating_range())


def read_rated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed events that have a valid rating, deduplicated by ``event_id``."""
    return read_valid_ratings(spark, data_dir, "rating_feed").dropDuplicates(
        ["event_id"]
    )


def read_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the valid rows of ``ratings`` as the training set and of ``probe_ratings`` as the test set."""
    return read_valid_ratings(spark, data_dir), read_valid_ratings(
        spark, data_dir, "probe_ratings"
    )


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies with their release year: ``movie_id``, ``title``, ``genres`` and ``year``."""
    return read_table(spark, data_dir, "movies").withColumn(
        "year", extract_release_year("title")
    )
