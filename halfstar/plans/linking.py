"""Record linkage from external catalogues to the main one. Ids are not shared, so movies are matched by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from halfstar.functions.catalogue import tokenize_title
from halfstar.operators.set_similarity import find_most_similar_sets
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    explode_chunk_lines,
    read_archives,
    unzip,
)
from halfstar.sources.delimited import parse_movies, read_lines
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import Store


def catalogue_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.6,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Match each movie in the text and zipped exports to the catalogue entry with the most similar title.

    ``similarity`` is the Jaccard similarity of the title tokens. Movies are deduplicated by keeping their
    first line, and stay unmatched if no entry reaches ``threshold``. Ties are broken by the
    smallest ``movie_id``. Writes ``catalogue_links``, including the unmatched movies.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        zip_lines = explode_chunk_lines(
            materialize(unzip(read_archives(spark, data_dir), [movies_member]))
        )
        text_movies = _deduplicate_listings(
            read_lines(spark, data_dir, "movie_lines"), "text", "line_id"
        )
        external_movies = materialize(
            text_movies.union(
                _deduplicate_listings(zip_lines, "zip", "archive_id", "line_no")
            )
        )
        catalogue = read_table(spark, data_dir, "movies").withColumns(
            {"id": col("movie_id"), "items": tokenize_title()}
        )
        links = find_most_similar_sets(
            external_movies.withColumn("items", tokenize_title()), catalogue, threshold
        )
        return store.write(
            "catalogue_links", links.drop("items").withColumnRenamed("id", "movie_id")
        )


def _deduplicate_listings(lines: DataFrame, source: str, *order_cols: str) -> DataFrame:
    movies = parse_movies(lines).where("movie_id IS NOT NULL")
    first_listings = movies.groupBy("movie_id").agg(
        F.min(struct(*order_cols, "title")).alias("first")
    )
    return first_listings.select(
        lit(source).alias("source"), col("movie_id").alias("source_id"), "first.title"
    )
