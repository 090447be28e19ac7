"""Ingestion of text and zipped exports. Invalid input is quarantined with a reason and never fails a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from halfstar.functions.catalogue import extract_release_year
from halfstar.functions.expressions import named_exprs
from halfstar.functions.ratings import RATING_FIELDS, is_in_rating_range
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import top_k
from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    checksum,
    explode_chunk_lines,
    get_unzip_errors,
    read_archives,
    unzip,
)
from halfstar.sources.delimited import parse_movies, parse_ratings, read_lines
from halfstar.storage.scratch import materialize, scratch_scope
from halfstar.storage.store import Store

ARCHIVE_RATINGS_SCHEMA = (
    "archive_id bigint, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint, "
    "title string, genres string"
)
LOAD_ATTEMPT_SCHEMA = (
    "archive_id bigint, file_name string, checksum bigint, load bigint, status string"
)


def parse_rating_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each rating line into typed columns and a validation ``status``.

    Writes ``parsed``: valid rows go to ``ratings`` and invalid rows, with their raw text, to ``quarantine``.
    """
    parsed = parse_ratings(read_lines(spark, data_dir, "rating_lines"))
    parsed = materialize(
        parsed.withColumn("line", expr("if(status = 'ok', NULL, line)"))
    )
    tables = {
        "ratings": parsed.where("status = 'ok'").select("line_id", *RATING_FIELDS),
        "quarantine": parsed.where("status != 'ok'").select(
            "line_id", "line", "status"
        ),
    }
    Store(spark, output).publish("parsed", tables)
    return parsed.drop("line")


def parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each catalogue line into a movie id, a title and a genres string."""
    return parse_movies(read_lines(spark, data_dir, "movie_lines")).drop("line")


def text_export_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load an unzipped export as one table of ratings with title, genres and release year.

    Writes ``export`` with ``ratings``, ``rejected_lines`` and ``repeated_movies``. A rerun replaces it.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        line_dfs = (
            read_lines(spark, data_dir, name)
            for name in ("rating_lines", "movie_lines")
        )
        tables = parse_and_join_export(*line_dfs, position="line_id")
        tables["ratings"] = tables["ratings"].withColumn(
            "year", extract_release_year("title")
        )
        return store.publish("export", tables).table("ratings")


def scan_zip_member(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    members: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER),
) -> DataFrame:
    """Read the given members of every archive as numbered lines.

    Writes unreadable archives and missing members to ``archive_problems``.
    """
    chunks = materialize(unzip(read_archives(spark, data_dir), members))
    Store(spark, output).write("archive_problems", get_unzip_errors(chunks))
    return explode_chunk_lines(chunks)


def archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ratings_member: str = RATINGS_MEMBER,
    movies_member: str = MOVIES_MEMBER,
) -> DataFrame:
    """Incrementally load zipped exports, joining each rating to the title and genres from the same archive.

    Each load adds a version to ``loads`` with ``archives`` (the attempted archives and their ``status``),
    ``ratings``, ``rejected_archives``, ``rejected_lines`` and ``repeated_movies``. Already loaded archives
    are skipped, and a rejected archive is retried once its content or a member name has changed.
    """
    store = Store(spark, output)
    uploads = read_archives(spark, data_dir)
    prior_attempts = store.read_all("loads", LOAD_ATTEMPT_SCHEMA, part="archives")
    load_number = len(store.versions("loads"))
    archives = uploads.withColumn(
        "checksum", checksum(uploads, [ratings_member, movies_member])
    )
    if load_number:
        archives = lookup_join(
            archives,
            prior_attempts.where("status = 'loaded'").select("archive_id"),
            "archive_id",
            "left_anti",
        )
        archives = archives.join(
            prior_attempts, ["archive_id", "checksum"], "left_anti"
        )
    if not (load_number and archives.isEmpty()):
        with scratch_scope(spark):
            chunks = materialize(unzip(archives, [ratings_member, movies_member]))
            unzip_errors = get_unzip_errors(chunks)
            lines = explode_chunk_lines(chunks, fatal="problem IS NOT NULL")
            member_dfs = (
                lines.where(col("member") == name).drop("member")
                for name in (ratings_member, movies_member)
            )
            rejection_reasons = unzip_errors.groupBy("archive_id").agg(
                *named_exprs(reason="max(reason)")
            )
            attempts = archives.join(
                rejection_reasons, "archive_id", "left"
            ).selectExpr(
                "archive_id",
                "file_name",
                "checksum",
                f"{load_number}L AS load",
                "coalesce(reason, 'loaded') AS status",
            )
            tables = parse_and_join_export(
                *member_dfs, position="line_no", within=["archive_id"]
            )
            store.publish(
                "loads",
                tables | {"archives": attempts, "rejected_archives": unzip_errors},
            )
    return read_loaded_ratings(store)


def archive_load_report(
    spark: SparkSession, data_dir: str, output: str | None = None, **members: str
) -> DataFrame:
    """Run :func:`archive_ingest` and report the load status and row counts of each archive.

    ``status`` is ``loaded`` or the rejection reason from the latest attempt. ``usable_ratings`` counts
    in-range ratings, and ``unlisted_ratings`` counts those with no matching catalogue line in their archive.
    """
    store = Store(spark, output)
    ratings = archive_ingest(spark, data_dir, store.root, **members).withColumn(
        "usable", is_in_rating_range()
    )
    count_exprs = named_exprs(
        ratings="count(*)",
        usable_ratings="count_if(usable)",
        unlisted_ratings="count_if(title IS NULL)",
    )
    rejected_lines = store.read_all("loads", "archive_id bigint", "rejected_lines")
    return (
        top_k(
            store.read_all("loads", LOAD_ATTEMPT_SCHEMA, "archives"),
            ["archive_id"],
            [desc("load")],
            1,
        )
        .select("archive_id", "file_name", "status")
        .join(ratings.groupBy("archive_id").agg(*count_exprs), "archive_id", "left")
        .join(
            rejected_lines.groupBy("archive_id").agg(
                *named_exprs(rejected_lines="count(*)")
            ),
            "archive_id",
            "left",
        )
        .fillna(0)
    )


def read_loaded_ratings(store: Store) -> DataFrame:
    """Read the ratings from all completed loads in an :func:`archive_ingest` output directory."""
    return store.read_all("loads", ARCHIVE_RATINGS_SCHEMA, part="ratings")


def parse_and_join_export(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    position: str,
    within: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Parse an export's ratings and movies files and join each rating to the first listing of its movie.

    Only malformed lines and lines with invalid ids are rejected; an unparseable rating or timestamp becomes null.

    :param position: the line number column.
    :param within: the columns that identify an export when the input contains several.
    :return: the tables ``ratings``, ``rejected_lines`` and ``repeated_movies``.
    """
    rejection_reason = expr("if(status IN ('bad_shape', 'bad_id'), status, NULL)")
    ratings = (
        parse_ratings(rating_lines)
        .withColumn("reason", rejection_reason)
        .drop("status")
    )
    movies = parse_movies(movie_lines).withColumn(
        "reason", expr("if(movie_id IS NULL, 'bad_id', NULL)")
    )
    ratings, movies = run_concurrently(
        rating_lines.sparkSession,
        lambda parsed: materialize(
            parsed.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
        ),
        [ratings, movies],
    )

    join_keys = [*within, "movie_id"]
    deduped_movies = materialize(
        movies.where("reason IS NULL")
        .groupBy(join_keys)
        .agg(
            *named_exprs(
                first=f"min(struct({position}, title, genres))", listings="count(*)"
            )
        )
        .select(*join_keys, "first.*", "listings")
    )
    joined = lookup_join(
        ratings.where("reason IS NULL"),
        deduped_movies.select(*join_keys, "title", "genres"),
        join_keys,
    )

    def get_rejected_lines(parsed: DataFrame, file_label: str) -> DataFrame:
        return parsed.where("reason IS NOT NULL").selectExpr(
            *within, f"'{file_label}' AS file", position, "line", "reason"
        )

    return {
        "ratings": joined.select(*within, position, *RATING_FIELDS, "title", "genres"),
        "rejected_lines": get_rejected_lines(ratings, "ratings").unionByName(
            get_rejected_lines(movies, "movies")
        ),
        "repeated_movies": deduped_movies.where("listings > 1"),
    }
