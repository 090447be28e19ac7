"""Data quality jobs that check the validity, density and connectivity of the ratings before modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from halfstar.functions.catalogue import NO_GENRES, normalize_title
from halfstar.functions.expressions import double, named_exprs
from halfstar.functions.ratings import USER_MOVIE_KEY, RATING_FIELDS, RATING_STEPS
from halfstar.functions.times import is_valid_timestamp, utc_year
from halfstar.operators.graph import compute_k_core, find_rating_components
from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import read_catalogue, read_valid_ratings, read_table
from halfstar.storage.scratch import materialize, materialize_and_cleanup, scratch_scope
from halfstar.storage.store import Store


def rating_quality_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the ratings that fail each of ten checks on values, timestamps, catalogue data and duplicates.

    Writes ``failures``, with one row per ``rating_id`` and failed check.
    """
    store = Store(spark, output)
    ratings = read_table(spark, data_dir, "ratings")
    no_genres = coalesce(col("genres").isin("", NO_GENRES), lit(True))
    movies = read_catalogue(spark, data_dir).select(
        "movie_id", "year", no_genres.alias("no_genres")
    )
    with scratch_scope(spark):
        value_failures = _collect_failed_checks(
            lookup_join(ratings, movies, "movie_id"), _value_checks()
        )
        duplicate_failures = _collect_failed_checks(
            _find_duplicate_pair_rows(ratings), _duplicate_checks()
        )
        failures = store.write(
            "failures", value_failures.unionByName(duplicate_failures)
        )
    check_names = [*_value_checks(), *_duplicate_checks()]
    counts = failures.agg(
        *named_exprs(
            **{name: f"count_if(check_name = '{name}')" for name in check_names}
        )
    )
    failure_rate = expr(f"try_divide(n, {double(ratings.count())})")
    return counts.unpivot([], check_names, "check_name", "n").withColumn(
        "share", failure_rate
    )


def duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate catalogue entries, which split one movie's ratings across several ids.

    Entries match if their titles, including the year, differ only in case, spacing, punctuation or an article.
    ``n`` is the entry's in-range rating count, ``n_merged`` is the group total, and ``main_id`` is the id of
    the group's most rated entry, with ties broken by the smallest id.
    """
    movies = read_table(spark, data_dir, "movies").select(
        "movie_id", "title", normalize_title().alias("name")
    )
    counts = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(*named_exprs(n="count(*)"))
    )
    entries = materialize(
        movies.where("name IS NOT NULL")
        .join(counts, "movie_id", "left")
        .fillna(0, ["n"])
    )
    agg_exprs = named_exprs(
        entries="count(*)",
        main_id="min_by(movie_id, struct(-n, movie_id))",
        n_merged="sum(n)",
    )
    duplicate_groups = materialize(
        entries.groupBy("name").agg(*agg_exprs).where("entries > 1")
    )
    return lookup_join(entries, duplicate_groups, "name", "inner").select(
        "movie_id", "title", "main_id", "n", "n_merged"
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_movies: int = 20, min_users: int = 20
) -> DataFrame:
    """Return the k-core of user-movie pairs: at least ``min_movies`` movies per user and ``min_users`` users per movie."""
    pairs = (
        read_valid_ratings(spark, data_dir)
        .groupBy(USER_MOVIE_KEY)
        .agg(*named_exprs(n="count(*)", mean_rating="avg(rating)"))
    )
    return materialize_and_cleanup(
        spark, lambda: compute_k_core(pairs, min_movies, min_users)
    )


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. Effects are not comparable across components."""
    return materialize_and_cleanup(
        spark, lambda: find_rating_components(read_valid_ratings(spark, data_dir))
    )


def _value_checks() -> dict[str, Column]:
    """Return each check's failure condition. ``no_genres`` is null if and only if the movie is not in the catalogue."""
    missing_rating = expr("rating IS NULL OR isnan(rating)")
    return {
        "missing_rating": missing_rating,
        "odd_rating": ~missing_rating & ~col("rating").isin(*RATING_STEPS),
        "missing_ts": isnull("ts"),
        "odd_ts": ~is_valid_timestamp(),
        "unlisted_movie": isnull("no_genres"),
        "no_year": expr("no_genres IS NOT NULL AND year IS NULL"),
        "no_genres": col("no_genres"),
        "before_release": utc_year() < col("year"),
    }


def _duplicate_checks() -> dict[str, Column]:
    return {
        "repeated_pair": expr("rating_id > first_of_pair"),
        "repeated_row": expr("rating_id > first_of_row"),
    }


def _collect_failed_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    check_results = df.select(
        "rating_id", *(condition.alias(name) for name, condition in checks.items())
    )
    failed_rows = check_results.where(" OR ".join(checks))
    return (
        failed_rows.unpivot("rating_id", list(checks), "check_name", "failed")
        .where("failed")
        .drop("failed")
    )


def _find_duplicate_pair_rows(ratings: DataFrame) -> DataFrame:
    """Return rows with a duplicate user-movie key, with the lowest ``rating_id`` of the key and of any exact duplicates."""

    def find_duplicate_keys(
        df: DataFrame, keys: list[str], first_id_col: str
    ) -> DataFrame:
        groups = df.groupBy(keys).agg(
            F.min("rating_id").alias(first_id_col), count("*").alias("copies")
        )
        return materialize(groups.where("copies > 1").drop("copies"))

    duplicates = materialize(
        lookup_join(
            ratings,
            find_duplicate_keys(ratings, USER_MOVIE_KEY, "first_of_pair"),
            USER_MOVIE_KEY,
            "inner",
        )
    )
    return lookup_join(
        duplicates,
        find_duplicate_keys(duplicates, RATING_FIELDS, "first_of_row"),
        RATING_FIELDS,
        null_safe=True,
    )
