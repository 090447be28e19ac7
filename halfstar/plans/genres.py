"""Genre co-occurrence and user preference analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from halfstar.functions.catalogue import genre_labels
from halfstar.functions.expressions import named_exprs
from halfstar.models.preferences import build_pairwise_comparisons, fit_strengths
from halfstar.operators.itemsets import find_frequent_itemsets, with_lift
from halfstar.operators.movies import aggregate_by_user_and_genre
from halfstar.operators.ranking import with_running_totals
from halfstar.sources.tables import read_valid_ratings, read_table
from halfstar.storage.scratch import materialize_with_metrics, materialize_and_cleanup

STRENGTH_DECIMALS = 6


def genre_combinations(
    spark: SparkSession, data_dir: str, min_movies: int = 3, min_share: float = 0.002
) -> DataFrame:
    """Mine frequent genre itemsets and return their support, lift and mean rating.

    An itemset must occur in at least ``min_movies`` movies and in ``min_share`` of all movies with a genre, rated or not.
    ``r`` averages the per-movie means of its rated movies, so that every movie has equal weight.
    """

    def mine_itemsets() -> DataFrame:
        movie_means = (
            read_valid_ratings(spark, data_dir)
            .groupBy("movie_id")
            .agg(*named_exprs(means="avg(rating)", rated="1L"))
        )
        movies = read_table(spark, data_dir, "movies").select(
            "movie_id", genre_labels().alias("items")
        )
        baskets = (
            movies.where("size(items) > 0")
            .join(movie_means, "movie_id", "left")
            .drop("movie_id")
        )
        baskets, metrics = materialize_with_metrics(
            baskets.selectExpr("*", "1L AS weight"), movies="count(*)"
        )
        min_support_count = max(
            min_movies, math.ceil(Fraction(str(min_share)) * metrics["movies"])
        )
        return with_lift(
            find_frequent_itemsets(baskets, min_support_count), metrics["movies"]
        )

    itemset_cols = named_exprs(
        combination="array_join(items, '|')", size="size(items)", movies="weight"
    )
    return materialize_and_cleanup(spark, mine_itemsets).select(
        *itemset_cols, "support", "lift", *named_exprs(r="means / rated")
    )


def genre_preference_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the genres by ascending preference strength, fitted from pairwise comparisons of each user's genre means.

    A simple mean is biased towards genres watched by lenient raters. Here ratings are only compared within a user,
    and each user contributes one comparison per genre pair regardless of their rating count. Ties are broken by name.
    """

    def fit_and_rank() -> DataFrame:
        ratings = read_valid_ratings(spark, data_dir)
        movies = read_table(spark, data_dir, "movies")
        scores = aggregate_by_user_and_genre(ratings, movies, score="avg(rating)").toDF(
            "rater", "item", "score"
        )
        strengths = fit_strengths(build_pairwise_comparisons(scores)).withColumnRenamed(
            "item", "genre"
        )
        return with_running_totals(
            strengths, [F.round("strength", STRENGTH_DECIMALS), "genre"], rank="1"
        )

    return materialize_and_cleanup(spark, fit_and_rank).withColumn(
        "rank", col("rank").cast("int")
    )
