"""Rating column names and rating scale helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from halfstar.functions.expressions import double

USER_MOVIE_KEY = ["user_id", "movie_id"]
RATING_FIELDS = [*USER_MOVIE_KEY, "rating", "ts"]

# Ratings range from 0.5 to 5 stars in steps of 0.5; 4 or higher counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2
RATING_STEPS = tuple(half_stars / 2 for half_stars in range(1, 11))
LIKE_THRESHOLD = 4.0


def is_in_rating_range(rating: str = "rating") -> Column:
    """Return true for ratings from 0.5 to 5 inclusive, and false otherwise, including for null and NaN."""
    return expr(
        f"{rating} IS NOT NULL AND {rating} >= {double(MIN_RATING)} AND {rating} <= {double(MAX_RATING)}"
    )


def is_liked(rating: str = "rating") -> Column:
    """Return true for ratings of four stars or more."""
    return expr(f"{rating} >= {double(LIKE_THRESHOLD)}")


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating range, preserving nulls."""
    return (
        when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )


def round_to_half_star(rating: str = "rating") -> Column:
    """Round an in-range rating to the nearest half star, with ties rounding up."""
    return expr(f"floor(2 * {rating} + 0.5D) / 2")
