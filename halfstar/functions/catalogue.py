"""Feature extraction from movie titles and genre strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

# Genre labels are pipe-delimited; movies without genres have a placeholder value.
GENRE_SEPARATOR = "[|]"
NO_GENRES = "(no genres listed)"
# Matches an English article in a lowercased title, either leading or trailing as in ``Ferry, The (2003)``.
ARTICLE_PATTERN = r"^ *(the|an|a) |, (the|an|a) *([(（]|\z)"


def release_text(title: str = "title") -> Column:
    """Return the four characters before the title's last character, i.e. the year in ``Name (1995)``."""
    return substring(title, -5, 4)


def extract_release_year(title: str = "title") -> Column:
    """Return the release year if :func:`release_text` is four ASCII digits, otherwise null."""
    year_text = release_text(title)
    return when(year_text.rlike("[0-9]{4}"), year_text.try_cast("int"))


def normalize_title(title: str = "title") -> Column:
    """Normalize a title to its lowercase words and year, without the article. Return null if nothing remains."""
    normalized = regexp_replace(
        regexp_replace(lower(title), ARTICLE_PATTERN, " "), r"[\p{P}\p{Z}\p{Cc}]+", " "
    )
    return nullif(trim(normalized), lit(""))


def tokenize_title(title: str = "title") -> Column:
    """Split a title into lowercase alphanumeric tokens. Accents are preserved, and the year is also a token."""
    return regexp_extract_all(lower(title), lit(r"[\p{L}\p{N}]+"), 0)


def split_genres(genres: str = "genres") -> Column:
    """Split a genres string into raw values, preserving order, empty strings and duplicates."""
    return split(genres, GENRE_SEPARATOR)


def genre_labels(genres: str = "genres") -> Column:
    """Return the distinct genre labels, excluding empty strings and the placeholder."""
    return array_except(split_genres(genres), lit(["", NO_GENRES]))
