"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.catalogue`."""

from halfstar.plans.shared_sql import YEAR_EXPR

RELEASE_YEAR = f"SELECT movie_id, right(left(title, -1), 4) AS release_text, {YEAR_EXPR} AS year FROM movies"

EXPLODE_GENRES = """
SELECT * FROM (
    SELECT movie_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS pos, unnest(pieces) AS genre
    FROM (SELECT movie_id, string_split(genres, '|') AS pieces FROM movies))
WHERE genre <> '(no genres listed)'"""

JOIN_RATINGS_MOVIES = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"

PREVIEW_RATINGS = f"{JOIN_RATINGS_MOVIES} ORDER BY rating_id LIMIT 6"
