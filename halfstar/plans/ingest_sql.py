"""DuckDB queries for the jobs in :mod:`halfstar.plans.ingest` that do not read zip archives."""

from halfstar.plans.shared_sql import ON_SCALE, YEAR_EXPR

_INTEGER_PATTERN = "'^ *([0-9]{1,18}) *$'"
_PARSED_CTES = f"""
    rating_fields AS (
        SELECT line_id, CASE WHEN len(string_split(line, '::')) = 4 THEN string_split(line, '::') END AS f
        FROM rating_lines),
    parsed_ratings AS (
        SELECT line_id, f IS NULL AS misshapen,
               TRY_CAST(regexp_extract(f[1], {_INTEGER_PATTERN}, 1) AS BIGINT) AS user_id,
               TRY_CAST(regexp_extract(f[2], {_INTEGER_PATTERN}, 1) AS BIGINT) AS movie_id,
               TRY_CAST(regexp_extract(f[3], '^ *([0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS rating,
               TRY_CAST(regexp_extract(f[4], {_INTEGER_PATTERN}, 1) AS BIGINT) AS ts
        FROM rating_fields),
    parsed_movies AS (
        SELECT line_id, TRY_CAST(regexp_extract(f[1], {_INTEGER_PATTERN}, 1) AS BIGINT) AS movie_id,
               CASE WHEN f IS NOT NULL THEN coalesce(f[2], '') END AS title,
               CASE WHEN f IS NOT NULL THEN coalesce(array_to_string(f[3:], '::'), '') END AS genres
        FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines))"""

PARSE_RATING_LINES = f"""
WITH {_PARSED_CTES}
SELECT line_id, user_id, movie_id, rating, ts,
       CASE WHEN misshapen THEN 'bad_shape'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL OR NOT {ON_SCALE} THEN 'bad_rating'
            WHEN ts IS NULL THEN 'bad_ts' ELSE 'ok' END AS status
FROM parsed_ratings"""

PARSE_MOVIE_LINES = f"WITH {_PARSED_CTES} SELECT * FROM parsed_movies"

TEXT_EXPORT_INGEST = f"""
WITH {_PARSED_CTES},
    listings AS (
        SELECT movie_id, title, genres FROM parsed_movies QUALIFY line_id = min(line_id) OVER (PARTITION BY movie_id))
SELECT line_id, user_id, movie_id, rating, ts, title, genres, {YEAR_EXPR} AS year
FROM parsed_ratings LEFT JOIN listings USING (movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""
