"""DuckDB queries for the audits in :mod:`halfstar.plans.quality`."""

from halfstar.plans.shared_sql import HAS_VALID_TIMESTAMP, DAY_EXPR, BASE_CTES

RATING_QUALITY_AUDIT = f"""
WITH {BASE_CTES},
    outcomes AS (
        SELECT rating IS NULL OR isnan(rating) AS missing_rating,
               NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AS odd_rating,
               ts IS NULL AS missing_ts,
               NOT {HAS_VALID_TIMESTAMP} AS odd_ts,
               listed IS NULL AS unlisted_movie,
               listed AND year IS NULL AS no_year,
               listed AND coalesce(genres, '') IN ('', '(no genres listed)') AS no_genres,
               year({DAY_EXPR}) < year AS before_release,
               rating_id > min(rating_id) OVER (PARTITION BY user_id, movie_id) AS repeated_pair,
               rating_id > min(rating_id) OVER (PARTITION BY user_id, movie_id, rating, ts) AS repeated_row
        FROM joined LEFT JOIN (SELECT movie_id, true AS listed FROM movies) USING (movie_id)),
    totals AS (SELECT count(nullif(COLUMNS(*), false)) FROM outcomes)
SELECT check_name, n, n / nullif((SELECT count(*) FROM ratings), 0) AS share
FROM (UNPIVOT totals ON COLUMNS(*) INTO NAME check_name VALUE n)"""

DUPLICATE_MOVIES = rf"""
WITH {BASE_CTES},
    entries AS (
        SELECT movie_id, title, (SELECT count(*) FROM rated WHERE rated.movie_id = movies.movie_id) AS n,
               regexp_replace(lower(title), '^ *(the|an|a) |, (the|an|a) *([(（]|$)', ' ', 'g') AS bare,
               regexp_extract_all(bare, '[^\pP\pZ\p{{Cc}}]+') AS words
        FROM movies)
SELECT movie_id, title, first_value(movie_id) OVER (PARTITION BY words ORDER BY n DESC, movie_id) AS main_id, n,
       CAST(sum(n) OVER (PARTITION BY words) AS BIGINT) AS n_merged
FROM entries WHERE len(words) > 0 QUALIFY count(*) OVER (PARTITION BY words) > 1"""
