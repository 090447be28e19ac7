"""DuckDB SQL for the exact (non-approximate) jobs in :mod:`halfstar.plans.trends`."""

from halfstar.plans.shared_sql import HAS_VALID_TIMESTAMP, DAY_EXPR, BASE_CTES

MONTHLY_RATING_TREND = f"""
WITH {BASE_CTES},
    dated AS (
        SELECT *, CAST(date_trunc('month', {DAY_EXPR}) AS DATE) AS month,
               ts = min(ts) OVER (PARTITION BY user_id) AS earliest
        FROM rated WHERE {HAS_VALID_TIMESTAMP})
SELECT month, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (earliest) AS new_users,
       avg(rating) AS mean_rating,
       sum(sum(rating)) OVER (ORDER BY month) / sum(count(*)) OVER (ORDER BY month) AS running_mean
FROM dated GROUP BY month"""

GENRE_DECADE_MEANS = f"""
WITH {BASE_CTES},
    per_movie AS (
        SELECT movie_id, year // 10 * 10 AS decade, count(*) AS n, avg(rating) AS r
        FROM rated WHERE year IS NOT NULL GROUP BY movie_id, year),
    cells AS (
        SELECT genre, decade, n, r FROM per_movie JOIN labels USING (movie_id)
        GROUP BY movie_id, n, r, CUBE (genre, decade))
SELECT genre, decade, count(*) AS movies, CAST(sum(n) AS BIGINT) AS n, avg(r) AS r_by_movie,
       sum(n * r) / sum(n) AS r_by_rating
FROM cells GROUP BY genre, decade"""

RELEASE_YEAR_RATES = f"""
WITH {BASE_CTES},
    dated AS (SELECT movie_id, rating, year({DAY_EXPR}) AS given FROM rated WHERE {HAS_VALID_TIMESTAMP}),
    calendar AS (SELECT unnest(generate_series(min(given), max(given))) AS given FROM dated),
    years AS (
        SELECT year, count(DISTINCT movie_id) AS movies, count(rating) AS n, avg(rating) AS mean_rating,
               CAST((SELECT greatest(1, count(*)) FROM calendar WHERE given >= year) AS INTEGER) AS years_exposed
        FROM catalogue LEFT JOIN dated USING (movie_id) WHERE year IS NOT NULL GROUP BY year)
SELECT *, n / movies / years_exposed AS yearly_rate FROM years"""

POPULARITY_LONG_TAIL = """
SELECT *, row_number() OVER by_count AS rank, n / sum(n) OVER () AS share,
       sum(n) OVER by_count / sum(n) OVER () AS cumulative_share
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
WINDOW by_count AS (ORDER BY n DESC, movie_id)"""
