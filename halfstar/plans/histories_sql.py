"""DuckDB queries for the jobs in :mod:`halfstar.plans.histories`."""

from halfstar.plans.shared_sql import HAS_VALID_TIMESTAMP, DAY_EXPR, BASE_CTES

_DATED_CTES = f"{BASE_CTES}, dated AS (SELECT rating_id, user_id, movie_id, rating, {DAY_EXPR} AS day FROM rated WHERE {HAS_VALID_TIMESTAMP})"


def _history_columns_sql(entity: str) -> str:
    window = f"(PARTITION BY {entity}_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)"
    return f"""count(*) OVER {window} AS {entity}_n, avg(rating) OVER {window} AS {entity}_mean,
       CAST(day - max(day) OVER {window} AS INTEGER) AS {entity}_idle_days"""


POINT_IN_TIME_FEATURES = f"""
WITH {_DATED_CTES}
SELECT rating_id, day, rating, {_history_columns_sql("user")}, {_history_columns_sql("movie")} FROM dated"""

RERATING_NOISE = f"""
WITH {_DATED_CTES},
    opinions AS (SELECT user_id, movie_id, day, avg(rating) AS rating FROM dated GROUP BY ALL),
    again AS (
        SELECT later.day - earlier.day AS gap, later.rating - earlier.rating AS change
        FROM opinions later ASOF JOIN opinions earlier
            ON later.user_id = earlier.user_id AND later.movie_id = earlier.movie_id AND later.day > earlier.day)
SELECT CAST(pow(10, floor(log10(gap))) AS BIGINT) AS gap_band, count(*) AS n, avg(change) AS mean_change,
       sqrt(avg(change * change) / 2) AS noise
FROM again GROUP BY gap_band"""

COHORT_RETENTION = f"""
WITH {_DATED_CTES},
    members AS (SELECT user_id, CAST(year(min(day)) AS INTEGER) AS cohort FROM dated GROUP BY user_id),
    cohorts AS (SELECT cohort, count(*) AS size FROM members GROUP BY cohort)
SELECT cohort, CAST(year(day) AS INTEGER) AS year, count(DISTINCT user_id) AS users, count(*) AS n,
       avg(rating) AS mean_rating, users / any_value(size) AS retained
FROM dated JOIN members USING (user_id) JOIN cohorts USING (cohort) GROUP BY 1, 2"""
