"""DuckDB queries for the final tables of the jobs in :mod:`halfstar.streaming.activity`."""

from halfstar.plans.shared_sql import HAS_VALID_TIMESTAMP, DAY_EXPR, BASE_CTES

STREAM_INGEST_RATINGS = (
    f"WITH {BASE_CTES} SELECT * EXCLUDE (received_at) FROM rated_events"
)

STREAM_DAILY_RATING_SHARES = f"""
WITH {BASE_CTES},
    counts AS (
        SELECT {DAY_EXPR} AS day, rating, count(*) AS n FROM rated_events
        WHERE {HAS_VALID_TIMESTAMP} AND epoch_us(received_at) <= (CAST(ts AS HUGEINT) + 172800) * 1000000 GROUP BY 1, 2)
SELECT *, n / sum(n) OVER (PARTITION BY day) AS share FROM counts"""

STREAM_TRENDING_MOVIES = f"""
WITH {BASE_CTES},
    counts AS (
        SELECT {DAY_EXPR} - CAST(range AS INTEGER) AS window_start, movie_id, count(*) AS n, avg(rating) AS mean_rating
        FROM rated_events, range(7) WHERE {HAS_VALID_TIMESTAMP} GROUP BY 1, 2)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n, mean_rating
FROM counts QUALIFY rank <= 10"""

STREAM_RATING_SESSIONS = f"""
WITH {BASE_CTES},
    gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM rated_events WHERE {HAS_VALID_TIMESTAMP}),
    numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting"""
