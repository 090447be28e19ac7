"""DuckDB queries for the final tables of the jobs in :mod:`halfstar.streaming.scoring`."""

from halfstar.plans.shared_sql import (
    HAS_VALID_TIMESTAMP,
    DAY_EXPR,
    FITTED_CTES,
    IS_KNOWN_PAIR,
    BASE_CTES,
    once,
    predictions_sql,
)

POOLED_RATINGS_CTE = """
    pooled AS (
        SELECT NULL AS event_id, user_id, movie_id, rating, NULL AS model_week FROM rated
        UNION ALL
        SELECT event_id, user_id, movie_id, rating,
               CAST(date_trunc('week', make_timestamp(epoch_us(received_at))) AS DATE)
        FROM rated_events)"""

STREAM_MOVIE_EFFECT = f"""
WITH {BASE_CTES}, {POOLED_RATINGS_CTE}
SELECT movie_id, count(*) AS n, count(event_id) AS n_new,
       sum(rating - (SELECT avg(rating) FROM rated)) / (count(*) + 5) AS b_m
FROM pooled GROUP BY movie_id"""

STREAM_DAILY_RMSE = f"""
WITH {FITTED_CTES}
SELECT {DAY_EXPR} AS day, count(*) AS n, count(*) FILTER ({IS_KNOWN_PAIR}) AS n_scored,
       sqrt(avg(pow(rating - pred, 2)) FILTER ({IS_KNOWN_PAIR})) AS rmse, rmse < 0.8649 AS meets_target
FROM {predictions_sql("fit", once("rated_events"))} WHERE {HAS_VALID_TIMESTAMP} GROUP BY 1"""
