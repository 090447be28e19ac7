"""DuckDB queries for the final tables of the jobs in :mod:`halfstar.streaming.alerts`."""

from halfstar.plans.shared_sql import (
    HAS_VALID_TIMESTAMP,
    DAY_EXPR,
    FITTED_CTES,
    RMSE_EXPR,
    once,
    predictions_sql,
)

_ALERT_PERIODS_CTE = f"""{FITTED_CTES},
    errors AS (
        SELECT movie_id, user_id, {DAY_EXPR} AS day, rating - pred AS error
        FROM {predictions_sql("fit", once("rated_events"), "mu")} WHERE {HAS_VALID_TIMESTAMP} AND n_m > 0),
    shocks AS (
        SELECT movie_id, day, CASE WHEN sum(error) > 0 THEN 'up' ELSE 'down' END AS direction
        FROM errors GROUP BY movie_id, day
        HAVING abs(sum(error)) > 3 * (SELECT {RMSE_EXPR} FROM {predictions_sql("fit", once("rated"), "mu")}) * sqrt(count(*))),
    spells AS (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY movie_id, direction ORDER BY day) AS INTEGER) AS spell
        FROM shocks)"""

STREAM_RATING_SHOCKS = f"""
WITH {_ALERT_PERIODS_CTE}
SELECT movie_id, min(day) AS first_day, max(day) AS last_day, direction,
       count(*) AS n, count(DISTINCT user_id) AS users, avg(error) AS mean_error
FROM errors JOIN spells USING (movie_id, day) GROUP BY movie_id, direction, spell"""

CAMPAIGN_ACCOUNTS = f"""
WITH {_ALERT_PERIODS_CTE}
SELECT user_id, count(*) AS n, count(spell) AS n_alerted,
       count(DISTINCT (movie_id, direction, spell)) FILTER (WHERE spell IS NOT NULL) AS spells,
       (SELECT count(*) FROM rated WHERE rated.user_id = raters.user_id) AS n_history
FROM (SELECT DISTINCT movie_id, user_id, day FROM errors) raters LEFT JOIN spells USING (movie_id, day)
GROUP BY user_id HAVING 2 * count(spell) > count(*)"""
