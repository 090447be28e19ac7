"""DuckDB SQL for the jobs in :mod:`halfstar.plans.updates`."""

from halfstar.plans.shared_sql import (
    HAS_VALID_TIMESTAMP,
    FITTED_CTES,
    ON_SCALE,
    BASE_CTES,
    fit,
    once,
    predictions_sql,
)

CURRENT_RATINGS_UPSERT = f"""
WITH candidates AS (
        SELECT rating_id AS id, user_id, movie_id, rating, ts, 'ratings' AS origin FROM ratings WHERE {ON_SCALE}
        UNION ALL
        SELECT event_id, user_id, movie_id, rating, ts, 'rating_feed' FROM rating_feed
        WHERE {ON_SCALE} OR rating IS NULL)
SELECT user_id, movie_id, rating, ts, origin FROM candidates
QUALIFY rating IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY CASE WHEN {HAS_VALID_TIMESTAMP} THEN ts ELSE 0 END DESC, origin = 'rating_feed' DESC, id DESC)"""

FOLD_IN_USER_EFFECTS = f"""
WITH {FITTED_CTES},
    pooled AS (
        SELECT user_id, movie_id, rating, false AS fed FROM rated
        UNION ALL
        SELECT user_id, movie_id, rating, true FROM rated_events)
SELECT user_id, count(*) AS n, sum(rating - pred) / (count(*) + 5) AS b_u,
       CASE WHEN bool_and(fed) THEN 'new' WHEN bool_or(fed) THEN 'updated' ELSE 'kept' END AS status
FROM {predictions_sql("fit", once("pooled"), "m")} GROUP BY user_id"""


def _id_index_sql(entity: str) -> str:
    order_by = f"CASE WHEN count(event_id) = count(*) THEN min(event_id) END NULLS FIRST, {entity}_id"
    return f"(SELECT {entity}_id, row_number() OVER (ORDER BY {order_by}) - 1 AS {entity}_no FROM counted GROUP BY {entity}_id)"


RATING_MATRIX_STORE = f"""
WITH {BASE_CTES},
    counted AS (
        SELECT user_id, movie_id, rating, event_id FROM rated_events
        UNION ALL
        SELECT user_id, movie_id, rating, NULL FROM rated),
    {fit("fit", once("counted"), effects="mu")}
SELECT user_id, movie_id, user_no, movie_no, count(*) AS n, avg(rating) AS mean_rating, any_value(pred) AS pred
FROM {predictions_sql("fit", once("counted"), "mu")}
JOIN {_id_index_sql("user")} USING (user_id) JOIN {_id_index_sql("movie")} USING (movie_id)
GROUP BY user_id, movie_id, user_no, movie_no"""
