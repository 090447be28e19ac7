"""DuckDB queries for the final tables of the jobs in :mod:`halfstar.streaming.adapting`."""

from halfstar.plans.shared_sql import FITTED_CTES, BASE_CTES, fit, once, predictions_sql
from halfstar.streaming.scoring_sql import POOLED_RATINGS_CTE

STREAM_ONLINE_PREDICTIONS = f"""
WITH {FITTED_CTES}, {POOLED_RATINGS_CTE}
SELECT event_id, user_id, rating, count(*) OVER history AS n_before,
       base.pred + coalesce(sum(rating - base.pred) OVER history, 0) / (n_before + 5) AS pred
FROM {predictions_sql("fit", once("pooled"), "m")} base
WINDOW history AS (PARTITION BY user_id ORDER BY event_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY event_id IS NOT NULL"""

STREAM_WEEKLY_REFIT = f"""
WITH {BASE_CTES}, {POOLED_RATINGS_CTE},
    training AS (
        SELECT *, 5 AS lam FROM pooled
        JOIN (SELECT DISTINCT model_week AS run FROM pooled) ON model_week IS NULL OR model_week < run),
    {fit("weekly", "training", effects="mu")}
SELECT event_id, rating, model_week, coalesce(n_train, 0) AS n_train, pred
FROM {predictions_sql("weekly", "(SELECT *, model_week AS run FROM pooled WHERE event_id IS NOT NULL)", "mu")}"""
