"""DuckDB queries for the jobs in :mod:`halfstar.plans.releases`."""

from halfstar.plans.shared_sql import (
    FITTED_CTES,
    RMSE_EXPR,
    fit,
    levels,
    once,
    predictions_sql,
)
from halfstar.plans.updates_sql import CURRENT_RATINGS_UPSERT

MODEL_VERSION_DRIFT = f"""
WITH {FITTED_CTES},
    pooled AS (FROM rated UNION ALL BY NAME FROM rated_events),
    {fit("refit", once("pooled"), mu="(SELECT avg(rating) FROM rated)")},
    compared AS (
        SELECT coalesce(o.effect, n.effect) AS effect, coalesce(o.level, n.level) AS level,
               coalesce(o.n, 0) AS n_old, coalesce(n.n, 0) AS n_new, o.b AS b_old, n.b AS b_new,
               coalesce(n.b, 0) - coalesce(o.b, 0) AS change
        FROM ({levels("fit")}) o
        FULL JOIN ({levels("refit")}) n ON o.effect = n.effect AND o.level IS NOT DISTINCT FROM n.level)
SELECT * EXCLUDE (change), CASE WHEN abs(change) < 1e-9 THEN 0 ELSE change END AS drift,
       CASE WHEN b_old IS NULL THEN 'added' WHEN b_new IS NULL THEN 'removed'
            WHEN drift = 0 THEN 'same' ELSE 'changed' END AS status
FROM compared"""


def _score_version_sql(version: str, model_name: str, train_relation: str) -> str:
    return f"""
        SELECT '{version}' AS version, * FROM (SELECT count(*) AS n_train, avg(rating) AS mu FROM {train_relation}),
            (SELECT count(*) AS n_test, {RMSE_EXPR} AS rmse FROM {predictions_sql(model_name, once("rated_probes"))})"""


RETRAIN_AND_RELEASE = f"""
WITH {FITTED_CTES},
    standing AS (SELECT * FROM ({CURRENT_RATINGS_UPSERT}) LEFT JOIN catalogue USING (movie_id)),
    {fit("refit", once("standing"))},
    scores AS ({_score_version_sql("old", "fit", "rated")} UNION ALL {_score_version_sql("new", "refit", "standing")}),
    winner AS (
        SELECT CASE WHEN round(n.rmse, 12) < round(o.rmse, 12) THEN 'new' ELSE 'old' END
        FROM scores o, scores n WHERE o.version = 'old' AND n.version = 'new')
SELECT *, version = (FROM winner) AS in_use FROM scores"""
