"""DuckDB SQL for the jobs in :mod:`halfstar.plans.study` that do not read zip archives."""

from halfstar.plans.shared_sql import (
    RMSE_EXPR,
    SPLIT_CTES,
    BASE_CTES,
    fit,
    per_penalty_sql,
    predictions_sql,
    splits,
)

_STAGE_CTES = f"""
    train AS (SELECT * FROM second_draw WHERE NOT drawn),
    {fit("sweep", per_penalty_sql("train"))},
    steps AS (SELECT unnest([1, 2, 3, 4, 5]) AS step),
    tried AS (
        SELECT step, lam, rating, [mu, mu + b_m, mu + b_m + b_u, mu + b_m + b_u + coalesce(b_g, 0), pred][step] AS pred
        FROM {predictions_sql("sweep", per_penalty_sql("(SELECT * FROM second_draw WHERE held)"))}, steps),
    best AS (
        SELECT step, lam, {RMSE_EXPR} AS rmse FROM tried GROUP BY step, lam
        QUALIFY row_number() OVER (PARTITION BY step ORDER BY round(rmse, 12), lam) = 1),
    chosen AS (SELECT 0 AS run, coalesce(max(lam), 0) AS lam FROM best WHERE step = 5),
    {fit("refit", "(SELECT * FROM development, chosen)", mu="(SELECT avg(rating) FROM train)")},
    validated AS {predictions_sql("refit", "(SELECT * FROM first_draw, chosen WHERE held)")}"""

_STEP_SCORES_SQL = f"""{_STAGE_CTES}
SELECT step, CASE WHEN step > 1 THEN lam END AS lam, rmse FROM steps LEFT JOIN best USING (step)
UNION ALL
SELECT 6, max(lam), {RMSE_EXPR} FROM validated"""

# Reusable model comparison query. Expects a ``rated`` table of valid ratings with their genres and year.
MODEL_COMPARISON_BODY = f"{SPLIT_CTES}, {_STEP_SCORES_SQL}"

MODEL_COMPARISON = f"WITH {BASE_CTES}, {MODEL_COMPARISON_BODY}"

REPEATED_STUDY = " UNION ALL ".join(
    f"SELECT {seed} AS seed, * FROM (WITH {BASE_CTES}, {splits(seed, *fractions)}, {_STEP_SCORES_SQL})"
    for seed, *fractions in [
        (1, 0.1, 0.15),
        (3, 0.1, 0.15),
        (5, 0.1, 0.15),
        (7, 0.2, 0.25),
    ]
)

VALIDATION_PREDICTIONS = f"""
WITH {BASE_CTES}, {SPLIT_CTES}, {_STAGE_CTES}
SELECT rating_id, user_id, movie_id, rating, lam, pred FROM validated"""
