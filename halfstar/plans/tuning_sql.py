"""DuckDB SQL for the jobs in :mod:`halfstar.plans.tuning` that have a single exact result."""

from halfstar.plans.shared_sql import (
    LAMBDA_GRID_SQL,
    IS_KNOWN_PAIR,
    RMSE_EXPR,
    BASE_CTES,
    fit,
    per_penalty_sql,
    predictions_sql,
)

LAMBDA_SWEEP = f"""
WITH {BASE_CTES}, {fit("sweep", per_penalty_sql("rated"))},
    models AS (SELECT unnest([2, 3, 4, 5]) AS model),
    predictions AS (
        SELECT model, lam, rating, [mu + b_m, mu + b_m + b_u, mu + b_m + b_u + b_g, pred][model - 1] AS pred
        FROM {predictions_sql("sweep", per_penalty_sql("rated_probes"))}, models WHERE {IS_KNOWN_PAIR})
SELECT model, lam, {RMSE_EXPR} AS rmse FROM models CROSS JOIN {LAMBDA_GRID_SQL} LEFT JOIN predictions USING (model, lam) GROUP BY ALL"""

BEST_LAMBDA_PER_MODEL = f"""
SELECT * FROM ({LAMBDA_SWEEP}) WHERE rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model ORDER BY round(rmse, 12), lam) = 1"""

CROSS_VALIDATED_LAMBDA = f"""
WITH {BASE_CTES},
    runs AS (SELECT lam, range AS fold, 100 * range + lam AS run FROM {LAMBDA_GRID_SQL}, range(5)),
    {fit("folded", "(SELECT * FROM rated JOIN runs ON (rating_id % 5 + 5) % 5 <> fold)")},
    errors AS (
        SELECT lam, {RMSE_EXPR} AS rmse
        FROM {predictions_sql("folded", "(SELECT * FROM rated JOIN runs ON (rating_id % 5 + 5) % 5 = fold)")}
        WHERE {IS_KNOWN_PAIR} GROUP BY lam, fold)
SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse,
       mean_rmse IS NOT NULL AND row_number() OVER (ORDER BY round(mean_rmse, 12), lam) = 1 AS best
FROM {LAMBDA_GRID_SQL} LEFT JOIN errors USING (lam) GROUP BY lam"""

LEAVE_ONE_OUT_LAMBDA = f"""
WITH {BASE_CTES},
    others AS (
        SELECT rating, mu, sum(rating - mu) OVER movie - (rating - mu) AS total, count(*) OVER movie - 1 AS size
        FROM rated, (SELECT avg(rating) AS mu FROM rated) WINDOW movie AS (PARTITION BY movie_id)),
    predictions AS (
        SELECT lam, rating, mu + CASE WHEN size > 0 THEN total / (size + lam) ELSE 0 END AS pred
        FROM {LAMBDA_GRID_SQL} LEFT JOIN others ON true)
SELECT lam, count(rating) AS n, {RMSE_EXPR} AS rmse FROM predictions GROUP BY lam"""

SEPARATE_LAMBDA_GRID = f"""
WITH {BASE_CTES}, {fit("sweep", per_penalty_sql("rated"), effects="m")},
    users AS (
        SELECT lam, user_id, count(*) AS size, sum(rating - pred) AS total
        FROM {predictions_sql("sweep", per_penalty_sql("rated"), "m")} GROUP BY lam, user_id),
    errors AS (
        SELECT lam AS lam_movie, rating - pred AS error, size, total
        FROM {predictions_sql("sweep", per_penalty_sql("rated_probes"), "m")} JOIN users USING (lam, user_id) WHERE n_m > 0)
SELECT lam_movie, lam_user, sqrt(avg(pow(error - total / (size + lam_user), 2))) AS rmse,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 12), lam_movie, lam_user) = 1 AS best
FROM {LAMBDA_GRID_SQL} a(lam_movie) CROSS JOIN {LAMBDA_GRID_SQL} b(lam_user) LEFT JOIN errors USING (lam_movie)
GROUP BY lam_movie, lam_user"""
