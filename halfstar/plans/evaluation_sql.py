"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.evaluation` that have an exact expected result."""

from halfstar.plans.shared_sql import (
    HAS_VALID_TIMESTAMP,
    DAY_EXPR,
    FITTED_CTES,
    IS_KNOWN_PAIR,
    RMSE_EXPR,
    BASE_CTES,
    fit,
    once,
    predictions_sql,
)

_FOUR_EFFECT_PREDICTIONS = predictions_sql("fit", once("rated_probes"))
_TWO_EFFECT_PREDICTIONS = predictions_sql("fit", once("rated_probes"), "mu")
_ABLATIONS = {
    "none": "mugy",
    "movie": "ugy",
    "user": "mgy",
    "genres": "muy",
    "year": "mug",
}
_IS_CALIBRATION_ROW = "md5('1:' || rating_id) < '19999999'"
_SUPPORT_BAND_COLUMNS = """CAST(coalesce(pow(10, floor(log10(n_u))), 0) AS BIGINT) AS user_band,
               greatest(least(coalesce(pred, 2.75), 5), 0.5) AS clipped"""

MEAN_BASELINE = f"""
WITH {FITTED_CTES}
SELECT (SELECT count(*) FROM rated) AS n_train, (SELECT avg(rating) FROM rated) AS mu, count(*) AS n_test,
       sqrt(avg(pow(rating - test.mu, 2))) AS rmse
FROM {_TWO_EFFECT_PREDICTIONS} test WHERE {IS_KNOWN_PAIR}"""

HOLDOUT_RMSE = f"""
WITH {FITTED_CTES},
    errors AS (SELECT rating, rating - (mu + b_m + b_u + b_g + b_y) AS error, {IS_KNOWN_PAIR} AS known FROM {_FOUR_EFFECT_PREDICTIONS})
SELECT scope, count(rating) AS n, n - count(error) AS n_unscored,
       CASE WHEN n_unscored = 0 THEN sqrt(avg(error * error)) END AS rmse, rmse < 0.8649 AS meets_target
FROM (VALUES ('all'), ('known')) scopes(scope) LEFT JOIN errors ON scope = 'all' OR known GROUP BY scope"""

EFFECT_ABLATION = (
    f"WITH {BASE_CTES}, "
    + ", ".join(
        fit(f"no_{name}", once("rated"), effects=effects)
        for name, effects in _ABLATIONS.items()
    )
    + " UNION ALL ".join(
        f"""
SELECT '{name}' AS left_out, count(*) AS n, {RMSE_EXPR} AS rmse FROM {predictions_sql(f"no_{name}", once("rated_probes"), effects)}
WHERE user_id IN (SELECT user_id FROM rated) AND movie_id IN (SELECT movie_id FROM rated)"""
        for name, effects in _ABLATIONS.items()
    )
)

EFFECT_SIGNIFICANCE = f"""
WITH {FITTED_CTES},
    steps AS (SELECT unnest(['movie', 'user', 'genres', 'year']) AS effect, unnest([1, 2, 3, 4]) AS step),
    nested AS (
        SELECT user_id, rating, [mu, mu + b_m, mu + b_m + b_u, pred - b_y, pred] AS preds
        FROM {_FOUR_EFFECT_PREDICTIONS} WHERE {IS_KNOWN_PAIR}),
    gains AS (
        SELECT effect, user_id, pow(rating - preds[step], 2) - pow(rating - preds[step + 1], 2) AS saved
        FROM steps LEFT JOIN nested ON true),
    means AS (SELECT effect, count(saved) AS n, avg(saved) AS gain FROM gains GROUP BY effect),
    users AS (SELECT effect, sum(saved - gain) AS excess FROM gains JOIN means USING (effect) GROUP BY effect, user_id)
SELECT effect, n, gain, sqrt(sum(excess * excess)) / n AS se, round(gain - 2 * se, 12) > 0 AS significant
FROM means JOIN users USING (effect) GROUP BY effect, n, gain"""

YEARLY_BACKTEST = f"""
WITH {BASE_CTES},
    dated AS (SELECT *, CAST(year({DAY_EXPR}) AS INTEGER) AS given, 5 AS lam FROM rated WHERE {HAS_VALID_TIMESTAMP}),
    {fit("past", "(SELECT * FROM dated JOIN (SELECT DISTINCT given AS run FROM dated) ON given < run)", effects="mu")}
SELECT run AS test_year, n_train, count(*) AS n_test, {RMSE_EXPR} AS rmse, count(*) FILTER ({IS_KNOWN_PAIR}) AS n_known,
       sqrt(avg(pow(rating - pred, 2)) FILTER ({IS_KNOWN_PAIR})) AS rmse_known
FROM {predictions_sql("past", "(SELECT *, given AS run FROM dated)", "mu")} WHERE n_train > 0 GROUP BY run, n_train"""

ERROR_BY_SUPPORT = f"""
WITH {FITTED_CTES}
SELECT CAST(coalesce(pow(10, floor(log10(n_u))), 0) AS BIGINT) AS user_band,
       CAST(coalesce(pow(10, floor(log10(n_m))), 0) AS BIGINT) AS movie_band,
       count(*) AS n, avg(rating - pred) AS bias, avg(abs(rating - pred)) AS mae, {RMSE_EXPR} AS rmse
FROM {_TWO_EFFECT_PREDICTIONS} GROUP BY 1, 2"""

PREDICTION_CALIBRATION = f"""
WITH {FITTED_CTES}
SELECT floor(2 * pred + 0.5) / 2 AS band, count(*) AS n, avg(pred) AS mean_pred, avg(rating) AS mean_rating,
       {RMSE_EXPR} AS rmse
FROM {_FOUR_EFFECT_PREDICTIONS} WHERE {IS_KNOWN_PAIR} GROUP BY 1"""

PREDICTION_INTERVALS = f"""
WITH {BASE_CTES}, fitted AS (FROM rated WHERE NOT {_IS_CALIBRATION_ROW}), {fit("fit", once("fitted"), effects="mu")},
    kept_out AS (SELECT rating, {_SUPPORT_BAND_COLUMNS} FROM {predictions_sql("fit", once("rated"), "mu")} WHERE {_IS_CALIBRATION_ROW}),
    margins AS (
        SELECT user_band, list_sort(list(abs(rating - clipped)))[CAST(ceil((count(*) + 1) * 0.9) AS BIGINT)] AS margin
        FROM kept_out GROUP BY user_band)
SELECT probe_id, user_band, clipped AS pred, greatest(pred - margin, 0.5) AS low, least(pred + margin, 5) AS high
FROM (SELECT probe_id, {_SUPPORT_BAND_COLUMNS} FROM {predictions_sql("fit", once("probes"), "mu")}) LEFT JOIN margins USING (user_band)"""

WORST_PREDICTED_MOVIES = f"""
WITH {FITTED_CTES}
SELECT movie_id, CAST(row_number() OVER (ORDER BY round({RMSE_EXPR}, 9) DESC, movie_id) AS INTEGER) AS rank, title,
       count(*) AS n, {RMSE_EXPR} AS rmse
FROM {_TWO_EFFECT_PREDICTIONS} WHERE {IS_KNOWN_PAIR} GROUP BY movie_id, title HAVING n >= 5 QUALIFY rank <= 100"""

RANKING_QUALITY = f"""
WITH {FITTED_CTES},
    gains AS (
        SELECT user_id, movie_id, avg(rating) AS gain, coalesce(max(b_m), 0) AS b FROM {_TWO_EFFECT_PREDICTIONS} GROUP BY 1, 2),
    places AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(b, 9) DESC, movie_id) AS place,
               row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal
        FROM gains)
SELECT user_id, count(*) AS movies, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM places GROUP BY user_id HAVING count(*) >= 2"""
