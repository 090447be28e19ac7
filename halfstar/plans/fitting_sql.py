"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.fitting` that have an exact expected result."""

from halfstar.plans.shared_sql import (
    DAY_EXPR,
    FITTED_CTES,
    EFFECT_KEYS,
    IS_KNOWN_PAIR,
    RMSE_EXPR,
    BASE_CTES,
    fit,
    levels,
    once,
    per_penalty_sql,
    predictions_sql,
)


def _backfitting_ctes(iterations: int) -> str:
    """Build the backfitting CTEs, where ``state_<n>`` holds every rating with its four effects after ``n`` updates."""
    initial_effects = ", ".join(
        f"CAST(0 AS DOUBLE) AS b_{code}" for code in EFFECT_KEYS
    )
    state_ctes = [
        f"state_0 AS (SELECT {', '.join(EFFECT_KEYS.values())}, rating - avg(rating) OVER () AS d, {initial_effects} FROM rated)"
    ]
    for step, code in enumerate(list(EFFECT_KEYS) * iterations):
        other_effects = " - ".join(
            f"b_{other}" for other in EFFECT_KEYS if other != code
        )
        state_ctes.append(f"""
    state_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (sum(d - {other_effects}) OVER same / (count(*) OVER same + 5) AS b_{code})
        FROM state_{step} WINDOW same AS (PARTITION BY {EFFECT_KEYS[code]}))""")
    effect_ctes = (
        f"last_{code} AS (SELECT {key}, count(*) AS n_{code}, max(b_{code}) AS b_{code} "
        f"FROM state_{len(EFFECT_KEYS) * iterations} GROUP BY {key})"
        for code, key in EFFECT_KEYS.items()
    )
    return ",".join([*state_ctes, *effect_ctes])


MOVIE_EFFECT = f"WITH {FITTED_CTES} SELECT movie_id, n_m AS n, b_m FROM fit_m"

USER_EFFECT = f"WITH {FITTED_CTES} SELECT user_id, n_u AS n, b_u FROM fit_u"

GENRES_EFFECT = f"WITH {FITTED_CTES} SELECT genres, n_g AS n, b_g FROM fit_g"

YEAR_EFFECT = f"WITH {FITTED_CTES} SELECT year, n_y AS n, b_y FROM fit_y"

MOVIE_AGE_EFFECT = f"""
WITH {FITTED_CTES}
SELECT CAST(year({DAY_EXPR}) - year AS INTEGER) AS age, count(*) AS n, avg(rating) AS mean_rating,
       sum(rating - pred) / (count(*) + 5) AS b_age
FROM {predictions_sql("fit", once("rated"))} GROUP BY 1"""

SINGLE_GENRE_EFFECTS = f"""
WITH {FITTED_CTES}
SELECT genre, count(*) AS n, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating,
       sum(rating - pred) / (count(*) + 5) AS b
FROM {predictions_sql("fit", once("rated"), "mu")} JOIN labels USING (movie_id) GROUP BY genre"""

USER_GENRE_AFFINITY = f"""
WITH {FITTED_CTES}
SELECT user_id, genre, count(*) AS n, sum(rating - pred) / (count(*) + 5) AS affinity
FROM {predictions_sql("fit", once("rated"), "mu")} JOIN labels USING (movie_id) GROUP BY user_id, genre"""

PREDICT_RATINGS = f"""
WITH {FITTED_CTES}
SELECT probe_id, b_m, b_u, b_g, b_y, mu + b_m + b_u + b_g + b_y AS pred FROM {predictions_sql("fit", once("probes"))}"""

COLD_START_PREDICTIONS = f"""
WITH {FITTED_CTES}
SELECT probe_id,
       CASE WHEN {IS_KNOWN_PAIR} THEN 'both' WHEN n_u > 0 THEN 'user' WHEN n_m > 0 THEN 'movie' ELSE 'neither' END AS basis,
       greatest(0.5, least(5, coalesce(pred, 2.75))) AS pred
FROM {predictions_sql("fit", once("probes"))}"""

REFIT_EFFECTS = f"""
WITH {BASE_CTES}, {fit("sweep", per_penalty_sql("rated"))},
    best AS (
        SELECT lam FROM {predictions_sql("sweep", per_penalty_sql("rated_probes"))} WHERE {IS_KNOWN_PAIR}
        GROUP BY lam ORDER BY round({RMSE_EXPR}, 12), lam LIMIT 1),
    kept AS (SELECT coalesce((SELECT lam FROM best), 0) AS lam, avg(rating) AS mu FROM rated),
    pooled AS (
        SELECT *, 0 AS run, (SELECT lam FROM kept) AS lam
        FROM (SELECT * FROM rated UNION ALL SELECT * FROM rated_probes)),
    {fit("refit", "pooled", mu="(SELECT mu FROM kept)")}
SELECT * FROM ({levels("refit")}), kept"""

BACKFIT_EFFECTS = f"WITH {BASE_CTES}, {_backfitting_ctes(10)} {levels('last')}"


def _custom_model_sql(name: str, effects: str) -> str:
    """Build the prediction query for one model. Effect code ``a`` is movie age; ``t`` is the user-genres interaction."""
    select_list = f"user_id, movie_id, rating, genres, year, year({DAY_EXPR}) - year AS age, to_json((user_id, genres)) AS taste"
    return f"""(
WITH {BASE_CTES},
    train AS (SELECT {select_list} FROM rated),
    test AS (SELECT {select_list} FROM rated_probes),
    {fit("sweep", per_penalty_sql("train"), effects=effects)},
    best AS (
        SELECT lam FROM {predictions_sql("sweep", per_penalty_sql("test"), effects)} WHERE {IS_KNOWN_PAIR}
        GROUP BY lam ORDER BY round({RMSE_EXPR}, 12), lam LIMIT 1),
    chosen AS (SELECT 0 AS run, coalesce(max(lam), 0) AS lam FROM best),
    pooled AS (FROM (FROM train UNION ALL FROM test), chosen),
    {fit("refit", "pooled", mu="(SELECT avg(rating) FROM train)", effects=effects)}
SELECT '{name}' AS model, event_id, lam, pred
FROM {predictions_sql("refit", f"(SELECT event_id, {select_list}, run, lam FROM rated_events, chosen)", effects)})"""


CUSTOM_EFFECTS_MODEL = f"{_custom_model_sql('extended', 'mugya')} UNION ALL {_custom_model_sql('reordered', 'ygumt')}"
