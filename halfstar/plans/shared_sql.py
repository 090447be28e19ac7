"""Shared common table expressions (CTEs) used to build the jobs' DuckDB queries.

They implement the definitions directly, without optimizing for scale, to serve as an independent reference.
"""

from __future__ import annotations

from collections.abc import Sequence

ON_SCALE = "rating BETWEEN 0.5 AND 5"
HAS_VALID_TIMESTAMP = "ts BETWEEN 1 AND 4000000000"
DAY_EXPR = f"(CASE WHEN {HAS_VALID_TIMESTAMP} THEN DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER) END)"
YEAR_EXPR = "TRY_CAST(regexp_extract(title, '(?s)([0-9]{4}).$', 1) AS INTEGER)"
LAMBDA_GRID_SQL = "(SELECT CAST(range AS DOUBLE) / 4 AS lam FROM range(21))"
EFFECT_KEYS = {"m": "movie_id", "u": "user_id", "g": "genres", "y": "year"}
_ALL_EFFECT_KEYS = {**EFFECT_KEYS, "a": "age", "t": "taste"}

BASE_CTES = f"""
    catalogue AS (SELECT *, {YEAR_EXPR} AS year FROM movies),
    labels AS (
        SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        WHERE genre NOT IN ('', '(no genres listed)')),
    joined AS (SELECT * FROM ratings LEFT JOIN catalogue USING (movie_id)),
    rated AS (SELECT * FROM joined WHERE {ON_SCALE}),
    probes AS (SELECT * FROM probe_ratings LEFT JOIN catalogue USING (movie_id)),
    rated_probes AS (SELECT * FROM probes WHERE {ON_SCALE}),
    rated_events AS (SELECT DISTINCT * FROM rating_feed LEFT JOIN catalogue USING (movie_id) WHERE {ON_SCALE})"""


def once(relation: str) -> str:
    """Build a subquery that tags ``relation`` as a single run with a regularization penalty of 5."""
    return f"(SELECT *, 0 AS run, CAST(5 AS DOUBLE) AS lam FROM {relation})"


def per_penalty_sql(relation: str) -> str:
    """Build a subquery that cross joins ``relation`` with the lambda grid, giving one run per penalty."""
    return f"(SELECT *, lam AS run FROM {relation}, {LAMBDA_GRID_SQL})"


def fit(
    model_name: str,
    relation: str,
    mu: str = "avg(rating)",
    effects: Sequence[str] = "mugy",
) -> str:
    """Build ``<model_name>_mu`` and one CTE per effect, fitting each ``run`` of ``relation`` separately with its ``lam``."""
    ctes = [
        f"{model_name}_mu AS (SELECT run, {mu} AS mu, count(*) AS n_train FROM {relation} GROUP BY run)"
    ]
    for index, code in enumerate(effects):
        ctes.append(
            f"""
    {model_name}_{code} AS (
        SELECT run, {_ALL_EFFECT_KEYS[code]}, count(*) AS n_{code},
               sum(rating - pred) / (count(*) + any_value(lam)) AS b_{code}
        FROM {predictions_sql(model_name, relation, effects[:index])} GROUP BY run, {_ALL_EFFECT_KEYS[code]})"""
        )
    return ",".join(ctes)


def predictions_sql(
    model_name: str, relation: str, effects: Sequence[str] = "mugy"
) -> str:
    """Build a subquery that adds a model's counts, effects and ``pred`` to ``relation``. Unseen keys contribute 0."""
    columns = "".join(f", n_{code}, b_{code}" for code in effects)
    terms = "".join(f" + coalesce(b_{code}, 0)" for code in effects)
    joins = "".join(
        f" LEFT JOIN {model_name}_{code} {code} ON {code}.run = r.run"
        f" AND {code}.{_ALL_EFFECT_KEYS[code]} IS NOT DISTINCT FROM r.{_ALL_EFFECT_KEYS[code]}"
        for code in effects
    )
    return f"(SELECT r.*, mu, n_train{columns}, mu{terms} AS pred FROM {relation} r LEFT JOIN {model_name}_mu USING (run){joins})"


def levels(model_name: str) -> str:
    """Build a query that unions a model's four effect tables."""
    return " UNION ALL ".join(
        f"SELECT '{effect}' AS effect, CAST({EFFECT_KEYS[code]} AS VARCHAR) AS level,"
        f" n_{code} AS n, b_{code} AS b FROM {model_name}_{code}"
        for code, effect in zip(
            EFFECT_KEYS, ("movie", "user", "genres", "year"), strict=True
        )
    )


def draw(cte_name: str, relation: str, seed: int, share: float) -> str:
    """Build a stratified sampling CTE that adds ``stratum``, ``drawn`` and ``held`` to ``relation``.

    ``held`` marks the sampled rows whose user and movie both also appear in the unsampled rows.
    """
    return f"""
    {cte_name}_strata AS (
        SELECT r.*, len(list_filter(quartiles, lambda q: q > lowest AND q < rating)) AS stratum
        FROM {relation} r, (
            SELECT min(rating) AS lowest, list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS quartiles
            FROM {relation})),
    {cte_name}_drawn AS (
        SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id))
                  <= ceil(count(*) OVER (PARTITION BY stratum) * CAST({share} AS DOUBLE)) AS drawn
        FROM {cte_name}_strata),
    {cte_name} AS (
        SELECT *, drawn AND user_id IN (SELECT user_id FROM {cte_name}_drawn WHERE NOT drawn)
                        AND movie_id IN (SELECT movie_id FROM {cte_name}_drawn WHERE NOT drawn) AS held
        FROM {cte_name}_drawn)"""


def splits(seed: int, validation_share: float, test_share: float) -> str:
    """Build the split CTEs: ``first_draw`` samples ``rated``, and ``second_draw`` samples the remaining ``development`` rows."""
    return f"""{draw("first_draw", "rated", seed, validation_share)},
    development AS (SELECT * EXCLUDE (stratum, drawn, held) FROM first_draw WHERE NOT held),
    {draw("second_draw", "development", seed + 1, test_share)}"""


SPLIT_CTES = splits(1, 0.1, 0.15)
FITTED_CTES = f"{BASE_CTES}, {fit('fit', once('rated'))}"
IS_KNOWN_PAIR = "n_m > 0 AND n_u > 0"
RMSE_EXPR = "sqrt(avg(pow(rating - pred, 2)))"
