"""DuckDB queries for the jobs in :mod:`halfstar.plans.splitting`."""

from halfstar.plans.shared_sql import SPLIT_CTES, BASE_CTES

STRATIFIED_SAMPLE = f"""
WITH {BASE_CTES}, {SPLIT_CTES}
SELECT rating_id, rating, CAST(stratum AS INTEGER) AS stratum, drawn AS held FROM first_draw"""

HOLDOUT_SPLIT = f"""
WITH {BASE_CTES}, {SPLIT_CTES}
SELECT * EXCLUDE (stratum, held), CASE WHEN held THEN 'validation' ELSE 'development' END AS side FROM first_draw"""

TUNING_SPLIT = f"""
WITH {BASE_CTES}, {SPLIT_CTES}
SELECT rating_id, user_id, movie_id, rating,
       CASE WHEN held THEN 'test' WHEN drawn THEN 'dropped' ELSE 'train' END AS side
FROM second_draw"""

SPLIT_BALANCE = f"""
WITH {BASE_CTES}, {SPLIT_CTES},
    placed AS (
        SELECT 'validation' AS side, rating, rating_id FROM first_draw WHERE held
        UNION ALL
        SELECT CASE WHEN held THEN 'test' WHEN drawn THEN 'dropped' ELSE 'train' END, rating, rating_id
        FROM second_draw),
    cells AS (
        FROM (SELECT unnest(['validation', 'train', 'test', 'dropped']) AS side), (SELECT DISTINCT rating FROM rated)),
    shares AS (
        SELECT side, rating, count(rating_id) AS n, n / nullif(sum(n) OVER (PARTITION BY side), 0) AS share,
               sum(n) OVER (PARTITION BY rating) / sum(n) OVER () AS overall_share
        FROM cells LEFT JOIN placed USING (side, rating) GROUP BY side, rating)
SELECT *, sum(abs(share - overall_share)) OVER (PARTITION BY side) / 2 AS distance FROM shares"""

REPAIR_GIVEN_HOLDOUT = """
SELECT 'ratings' AS origin, rating_id AS row_id, user_id, movie_id, rating, ts, 'training' AS side FROM ratings
UNION ALL
SELECT 'probe_ratings', probe_id, user_id, movie_id, rating, ts,
       CASE WHEN user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)
            THEN 'holdout' ELSE 'training' END
FROM probe_ratings"""

HOLDOUT_LEAK_FILTER = """
SELECT * FROM probe_ratings p
WHERE NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id = p.user_id AND r.movie_id = p.movie_id
      AND r.rating IS NOT DISTINCT FROM p.rating AND r.ts IS NOT DISTINCT FROM p.ts)"""
