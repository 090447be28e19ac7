"""DuckDB queries for the jobs in :mod:`halfstar.plans.recommending` that produce exact results."""

from halfstar.plans.shared_sql import FITTED_CTES, once, predictions_sql

RECOMMEND_TOP_MOVIES = f"""
WITH {FITTED_CTES},
    ordered AS (
        SELECT movie_id, pred, row_number() OVER (ORDER BY round(b_m + b_g + b_y, 9) DESC, movie_id) AS place
        FROM {predictions_sql("fit", once("catalogue"), "mgy")} WHERE n_m > 0),
    reach AS (SELECT user_id, unnest(generate_series(1, count(*) + 10)) AS place FROM ratings GROUP BY user_id)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS rank, movie_id,
       pred + b_u AS pred
FROM fit_u JOIN reach USING (user_id) JOIN ordered USING (place) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 10"""

GENRE_TOP_MOVIES = f"""
WITH {FITTED_CTES},
    scores AS (
        SELECT movie_id, title, count(*) AS n, avg(rating) AS r, max(pred) AS score
        FROM {predictions_sql("fit", once("rated"), "m")} GROUP BY movie_id, title)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n, r, score
FROM scores JOIN labels USING (movie_id) QUALIFY rank <= 10"""

SHRINKAGE_EXTREMES = f"""
WITH {FITTED_CTES},
    scores AS (
        SELECT movie_id, title, count(*) AS n, unnest(['raw', 'shrunk']) AS basis,
               unnest([avg(rating), max(pred)]) AS score
        FROM {predictions_sql("fit", once("rated"), "m")} GROUP BY movie_id, title)
SELECT basis, extreme, CAST(row_number() OVER chart AS INTEGER) AS rank, movie_id, title, n, score
FROM scores, (VALUES ('best', -1), ('worst', 1)) ends(extreme, direction)
WINDOW chart AS (PARTITION BY basis, extreme ORDER BY direction * round(score, 9), movie_id)
QUALIFY rank <= 10"""

SIMILAR_MOVIES = f"""
WITH {FITTED_CTES},
    cells AS (
        SELECT user_id, movie_id, avg(rating - pred) AS x FROM {predictions_sql("fit", once("rated"), "mu")} GROUP BY 1, 2),
    norms AS (SELECT movie_id, sqrt(sum(x * x)) AS norm FROM cells GROUP BY movie_id HAVING norm > 1e-12),
    units AS (SELECT user_id, movie_id, x / norm AS x FROM cells JOIN norms USING (movie_id)),
    pairs AS (
        SELECT a.movie_id, b.movie_id AS other_id, count(*) AS common, sum(a.x * b.x) AS similarity
        FROM units a JOIN units b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id) AS INTEGER) AS rank,
       other_id, common, similarity
FROM pairs WHERE common >= 5 AND round(similarity, 9) > 0 QUALIFY rank <= 10"""
