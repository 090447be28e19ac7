"""DuckDB reference query for the job in :mod:`halfstar.plans.genres` that has an exact expected result."""

from halfstar.plans.shared_sql import BASE_CTES

GENRE_COMBINATIONS = f"""
WITH RECURSIVE {BASE_CTES},
    population AS (SELECT count(DISTINCT movie_id) AS total FROM labels),
    shares AS (SELECT movie_id, genre, count(*) OVER (PARTITION BY genre) / total AS share FROM labels, population),
    held AS (
        SELECT movie_id, [genre] AS genres, share AS by_chance FROM shares
        UNION ALL
        SELECT movie_id, list_append(genres, genre), by_chance * share FROM held JOIN shares USING (movie_id)
        WHERE genre > genres[-1])
SELECT array_to_string(genres, '|') AS combination, CAST(len(genres) AS INTEGER) AS size, count(*) AS movies,
       count(*) / total AS support, count(*) / total / any_value(by_chance) AS lift, avg(mean_rating) AS r
FROM held LEFT JOIN (SELECT movie_id, avg(rating) AS mean_rating FROM rated GROUP BY movie_id) USING (movie_id),
     population
GROUP BY genres, total HAVING count(*) >= 3 AND 500 * count(*) >= total"""
