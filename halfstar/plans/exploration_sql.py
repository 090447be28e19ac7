"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.exploration`."""

from halfstar.plans.shared_sql import ON_SCALE, SPLIT_CTES, BASE_CTES


def _column_summary_sql(column: str, numeric: bool) -> str:
    cleaned_expr = (
        f"CASE WHEN isfinite(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"
        if numeric
        else column
    )
    value_expr = cleaned_expr if numeric else "CAST(NULL AS DOUBLE)"
    return f"""
SELECT '{column}' AS column_name, count(*) AS n, count(*) - count({cleaned_expr}) AS n_missing, min({value_expr}) AS min_value,
       quantile_cont({value_expr}, 0.25) AS q1, quantile_cont({value_expr}, 0.5) AS median, avg({value_expr}) AS mean,
       quantile_cont({value_expr}, 0.75) AS q3, max({value_expr}) AS max_value
FROM joined"""


def _histogram_sql(key: str, count_alias: str) -> str:
    return f"""
WITH points AS (SELECT log10(count(*)) AS x FROM ratings GROUP BY {key}),
    widths AS (
        SELECT min(x) AS low, CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / 9 ELSE 0.1 END AS w FROM points),
    axis AS (SELECT w, w / 2 + floor((low - w / 2) / w) * w AS o FROM widths),
    placed AS (SELECT CAST(greatest(1, ceil((x - o) / w - 1e-8)) AS INTEGER) AS bin FROM points, axis),
    bins AS (SELECT CAST(unnest(generate_series(1, max(bin))) AS INTEGER) AS bin FROM placed)
SELECT bin, o + (bin - 1) * w AS log_low, o + bin * w AS log_high,
       (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS {count_alias}
FROM bins, axis"""


def _genre_means_cte(source_table: str) -> str:
    return f"""
    genre_means AS (
        SELECT genre, count(*) AS n, avg(r) AS r
        FROM (SELECT unnest(string_split(genres, '|')) AS genre, avg(rating) AS r FROM {source_table} GROUP BY movie_id, genres)
        WHERE genre <> '(no genres listed)' GROUP BY genre)"""


_BOX_PLOT_CTES = f"""{BASE_CTES},
    counts AS (SELECT movie_id, title, year, count(*) AS n FROM joined WHERE year > 1958 GROUP BY ALL),
    boxes AS (
        SELECT year, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3
        FROM counts GROUP BY year),
    boxed AS (
        SELECT *, CASE WHEN n < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN n > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
        FROM counts JOIN boxes USING (year))"""

COLUMN_SUMMARY = f"WITH {BASE_CTES}" + " UNION ALL ".join(
    _column_summary_sql(column, numeric=column not in ("title", "genres"))
    for column in ("user_id", "movie_id", "rating", "ts", "title", "genres")
)

RATING_FREQUENCIES = """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE NOT isnan(rating) GROUP BY rating"""

DISTINCT_COUNTS = f"""
WITH {BASE_CTES}
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM joined)) AS genres
FROM joined"""

MOVIE_RATING_STATS = f"""
WITH {BASE_CTES}
SELECT movie_id, title, genres, count(*) AS n,
       CASE WHEN bool_and(coalesce(isfinite(rating), false)) THEN avg(rating) END AS r,
       count(*) FILTER ({ON_SCALE}) AS n_valid, avg(rating) FILTER ({ON_SCALE}) AS r_valid
FROM joined GROUP BY movie_id, title, genres"""

USER_RATING_STATS = f"""
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) FILTER ({ON_SCALE}) AS r_valid
FROM ratings GROUP BY user_id"""

MOVIE_COUNT_HISTOGRAM = _histogram_sql("movie_id", "movies")

USER_COUNT_HISTOGRAM = _histogram_sql("user_id", "users")

MOVIE_COUNTS_WITH_YEAR = f"WITH {_BOX_PLOT_CTES} SELECT movie_id, year, n FROM counts"

YEAR_BOX_STATS = f"""
WITH {_BOX_PLOT_CTES}
SELECT year, count(*) AS movies, q1, median, q3, least(q1, min(n) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(n) FILTER (side IS NULL)) AS whisker_high, count(side) AS outliers
FROM boxed GROUP BY year, q1, median, q3"""

YEAR_BOX_OUTLIERS = f"WITH {_BOX_PLOT_CTES} SELECT movie_id, title, year, n, side FROM boxed WHERE side IS NOT NULL"

GENRE_RANKING = f"""
WITH {BASE_CTES}, {_genre_means_cte("rated")}
SELECT *, CAST(row_number() OVER (ORDER BY round(r, 9), genre) AS INTEGER) AS rank,
       (SELECT avg(rating) FROM rated) AS overall_mean
FROM genre_means"""

EXPLORATION_REPORT = f"""
WITH {BASE_CTES}, {SPLIT_CTES}, {_genre_means_cte("development")},
    counts AS (SELECT year, count(*) AS n FROM development WHERE year > 1958 GROUP BY movie_id, year)
SELECT count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating,
       (SELECT rating FROM development GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS top_rating,
       (SELECT genre FROM genre_means ORDER BY round(r, 9) DESC, genre LIMIT 1) AS best_genre,
       (SELECT genre FROM genre_means ORDER BY round(r, 9), genre LIMIT 1) AS worst_genre,
       (SELECT year FROM counts GROUP BY year ORDER BY quantile_cont(counts.n, 0.5) DESC, year LIMIT 1) AS peak_year
FROM development"""
