"""Test that approximate jobs stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest
from halfstar.plans.evaluation import bootstrap_rmse
from halfstar.plans.shared_sql import (
    HAS_VALID_TIMESTAMP,
    DAY_EXPR,
    FITTED_CTES,
    IS_KNOWN_PAIR,
    BASE_CTES,
    once,
    predictions_sql,
)
from halfstar.plans.trends import (
    approx_column_profile,
    approx_most_rated_movies,
    approx_rolling_audience,
)
from tests.support import assert_same_rows, create_duckdb_views


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_column_profile(spark, data_dir):
    profile = approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == [
        "user_id",
        "movie_id",
        "rating",
        "ts",
    ]
    for row in profile:
        finite_values_sql = f"SELECT {row.column_name} AS x FROM ratings WHERE isfinite(CAST(x AS DOUBLE))"
        values = create_duckdb_views(data_dir).sql(finite_values_sql).df().x
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            float(values.min()),
            float(values.max()),
        )
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05, abs=1)
        for p, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (values < estimate).sum() <= (p + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * row.n - 1


def test_most_rated_movies(spark, data_dir):
    exact_sql = "SELECT movie_id, count(*) AS n, sum(n) OVER () AS total FROM ratings GROUP BY 1 QUALIFY n >= 0.002 * total"
    assert_same_rows(
        approx_most_rated_movies(spark, data_dir),
        create_duckdb_views(data_dir).sql(exact_sql).fetchall(),
    )


def test_rolling_audience(spark, data_dir):
    exact = create_duckdb_views(data_dir).sql(f"""
        WITH {BASE_CTES},
            dated AS (
                SELECT genre, user_id, CAST(date_trunc('month', {DAY_EXPR}) AS DATE) AS given
                FROM rated JOIN labels USING (movie_id) WHERE {HAS_VALID_TIMESTAMP})
        SELECT genre, month, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT genre, given AS month FROM dated) JOIN dated USING (genre)
        WHERE date_diff('month', given, month) BETWEEN 0 AND 11 GROUP BY ALL""")
    actual = sorted(approx_rolling_audience(spark, data_dir).collect())
    for row, (*window, users) in zip(actual, sorted(exact.fetchall()), strict=True):
        assert list(row[:3]) == window and row.users == pytest.approx(
            users, rel=0.05, abs=2
        )


def test_bootstrap_matches_analytic_standard_error_and_is_reproducible(
    spark, medium_data
):
    probe_predictions_sql = predictions_sql("fit", once("rated_probes"), "mu")
    query = f"WITH {FITTED_CTES} SELECT user_id, pow(rating - pred, 2) AS square FROM {probe_predictions_sql} WHERE {IS_KNOWN_PAIR}"
    rows = create_duckdb_views(medium_data).sql(query).df()
    rmse = math.sqrt(rows.square.mean())
    analytic_se = np.linalg.norm(
        (rows.square - rmse**2).groupby(rows.user_id).sum()
    ) / (2 * len(rows) * rmse)

    actual, rerun = (bootstrap_rmse(spark, medium_data).first() for _ in range(2))
    assert tuple(rerun) == pytest.approx(tuple(actual), rel=1e-9)
    assert (actual.n, actual.users, actual.rmse) == (
        len(rows),
        rows.user_id.nunique(),
        pytest.approx(rmse),
    )
    assert actual.se == pytest.approx(analytic_se, rel=0.25)
    assert (actual.low, actual.high) == pytest.approx(
        (rmse - 2 * analytic_se, rmse + 2 * analytic_se), abs=analytic_se
    )
