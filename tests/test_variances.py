"""Tests for variance estimates against closed-form solutions, simulated data and a likelihood grid search."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from halfstar.models.variances import estimate_variances
from halfstar.plans.tuning import estimated_penalties
from halfstar.plans.tuning_sql import BEST_LAMBDA_PER_MODEL
from halfstar.storage.store import Store, create_small_df
from tests.support import assert_same_rows, create_duckdb_views, read_ratings_pandas

pytestmark = pytest.mark.side_by_side

KEYS = {"movie": "movie_id", "user": "user_id", "genres": "genres", "year": "year"}


def estimate_group_variances(spark, groups):
    moments = [
        (len(values), float(np.sum(values)), float(np.var(values) * len(values)))
        for values in groups
    ]
    return estimate_variances(
        create_small_df(spark, moments, "n bigint, total double, within double")
    )


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        # For equal-sized groups, noise is the within-group variance and effect is mean(group_mean**2) - noise / n.
        ([[2, 4], [-4, -2]], (8.0, 2.0, 0.25)),
        ([[1, -1], [2, -1.8]], (0.0, 2.31, None)),
        ([[1], [-3]], (0.0, 5.0, None)),
        ([[1, 1], [-3, -3, -3]], (5.0, 0.0, 0.0)),
        ([[0, 0], [0]], (0.0, 0.0, None)),
    ],
    ids=["balanced", "no effect", "single ratings", "no noise", "nothing left"],
)
def test_variances_match_closed_form(spark, groups, expected):
    estimate = estimate_group_variances(spark, groups)
    assert (estimate.effect, estimate.noise, estimate.lam) == pytest.approx(
        expected
    ) and estimate.levels == 2


def test_recovers_true_variances_from_skewed_group_sizes(spark):
    rng = np.random.default_rng(0)
    estimate = estimate_group_variances(
        spark,
        [
            rng.normal(rng.normal(0, 0.5), 1, n)
            for n in [50_000, *rng.geometric(0.2, 10_000)]
        ],
    )
    assert (estimate.effect, estimate.noise, estimate.lam) == pytest.approx(
        (0.25, 1, 4), rel=0.06
    )


@pytest.mark.parametrize(
    ("session", "data"), [("roomy", "medium"), ("cramped", "awkward")]
)
def test_variances_maximize_likelihood_and_penalties_reproduce_rmse(
    sessions, datasets, session, data, tmp_path
):
    result_df = estimated_penalties(sessions[session], datasets[data], str(tmp_path))
    assert result_df.columns == [
        "effect",
        "levels",
        "var_effect",
        "var_noise",
        "lam",
        "rmse",
    ]
    estimates = {row.effect: row for row in result_df.collect()}
    train = read_ratings_pandas(datasets[data])
    probes = read_ratings_pandas(datasets[data], "rated_probes")
    probes = probes[
        probes.user_id.isin(train.user_id) & probes.movie_id.isin(train.movie_id)
    ]
    train_residuals, probe_residuals = (
        train.rating - train.rating.mean(),
        probes.rating - train.rating.mean(),
    )

    def log_likelihood(var_effect, var_noise):
        scaled_variance = var_noise + n * var_effect
        quadratic_form = (
            train_residuals @ train_residuals
            - var_effect * (total**2 / scaled_variance).sum()
        ) / var_noise
        return (
            -(
                (n.sum() - len(n)) * np.log(var_noise)
                + np.log(scaled_variance).sum()
                + quadratic_form
            )
            / 2
        )

    for name, key in KEYS.items():
        codes = pd.factorize(
            pd.concat([train[key], probes[key]]), use_na_sentinel=False
        )[0]
        row, (train_codes, probe_codes) = estimates[name], np.split(codes, [len(train)])
        n, total = np.bincount(train_codes), np.bincount(train_codes, train_residuals)
        scale_factors = np.exp(np.linspace(-0.1, 0.1, 21))
        candidates = product(
            [0, *np.logspace(-7, 1, 60), *row.var_effect * scale_factors],
            row.var_noise * scale_factors,
        )
        assert (
            log_likelihood(row.var_effect, row.var_noise)
            > max(log_likelihood(*pair) for pair in candidates) - 1e-6
        )
        effect = (
            total / (n + row.var_noise / row.var_effect)
            if row.var_effect
            else 0 * total
        )
        train_residuals, probe_residuals = (
            train_residuals - effect[train_codes],
            probe_residuals - effect[probe_codes],
        )
        assert (row.levels, row.lam is None) == (len(n), row.var_effect == 0)
        assert row.rmse == pytest.approx(np.sqrt(np.mean(probe_residuals**2)))
    best_lambdas = create_duckdb_views(datasets[data]).sql(
        f"SELECT model, lam, rmse FROM ({BEST_LAMBDA_PER_MODEL}) WHERE model > 1"
    )
    report_df = Store(sessions[session], str(tmp_path)).read("report")
    assert_same_rows(
        report_df.select("model", "grid_lam", "grid_rmse"), best_lambdas.fetchall()
    )
