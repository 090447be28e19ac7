"""Test that trained models outperform their baselines on held-out ratings and handle edge cases."""

import json

import numpy as np
import pytest
from halfstar.models.segments import segment_users
from halfstar.plans.shared_sql import FITTED_CTES, once, predictions_sql
from halfstar.storage.store import Store, create_small_df
from tests.support import create_duckdb_views

pytestmark = pytest.mark.side_by_side


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def join_predictions_to_probes(data_dir, predictions):
    """Return every probe row with its prediction and a ``baseline`` prediction from the movie and user effects."""
    columns = "probe_id, user_id, movie_id, rating, pred AS baseline"
    probes = (
        create_duckdb_views(data_dir)
        .sql(
            f"WITH {FITTED_CTES} SELECT {columns} FROM {predictions_sql('fit', once('probes'), 'mu')}"
        )
        .df()
    )
    joined = probes.merge(
        predictions.toArrow().to_pandas(integer_object_nulls=True), validate="1:1"
    )
    assert len(joined) == len(probes)
    return joined


def read_report(spark, output_dir):
    return Store(spark, str(output_dir)).read("report").collect()


def test_segment_users_supports_over_ten_thousand_genres(spark):
    rare_genres_df = spark.range(10_001).selectExpr(
        "id AS user_id", "string(id) AS genre", "1L AS n"
    )
    segmentation = segment_users(
        rare_genres_df.union(
            rare_genres_df.selectExpr(
                "user_id", "if(user_id % 2 = 0, 'even', 'odd')", "9L"
            )
        ),
        2,
    )
    assert (
        segmentation.members.selectExpr("user_id % 2", "segment").distinct().count()
        == 2
    )
    assert segmentation.centres.select("genre").distinct().count() == 10_003
    assert segmentation.members.where("user_id = 1").first().distance == pytest.approx(
        0.1 * (1 - 1 / 5000) ** 0.5
    )


@pytest.mark.parametrize(("mixes", "expected"), [(1, 1), (3, 3), (8, 8)])
def test_each_distinct_genre_distribution_gets_its_own_segment_when_k_allows(
    spark, mixes, expected
):
    identical_users = [(user, "A", 1) for user in range(100, 600)]
    outlier_users = [
        (user, genre, n)
        for user in range(1, mixes)
        for genre, n in [("A", 5**user), ("B", 1)]
    ]
    members = segment_users(
        create_small_df(
            spark,
            identical_users + outlier_users,
            "user_id bigint, genre string, n bigint",
        ),
        8,
    ).members
    assert tuple(
        members.selectExpr("count(DISTINCT segment)", "max(distance)").first()
    ) == (expected, pytest.approx(0))
