"""Test conformal prediction intervals against hand-calculated quantile ranks and for coverage of held-out ratings."""

import pytest

from halfstar.models.intervals import conformal_margins
from halfstar.plans.evaluation import prediction_intervals
from halfstar.sources.tables import read_valid_ratings
from halfstar.storage.store import create_small_df
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side


def test_conformal_margins_apply_finite_sample_correction(spark):
    # At 80% coverage, the margin is the eighth smallest of nine absolute errors or the largest of four; three are too few.
    errors = {
        "nine": [-1, 2, -3, 4, -5, 6, -7, 8, -9],
        "four": [1, -1, 1, -2],
        "three": [1, 2, 3],
        "tied": [1] * 9,
    }
    rows = [
        (name, float(error))
        for name, group_errors in errors.items()
        for error in group_errors
    ]
    margins = conformal_margins(
        create_small_df(spark, rows, "name string, error double"), "name", 80
    )
    assert_same_rows(margins, [("nine", 8.0), ("four", 2.0), ("tied", 1.0)])


def test_intervals_reach_nominal_coverage_on_probe_ratings(spark, medium_data):
    probes = prediction_intervals(spark, medium_data).join(
        read_valid_ratings(spark, medium_data, "probe_ratings"), "probe_id"
    )
    coverage, mean_width = probes.selectExpr(
        "avg(int(rating BETWEEN low AND high))", "avg(high - low)"
    ).first()
    assert coverage == pytest.approx(0.9, abs=0.03) and mean_width < 3.2
