"""Compare every job that has an exact result with its DuckDB reference query, including on empty tables."""

import importlib
import importlib.util
import math

import pytest

from halfstar.cli import find_jobs
from tests.support import assert_same_rows, create_duckdb_views

pytestmark = pytest.mark.side_by_side

JOBS = find_jobs()


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize(
    ("session", "data"),
    [("roomy", "small"), ("cramped", "awkward"), ("roomy", "empty")],
)
def test_job_matches_reference_sql(sessions, datasets, session, data, name):
    actual = JOBS[name](sessions[session], datasets[data]).toArrow()
    expected = (
        create_duckdb_views(datasets[data])
        .sql(get_reference_sql(name))
        .to_arrow_table()
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
