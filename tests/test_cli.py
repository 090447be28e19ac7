"""Test the command-line interface."""

import pytest

from halfstar import cli
from halfstar.storage.store import Store
from tests.support import assert_same_rows, write_data


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name, settings: spark)


@pytest.fixture
def data_dir(tmp_path):
    return write_data(
        tmp_path / "data", ratings=[(1, 1, 7, 5.0, 9), (2, 1, 8, 3.0, None)]
    )


def test_passes_output_dir_to_job_that_writes_its_own_tables(spark, data_dir, tmp_path):
    cli.main(
        ["rating_quality_audit", "--data", data_dir, "--output", str(tmp_path / "out")]
    )
    failures = Store(spark, str(tmp_path / "out")).read("failures")
    assert_same_rows(
        failures, [(1, "unlisted_movie"), (2, "unlisted_movie"), (2, "missing_ts")]
    )


@pytest.mark.parametrize(
    "arguments", ["no_such_job", "movie_effect --set x=1", "movie_effect --set lam"]
)
def test_rejects_invalid_arguments_before_running_job(data_dir, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main([*arguments.split(), "--data", data_dir])
