"""The Spark session and the data folders that the tests share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from halfstar.session import ROWS_PER_TASK_KEY, create_session
from halfstar.storage import files
from tests.awkward import make_edge_case_tables
from tests.support import write_data

pytest_plugins = ["tests.side_by_side"]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session in a time zone far from UTC, which no result may depend on."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tiny jobs are over before the optimising compiler pays off, and need no checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = create_session("halfstar tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session in which small tables take the paths meant for huge ones: no broadcasts, and tiny tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(ROWS_PER_TASK_KEY, "20")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sessions(spark: SparkSession, cramped: SparkSession) -> dict[str, SparkSession]:
    """The sessions by name, for parametrised tests."""
    return {"roomy": spark, "cramped": cramped}


@pytest.fixture(scope="session")
def datasets(
    small_data: str, medium_data: str, awkward_data: str, empty_data: str
) -> dict[str, str]:
    """The data folders by name, for parametrised tests."""
    return {
        "small": small_data,
        "medium": medium_data,
        "awkward": awkward_data,
        "empty": empty_data,
    }


class Stopped(Exception):
    """Stands in for the loss of the whole application."""


@pytest.fixture(scope="session")
def despite_stops() -> Iterator[Callable[[Path, Callable[[], DataFrame]], DataFrame]]:
    """Rerun a job until it finishes, while every second write under a folder is stopped just before it counts."""
    write_text, writes_under = files.write_text, {}

    def unreliable(spark: SparkSession, path: str, text: str) -> None:
        if any(
            next(writes_under[folder]) % 2 == 0
            for folder in Path(path).parents
            if folder in writes_under
        ):
            raise Stopped
        write_text(spark, path, text)

    def run(folder: Path, job: Callable[[], DataFrame]) -> DataFrame:
        writes_under[folder] = count(1)
        for stops in range(50):
            try:
                result = job()
            except (Stopped, StreamingQueryException) as problem:
                assert Stopped.__name__ in f"{problem!r} {problem}"
            else:
                assert stops > 0
                return result
        pytest.fail("the job made no progress between stops")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", unreliable)
        yield run
