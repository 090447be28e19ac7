"""Shared test helpers for writing small datasets, creating DuckDB views and comparing results."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.shared_sql import BASE_CTES
from halfstar.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the named input table."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_dir / "0.parquet"
        )
    return str(folder)


def make_zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive in memory and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def read_ratings_pandas(data_dir: str, cte_name: str = "rated") -> pd.DataFrame:
    """Read the ratings within the valid scale, or the ``rated_probes`` CTE, with title, genres and year."""
    return (
        create_duckdb_views(data_dir)
        .sql(f"WITH {BASE_CTES} SELECT * FROM {cte_name}")
        .df()
    )


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def to_sorted_rows(result: DataFrame | pa.Table | Sequence[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted in an order that is robust to floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> tuple[list, list]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{round(value, 6) + 0.0:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Sequence[Sequence]
) -> None:
    """Assert that two results contain the same rows in any order, comparing doubles with a tolerance of 1e-9."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert (
            actual.schema.names == expected.schema.names
        ), f"{actual.schema.names} != {expected.schema.names}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
