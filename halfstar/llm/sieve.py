"""Filter documents by key without shuffling their text.

A semi or anti join against keys too large to broadcast would shuffle every text just to test membership.
Instead, only the keys are joined, along with each row's position in its Parquet file. Matching positions
are written to shared storage, and the task that later scans a file reads only that file's position lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, shiftright, xxhash64

from halfstar.llm.arrow_files import create_directory, open_arrays, write_arrays
from halfstar.operators.joins import fits_broadcast, lookup_join
from halfstar.storage.scratch import materialize, new_scratch_path, scratch_scope

# Each position list covers one section of a file, with at most 2**SECTION_BITS rows.
SECTION_BITS = 20


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi", *, null_safe: bool = False
) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows that match a row of ``keys`` on all key columns.

    The result is the same as a regular join: duplicate rows are kept or dropped together, duplicate keys
    count once, and either table may be empty. Text is not shuffled if the keys can be broadcast, or if
    ``rows`` is a Parquet scan with only filters and projections. Otherwise a shuffle join is used.

    :param null_safe: whether null keys match each other.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a sieve cannot be a {how} join")
    if fits_broadcast(keys) or (location_cols := _row_location(rows)) is None:
        return lookup_join(rows, keys, keys.columns, how, null_safe=null_safe)
    spark = rows.sparkSession
    positions_dir = create_directory(spark, new_scratch_path(spark, "positions"))

    def write_positions(
        group_key: tuple[pa.Scalar, ...], matches: pa.Table
    ) -> pa.Table:
        positions = np.sort(matches["_position"].drop_null().to_numpy())
        write_arrays(
            f"{positions_dir}/{group_key[0].as_py()}.arrow", {"positions": positions}
        )
        return pa.table({"listed": [len(positions)]})

    def has_match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sections, positions in (map(np.asarray, batch) for batch in batches):
            found = np.zeros(len(positions), bool)
            for section in np.unique(sections).tolist():
                matched = open_arrays(f"{positions_dir}/{section}.arrow")[
                    "positions"
                ].to_numpy()
                mask = sections == section
                found[mask] = matched.searchsorted(
                    positions[mask], "right"
                ) > matched.searchsorted(positions[mask])
            yield pa.array(found)

    with scratch_scope(spark):
        key_locations = materialize(rows.select(*keys.columns, *location_cols))
        matches = lookup_join(
            key_locations, keys, keys.columns, "left_semi", null_safe=null_safe
        ).drop(*keys.columns)
        # Write a list for every section, even if empty, so a missing file is an error rather than "no matches".
        all_sections = key_locations.select("_section").distinct()
        materialize(
            matches.unionByName(all_sections, True)
            .groupBy("_section")
            .applyInArrow(write_positions, "listed bigint")
        )
    is_match = arrow_udf(has_match, "boolean")(*location_cols)
    return rows.where(is_match if how == "left_semi" else ~is_match)


def _row_location(rows: DataFrame) -> list[Column] | None:
    """Return the ``_section`` and ``_position`` columns, or None unless each row maps to one Parquet row."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return None
    if "row_index" not in rows.select(metadata).schema[0].dataType.names:
        return None
    section = xxhash64(
        metadata["file_path"], shiftright(metadata["row_index"], SECTION_BITS)
    )
    return [section.alias("_section"), metadata["row_index"].alias("_position")]
