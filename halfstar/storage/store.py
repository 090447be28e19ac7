"""Versioned storage for job output.

Each write goes to a new directory, ``<root>/<name>/v<number>-<attempt>``, and is committed by adding
its manifest. Readers use the highest committed version. A rerun therefore replaces a result
atomically, an interrupted write leaves the previous result readable, and nothing is ever overwritten.
Versions from 100 onward are grouped in nested ``from-<number>`` directories, so finding the latest needs only small listings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.storage import files
from halfstar.storage.bucketed import BucketSpec
from halfstar.storage.scratch import new_scratch_path, scratch_scope

VERSION_OR_GROUP_PATTERN = re.compile(
    r"v(?P<number>[0-9]+)-[0-9a-f]+|from-(?P<shelf>[0-9]+)"
)
VERSION_GROUP_SIZES = (100, 100**2, 100**3)
MANIFEST_FILE = "_manifest.json"
SETTINGS_FILE = "_settings.json"
ROWS = "rows"


@dataclass(frozen=True)
class Version:
    """One committed write: a set of related Parquet tables and their metadata."""

    spark: SparkSession
    number: int
    path: str

    @cached_property
    def _manifest(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, f"{self.path}/{MANIFEST_FILE}"))

    @property
    def folder(self) -> str:
        """The name of this version's directory."""
        return self.path.rpartition("/")[2]

    @property
    def abandoned(self) -> list[str]:
        """The directory names of all earlier write attempts that were never committed."""
        return self._manifest["abandoned"]

    @property
    def info(self) -> dict[str, Any]:
        """The metadata published with the tables."""
        return self._manifest["info"]

    def schema(self, part: str = ROWS) -> StructType:
        """Return the schema of the table named ``part``."""
        return StructType.fromJson(self._manifest["schemas"][part])

    def table(self, part: str = ROWS) -> DataFrame:
        """Read the table named ``part``."""
        return self.spark.read.schema(self.schema(part)).parquet(f"{self.path}/{part}")


class Store:
    """Stores named, versioned results under ``root``, or by default in application-scoped scratch space.

    Supports any number of concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def newest_first(self, name: str) -> Iterator[Version]:
        """Iterate over a result's committed versions, newest first, checking for manifests lazily."""
        return (
            attempt
            for attempt in self._attempts(name)
            if files.exists(self.spark, f"{attempt.path}/{MANIFEST_FILE}")
        )

    def versions(self, name: str) -> list[Version]:
        """Return all committed versions of a result, oldest first. Only the latest manifest is read."""
        latest = next(self.newest_first(name), None)
        if latest is None:
            return []
        earlier_attempts = (
            attempt
            for attempt in reversed([*self._attempts(name)])
            if attempt.number < latest.number
        )
        return [
            *(
                attempt
                for attempt in earlier_attempts
                if attempt.folder not in latest.abandoned
            ),
            latest,
        ]

    def has(self, name: str) -> bool:
        """Return whether a result has a committed version."""
        return any(self.newest_first(name))

    def latest(self, name: str) -> Version:
        """Return the latest committed version of a result."""
        version = next(self.newest_first(name), None)
        if version is None:
            raise FileNotFoundError(f"{self.root} holds no complete version of {name}")
        return version

    def publish(
        self,
        name: str,
        tables: Mapping[str, DataFrame],
        info: Mapping[str, Any] | None = None,
        *,
        number: int | None = None,
        partition_by: str | None = None,
        bucketing: Mapping[str, BucketSpec] | None = None,
    ) -> Version:
        """Atomically commit ``tables`` and ``info`` as the next version of a result.

        If ``number`` is given and that version exists, nothing is written. Using the micro-batch ID as
        the version number therefore makes replays idempotent. The tables named in ``bucketing`` are bucketed.
        """
        latest = next(self.newest_first(name), None)
        next_number = latest.number + 1 if latest else 0
        number = next_number if number is None else number
        if number < next_number:
            existing = next(
                (
                    version
                    for version in self.newest_first(name)
                    if version.number <= number
                ),
                None,
            )
            if existing is None or existing.number != number:
                raise ValueError(
                    f"{name} has reached version {latest.number}, so {number} cannot be added"
                )
            return existing
        recent_attempts = takewhile(
            lambda attempt: attempt.number >= next_number - 1, self._attempts(name)
        )
        uncommitted = (attempt for attempt in recent_attempts if attempt != latest)
        abandoned = sorted(
            {
                *(latest.abandoned if latest else []),
                *(attempt.folder for attempt in uncommitted),
            }
        )

        group_dirs = (
            f"from-{start:06d}"
            for start in sorted(
                {number - number % size for size in VERSION_GROUP_SIZES} - {0}
            )
        )
        path = "/".join(
            [self.root, name, *group_dirs, f"v{number:06d}-{uuid4().hex[:8]}"]
        )

        def write_table(part: str) -> None:
            if bucketing and part in bucketing:
                bucketing[part].write(tables[part], f"{path}/{part}")
            else:
                tables[part].write.parquet(f"{path}/{part}", partitionBy=partition_by)

        run_concurrently(self.spark, write_table, tables)
        schemas = {part: table.schema.jsonValue() for part, table in tables.items()}
        manifest = {
            "info": dict(info or {}),
            "schemas": schemas,
            "abandoned": abandoned,
        }
        files.write_text(self.spark, f"{path}/{MANIFEST_FILE}", json.dumps(manifest))
        return Version(self.spark, number, path)

    def write(
        self,
        name: str,
        table: DataFrame,
        *,
        number: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Publish a single table and read it back."""
        return self.publish(
            name, {ROWS: table}, number=number, partition_by=partition_by
        ).table()

    def read(self, name: str, part: str = ROWS) -> DataFrame:
        """Read the latest version of a table."""
        return self.latest(name).table(part)

    def read_all(self, name: str, schema: str, part: str = ROWS) -> DataFrame:
        """Read the union of all versions, for append-only results."""
        paths = [f"{version.path}/{part}" for version in self.versions(name)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        *,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Return a stored table, building and publishing it first if it has no committed version."""
        if self.has(name):
            return self.read(name)
        with scratch_scope(self.spark):
            return self.write(name, build(), partition_by=partition_by)

    def resume(self, **settings: Any) -> Store:
        """Save ``settings`` or validate them against the saved ones, so stages are never reused with different settings."""
        path = f"{self.root}/{SETTINGS_FILE}"
        settings_json = json.dumps(settings, sort_keys=True, default=str)
        if not files.exists(self.spark, path):
            files.write_text(self.spark, path, settings_json)
        elif (saved_json := files.read_text(self.spark, path)) != settings_json:
            raise ValueError(
                f"{self.root} holds a run with settings {saved_json}; use a new folder for {settings_json}"
            )
        return self

    def _attempts(self, name: str) -> Iterator[Version]:
        """Yield committed and uncommitted write attempts, newest first. Group directories are listed lazily."""
        matches = filter(
            None,
            map(
                VERSION_OR_GROUP_PATTERN.fullmatch,
                files.names_in(self.spark, f"{self.root}/{name}"),
            ),
        )
        for match in sorted(
            matches,
            key=lambda match: int(match["number"] or match["shelf"]),
            reverse=True,
        ):
            if match["shelf"]:
                yield from self._attempts(f"{name}/{match.string}")
            else:
                yield Version(
                    self.spark,
                    int(match["number"]),
                    f"{self.root}/{name}/{match.string}",
                )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. The optimizer knows its size, so it can eliminate joins with an empty one."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
