"""Bucketed Parquet tables, which avoid a shuffle in joins and aggregations on the bucket keys.

Spark reads bucketing metadata only from its catalog, so the directory is temporarily registered as an
external table while it is being written or opened. Dropping that table does not delete any files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.storage import files


@dataclass(frozen=True)
class BucketSpec:
    """Layout that hashes rows by ``keys`` into ``count`` buckets and sorts each bucket by the same keys."""

    keys: Sequence[str]
    count: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory, with one file per bucket."""
        self.write_in_place(df.repartition(self.count, *self.keys), path)

    def write_in_place(self, partitioned_df: DataFrame, path: str) -> None:
        """Like :meth:`write`, but skip the repartition. The input must already have one partition per bucket."""
        spark = partitioned_df.sparkSession
        writer = partitioned_df.write.bucketBy(self.count, *self.keys).sortBy(
            *self.keys
        )
        with _temp_catalog_table(spark) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=files.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a directory written with this spec, or all directories matching a glob, as one bucketed table."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        keys = ", ".join(self.keys)
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.count} BUCKETS"
        )
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"halfstar_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
