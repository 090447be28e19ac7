"""Readers for the text members of zip archives.

Zip members are not splittable, so each member is read by a single task. That task only decompresses
the text and emits it in bounded chunks, which Spark rebalances across the cluster before they are
split into lines and parsed. This prevents a very large archive from causing task skew.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, split, xxhash64

from halfstar.functions.expressions import named_exprs
from halfstar.operators.joins import lookup_join
from halfstar.sources.tables import read_table, table_path
from halfstar.sources.zips import (
    ARROW_CHUNK_SCHEMA,
    CHUNK_SCHEMA,
    TASK_BYTES,
    ZipMembers,
    to_record_batches,
    read_member_chunks,
)
from halfstar.storage import files
from halfstar.storage.scratch import materialize

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
# Config key for the maximum size of a zip file that is loaded whole. Larger files use range reads.
WHOLE_ZIP_BYTES_KEY = "spark.halfstar.wholeZipBytes"


def resolve_archives_path(
    spark: SparkSession, data_dir: str, name: str = "rating_archives"
) -> str:
    """Return the path of the table ``name`` if it exists, otherwise the path of the directory ``name``."""
    return (
        table_path(data_dir, name)
        if files.exists(spark, table_path(data_dir, name))
        else f"{data_dir}/{name}"
    )


def read_archives(
    spark: SparkSession, data_dir: str, name: str = "rating_archives"
) -> DataFrame:
    """Read archives from the table ``name``, falling back to the zip files in the directory ``name``."""
    path = resolve_archives_path(spark, data_dir, name)
    return (
        read_table(spark, data_dir, name)
        if path == table_path(data_dir, name)
        else read_zip_files(spark, path)
    )


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """List a directory of zip files as ``archive_id`` and ``file_name``, loading ``content`` for small files.

    Large files instead have their path, length and modification time in ``file``. The id is a hash of
    the file name, so it is stable when other files are added.
    """
    zip_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(path)
    )
    is_small = col("length") <= int(
        spark.conf.get(WHOLE_ZIP_BYTES_KEY, str(TASK_BYTES))
    )
    id_columns = named_exprs(
        archive_id="xxhash64(substring_index(path, '/', -1))",
        file_name="substring_index(path, '/', -1)",
    )
    large_files = zip_files.where(~is_small).select(
        *id_columns, *named_exprs(file="struct(path, length, modificationTime)")
    )
    return (
        zip_files.where(is_small)
        .select(*id_columns, "content")
        .unionByName(large_files, allowMissingColumns=True)
    )


def checksum(archives: DataFrame, members: Sequence[str]) -> Column:
    """Return a hash of each archive's content or file metadata, combined with the requested member names."""
    return xxhash64(
        *(name for name in ("content", "file") if name in archives.columns),
        lit(list(members)),
    )


def unzip(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Decompress the given members of every archive into chunks of complete lines.

    Each row has either ``text``, starting at line number ``first_line``, or an error code in ``problem``:
    ``no_content`` or ``not_a_complete_zip`` for an archive, ``missing_member`` for a single member.
    Corruption may only be detected at the end of a member, so an archive can emit text before its error.
    """
    if "file" not in archives.columns:
        return _unzip_contents(archives, members).hint("rebalance")
    chunks = _unzip_contents(archives.where("file IS NULL"), members)
    # Safe to collect: these paths are a subset of the file listing that Spark already holds on the driver.
    if paths := [
        path
        for (path,) in archives.where("file IS NOT NULL").select("file.path").collect()
    ]:
        file_chunks = _unzip_files(archives.sparkSession, paths, members)
        chunks = chunks.unionByName(
            file_chunks.withColumn("archive_id", xxhash64("file_name"))
        )
    return chunks.hint("rebalance")


def read_zip_lines(spark: SparkSession, path: str, members: Sequence[str]) -> DataFrame:
    """Read members of a zip file, or a directory of zip files, as ``file_name``, ``member``, ``line_no`` and ``line``.

    Files can be of any size, since no task loads a whole file into memory. Corrupt files produce no lines.
    """
    chunks = materialize(_unzip_files(spark, [path], members).hint("rebalance"))
    return explode_chunk_lines(
        chunks.withColumnRenamed("file_name", "archive_id")
    ).withColumnRenamed("archive_id", "file_name")


def explode_chunk_lines(
    chunks: DataFrame, fatal: str = "problem = 'not_a_complete_zip'"
) -> DataFrame:
    """Explode the materialized output of :func:`unzip` into ``archive_id``, ``member``, ``line_no`` and ``line``.

    Archives with an error that matches the SQL predicate ``fatal`` are excluded.
    """
    valid_chunks = lookup_join(
        chunks, chunks.where(fatal).select("archive_id"), "archive_id", "left_anti"
    )
    lines = valid_chunks.select(
        "archive_id", "member", "first_line", posexplode(split("text", "\n"))
    )
    return lines.selectExpr(
        "archive_id", "member", "first_line + pos AS line_no", "col AS line"
    )


def get_unzip_errors(chunks: DataFrame) -> DataFrame:
    """Return the distinct errors from :func:`unzip` as ``archive_id``, ``file_name``, ``member`` and ``reason``."""
    errors = chunks.where("problem IS NOT NULL")
    return errors.selectExpr(
        "archive_id", "file_name", "member", "problem AS reason"
    ).distinct()


def _unzip_files(
    spark: SparkSession, paths: list[str], members: Sequence[str]
) -> DataFrame:
    spark.dataSource.register(ZipMembers)
    return (
        spark.read.format(ZipMembers.name())
        .option("members", json.dumps(list(members)))
        .load(paths)
    )


def _unzip_contents(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    def iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive_id, file_name, content in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            id_fields = {
                "archive_id": archive_id.as_py(),
                "file_name": file_name.as_py(),
            }
            if content.is_valid:
                yield from (
                    id_fields | row
                    for row in read_member_chunks(io.BytesIO(content.as_py()), members)
                )
            else:
                yield id_fields | {"problem": "no_content"}

    schema = ARROW_CHUNK_SCHEMA.insert(0, pa.field("archive_id", pa.int64()))
    contents = archives.select("archive_id", "file_name", "content")
    return contents.mapInArrow(
        lambda batches: to_record_batches(iter_chunk_rows(batches), schema),
        f"archive_id bigint, {CHUNK_SCHEMA}",
    )
