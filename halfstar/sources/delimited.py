"""Readers and parsers for headerless, unquoted text files delimited by ``::``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, size, split, when

from halfstar.functions.expressions import named_exprs
from halfstar.functions.fields import decimal_number, whole_number
from halfstar.functions.ratings import is_in_rating_range
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import with_running_totals
from halfstar.sources.tables import read_table, table_path
from halfstar.storage import files
from halfstar.storage.scratch import materialize

DELIMITER = "::"


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``line_id`` and ``line`` from the table ``name``, falling back to the text files in the directory ``name``."""
    if files.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name)
    return read_text_files(spark, f"{data_dir}/{name}")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id`` and ``line``, numbered from 1 in order of file name and position.

    Large files are read in parallel splits. Line ids are derived from cumulative per-split line counts,
    which avoids a global sort of the lines.
    """
    split_key = ["file", "start"]
    lines = materialize(
        spark.read.text(path).select(
            *named_exprs(
                line="value",
                file="_metadata.file_path",
                start="_metadata.file_block_start",
                serial="monotonically_increasing_id()",
            )
        )
    )
    split_stats = lines.groupBy(split_key).agg(
        *named_exprs(lines="count(*)", last_serial="max(serial)")
    )
    offsets = with_running_totals(split_stats, split_key, last_id="lines").selectExpr(
        *split_key, "last_id - last_serial AS shift"
    )
    return lookup_join(lines, materialize(offsets), split_key).selectExpr(
        "serial + shift AS line_id", "line"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each rating ``line``, adding ``user_id``, ``movie_id``, ``rating``, ``ts`` and ``status`` columns.

    Unparseable fields are null. ``status`` is ``ok`` or the first failed check:
    ``bad_shape`` (not four fields), ``bad_id``, ``bad_rating`` (unparseable or out of range), ``bad_ts``.
    """
    parsers = {
        "user_id": whole_number,
        "movie_id": whole_number,
        "rating": decimal_number,
        "ts": whole_number,
    }
    fields = col("_fields")
    has_valid_field_count = size(fields).eqNullSafe(len(parsers))
    parsed = lines.withColumn(
        "_fields", split("line", DELIMITER, len(parsers) + 1)
    ).withColumns(
        {
            name: parse(when(has_valid_field_count, fields[index]))
            for index, (name, parse) in enumerate(parsers.items())
        }
    )
    status = (
        when(~has_valid_field_count, "bad_shape")
        .when(isnull("user_id") | isnull("movie_id"), "bad_id")
        .when(~is_in_rating_range(), "bad_rating")
        .when(isnull("ts"), "bad_ts")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).drop("_fields")


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse each catalogue ``line``, adding ``movie_id``, ``title`` and ``genres`` columns.

    The line is split on its first two delimiters, and any others remain in ``genres``. Missing fields
    become empty strings and the text is not normalized. A null line produces three nulls.
    """
    fields = col("_fields")
    padded_fields = concat(split("line", DELIMITER, 3), lit(["", ""]))
    return (
        lines.withColumn("_fields", padded_fields)
        .withColumns(
            {
                "movie_id": whole_number(fields[0]),
                "title": fields[1],
                "genres": fields[2],
            }
        )
        .drop("_fields")
    )
