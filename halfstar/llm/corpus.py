"""Document table schemas and the conventions shared by all corpus operators.

A document table has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Each input row produces one output row, so empty input yields empty output.
- A document is keyed by both its id and its text. Null or duplicate ids therefore never conflate
  different texts, and duplicate rows all get the same result.
- Other columns pass through unchanged, regardless of their names. An input column with the same name
  as an output column is overwritten.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    decode,
    encode,
    explode,
    lit,
    make_valid_utf8,
    substring,
    transform,
    xxhash64,
)

from halfstar.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOCUMENT_KEY = ["doc_id", "text_hash"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Operator = Callable[..., DataFrame]


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def isolate_columns(*columns: str) -> Callable[[Operator], Operator]:
    """Temporarily alias all columns except ``columns`` to avoid name collisions inside the decorated operator."""

    def decorator(operator: Operator) -> Operator:
        @wraps(operator)
        def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
            aliases = [
                name if name in columns else f"carried_{uuid4().hex}"
                for name in df.columns
            ]
            original_names = {
                alias: name
                for alias, name in zip(aliases, df.columns, strict=True)
                if alias != name
            }
            result_df = operator(df.toDF(*aliases), *args, **kwargs)
            output_names = {name.lower() for name in result_df.columns}
            result_df = result_df.drop(
                *(
                    alias
                    for alias, name in original_names.items()
                    if name.lower() in output_names
                )
            )
            return result_df.toDF(
                *(original_names.get(name, name) for name in result_df.columns)
            )

        return wrapper

    return decorator


def with_text_hash(docs: DataFrame) -> DataFrame:
    """Add the ``text_hash`` column required by :data:`DOCUMENT_KEY`."""
    return docs.withColumn("text_hash", xxhash64("text"))


def join_by_document(
    left_df: DataFrame, right_df: DataFrame, how: str = "left", also: Sequence[str] = ()
) -> DataFrame:
    """Join two tables on :data:`DOCUMENT_KEY` and the columns in ``also``, using null-safe equality.

    Identical texts with different ids have different keys, so only duplicate rows can create a hot key.
    Spark's adaptive skew join handling then splits it, as for any regular join.
    """
    key_aliases = {name: f"found_{name}" for name in [*DOCUMENT_KEY, *also]}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    The optimizer may otherwise inline a column's expression into a lambda, where it would be
    re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace a column for each field of an expensive struct, so that later filters do not re-evaluate it."""
    exploded_df = df.withColumn("computed", explode(array(struct)))
    field_names = exploded_df.schema["computed"].dataType.names
    return exploded_df.withColumns(
        {name: col("computed")[name] for name in field_names}
    ).drop("computed")


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each span's ``start`` and exclusive ``end``, in 0-based code points.

    ``substring`` scans a string from the start on every call, so spans are sliced from a fixed-width encoding.
    """

    def slice_span(utf32_bytes: Column, span: Column) -> Column:
        start = (4 * span["start"] + 1).cast("int")
        length = (4 * (span["end"] - span["start"])).cast("int")
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return decode(
            concat(lit(codecs.BOM_UTF32_BE), substring(utf32_bytes, start, length)),
            "UTF-32",
        )

    encoded = encode(make_valid_utf8(text), "UTF-32")
    return let(
        encoded,
        lambda utf32_bytes: transform(
            spans, lambda span: slice_span(utf32_bytes, span)
        ),
    )
