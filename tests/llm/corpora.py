"""Small synthetic text corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.llm.corpus import SCHEMAS, WORD_PATTERN
from halfstar.storage.store import create_small_df

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "text_hash",
    "found_doc_id",
    "computed",
    "_salt",
    "start",
    "end",
    "label",
    "node",
    "row",
    "shard",
    "a.b`c",
]

Document = tuple[int | None, str | None]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        WORD_PATTERN, (text or "").translate(ASCII_LOWER if lower else {})
    )


def make_random_text(seed: int, length: int, vocab_size: int = 100_000) -> str:
    """Generate ``length`` random words. Texts with different seeds share no passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(spelled(rng.randrange(vocab_size)) for _ in range(length))


def spelled(number: int) -> str:
    """Encode a number as a word by mapping each digit to a letter."""
    return "".join("abcdéfghij"[int(digit)] for digit in str(number))


def make_edge_case_documents() -> list[Document]:
    """Return documents with null and duplicate IDs, duplicate rows, and null, blank, very large or non-Latin text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (None, make_random_text(9004, 60)),
        (None, make_random_text(9005, 60)),
        (None, None),
        (9006, make_random_text(9006, 70)),
        (9006, make_random_text(9006, 70)),
        (9007, make_random_text(9007, 50)),
        (9007, make_random_text(9008, 55)),
        (9009, "﻿Ωμέγα 漢字 かな 😀 x \x00 É é"),
        (9010, "x" * 70_000 + " " + "x" * 70_000 + "y"),
        (-(2**63), make_random_text(9011, 180_000)),
    ]


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with multiple partitions."""
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def write_corpus(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write the corpus tables to a directory as Parquet. Tables that are not given are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[dtype]
                for column, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(
    data_dir: str, name: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a table as tuples, defaulting to its first two columns."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet")).select(columns or [0, 1])
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_preserves_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame, output_col: str
) -> None:
    """Assert that columns clashing with internal names pass through without effect, and ``output_col`` is overwritten."""
    baseline_df = operator(df)
    actual_df = operator(
        df.select(
            "*",
            *(
                lit(name).alias(name)
                for name in [*CONFLICTING_COLUMNS, output_col.upper()]
            ),
        )
    )
    assert sorted(actual_df.columns) == sorted(
        [*baseline_df.columns, *CONFLICTING_COLUMNS]
    )
    actual_rows = [row.asDict() for row in actual_df.collect()]
    assert actual_rows and all(
        row.pop(name) == name for row in actual_rows for name in CONFLICTING_COLUMNS
    )
    assert sorted(map(repr, actual_rows)) == sorted(
        repr(row.asDict()) for row in baseline_df.collect()
    )
