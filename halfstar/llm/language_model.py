"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
No n-grams are pruned. Each order is stored as a :mod:`~halfstar.llm.hash_arrays` table. Up to a size
limit, every worker memory-maps the whole model and lookups need no shuffle. For larger models,
n-gram lookups are shuffled to the shards that hold them.

Lower orders use continuation counts: the number of *distinct* longer n-grams that extend an n-gram.
Orders are counted from highest to lowest, and each occurrence of a longer n-gram contributes the
reciprocal of its count. Every statistic is therefore a plain sum keyed by a single hash, and the
words themselves are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id

from halfstar.llm.corpus import isolate_columns, expand_struct
from halfstar.llm.hash_arrays import (
    PARTIAL_SUMS_SCHEMA,
    HashTable,
    Lookup,
    route_lookups,
    compute_partial_sums,
    write_table,
)
from halfstar.llm.words import (
    Words,
    make_translation_table,
    lengths_to_offsets,
    concat_ranges,
    ngram_hashes,
    struct_array,
    text_blocks,
)
from halfstar.storage import files
from halfstar.storage.scratch import (
    borrowed,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

LOWERCASE_TABLE = make_translation_table(lower=True)
START, END = 1, 2
MANIFEST = "model.json"
SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
# Bytes of text per block when counting or looking up n-grams.
TEXT_BLOCK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 16
# Maximum shards in a table that every worker memory-maps. At the default shard size, this covers 8 GiB of text.
MAX_MAPPED_SHARDS = 1024
# Counts from routed lookups are already materialized, so they are shuffled in several smaller passes.
WRITE_PASSES = 4

# Indices of the values stored per n-gram: its raw count, its continuation count (distinct preceding tokens), and the
# sums of the adjusted counts and discounts of all n-grams that have it as their context. The highest order stores only COUNT.
COUNT, ADJUSTED, TOTAL, DISCOUNTED = range(4)
# Discounts for adjusted counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]


@dataclass(frozen=True)
class NgramLevel:
    """The hash ``table`` for one n-gram order, with the aggregate statistics needed for smoothing.

    ``spectrum`` holds the counts of counts: ``spectrum[k - 1]`` is the number of n-grams with an
    adjusted count of ``k``, for ``k`` from 1 to 4. The last entry covers all higher counts.
    """

    table: HashTable
    occurrences: int
    adjusted_total: int
    spectrum: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """The Kneser-Ney discounts for adjusted counts of 0, 1, 2 and 3+."""
        n = [0, *self.spectrum]
        if all(n[1:5]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)

    def adjusted(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the adjusted counts and their discounts for the looked-up ``values``."""
        counts = _adjusted_counts(values)
        return counts, self.discounts[np.minimum(counts, 3).astype(np.intp)]


@dataclass(frozen=True)
class LanguageModel:
    """A persisted n-gram model with one level per order, starting with unigrams."""

    levels: list[NgramLevel]

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.levels[0].occurrences

    def score_texts(
        self, texts: pa.Array, lookups: Sequence[Lookup] = ()
    ) -> pa.StructArray:
        """Return a :data:`SCORES_SCHEMA` struct per text, using ``lookups`` (one per order) or else the memory-mapped tables."""
        lookups = lookups or [level.table.get for level in self.levels]
        tokens = TokenBlock(texts, len(self.levels))
        unigrams = self.levels[0]
        vocab_size = sum(unigrams.spectrum) + 1
        probs = np.full(len(tokens.predicted), 1 / vocab_size)
        context_total = unigrams.adjusted_total
        discount_mass = np.dot(unigrams.discounts[[1, 2, 3, 3, 3]], unigrams.spectrum)
        for length, (level, lookup) in enumerate(
            zip(self.levels, lookups, strict=True), 1
        ):
            values = lookup(tokens.ending_here(length))
            adjusted_counts, discounts = level.adjusted(values)
            np.divide(
                adjusted_counts - discounts + discount_mass * probs,
                context_total,
                out=probs,
                where=context_total > 0,
            )
            if length == 1:
                unigram_counts = values[COUNT].copy()
            if length < len(self.levels):
                context_total = np.roll(values[TOTAL], 1)
                discount_mass = np.roll(values[DISCOUNTED], 1)
        return struct_array(
            n_tokens=tokens.sums(1),
            n_known=tokens.sums(unigram_counts > 0),
            base_score=tokens.sums(
                np.log10((unigram_counts + 1) / (self.train_tokens + vocab_size))
            ),
            score=tokens.sums(np.log10(probs)),
        )


class TokenBlock:
    """A tokenized block of texts. Each text has a start token (used only as context), its words and an end token."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = Words.of(texts, LOWERCASE_TABLE)
        starts = lengths_to_offsets(words.counts + order + 1)[:-1] + order - 1
        self._padded = np.full(starts[-1] + words.counts[-1] + 2, START, np.uint64)
        self._padded[concat_ranges(starts + 1, words.counts)] = words.hashes()
        self._padded[starts + words.counts + 1] = END
        self._positions = concat_ranges(starts, words.counts + 2)
        self._firsts = lengths_to_offsets(words.counts + 2)[:-1]
        self.predicted = np.ones(len(self._positions), bool)
        self.predicted[self._firsts] = False

    def ending_here(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position. Texts are left-padded with start tokens."""
        return ngram_hashes(self._padded, length)[self._positions - (length - 1)]

    def sums(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values`` per text, over its words and end token."""
        return np.add.reduceat(np.where(self.predicted, values, 0), self._firsts)


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = 8 << 20,
    mapped_shards: int = MAX_MAPPED_SHARDS,
) -> LanguageModel:
    """Train a model by counting all n-grams in ``text``, with one pass over ``docs`` per order.

    Null texts are treated as empty and contribute only an end token. Rows are not deduplicated,
    and other columns are ignored. A model trained on no rows assigns probability 1 to every token.

    :param folder: a new output directory accessible to all executors; defaults to scratch space.
        Models on a mounted file system are memory-mapped, while other stores are read one shard at a time.
    :param shard_bytes: bytes of input text per table shard, which bounds memory use per task.
    :param mapped_shards: tables with more shards than this use shuffle-based lookups. Affects only
        the execution plan, not the result.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or new_scratch_path(spark, "language-model")
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    shards = max(math.ceil(total_bytes / shard_bytes), 1)
    levels = []

    def build_level(length: int, above: NgramLevel | None) -> NgramLevel:
        if above and shards > mapped_shards:
            partial_sums_df = _count_with_routed_lookups(texts, length, above)
            passes = WRITE_PASSES
        else:
            partial_sums_df = texts.mapInArrow(
                partial(_count_ngrams, length=length, above=above, shards=shards),
                PARTIAL_SUMS_SCHEMA,
            )
            passes = 1
        path = f"{folder}/{length}-grams"
        width = DISCOUNTED + 1 if above else 1
        table, totals = write_table(
            partial_sums_df,
            path,
            shards,
            width,
            _finalize_shard,
            whole_hashes=length == 1,
            passes=passes,
        )
        return NgramLevel(table, totals[0], totals[1], totals[2:])

    for length in range(order, 0, -1):
        with scratch_scope(spark):
            levels.insert(0, build_level(length, levels[0] if levels else None))
    model = LanguageModel(levels)
    files.write_text(spark, f"{folder}/{MANIFEST}", json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train_language_model` saved to ``folder``."""
    levels = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))["levels"]
    return LanguageModel(
        [
            NgramLevel(**{**level, "table": HashTable(**level["table"])})
            for level in levels
        ]
    )


@isolate_columns("text")
def score_documents(
    docs: DataFrame, model: LanguageModel, mapped_shards: int = MAX_MAPPED_SHARDS
) -> DataFrame:
    """Score every whole text, a null one as empty. Other odd rows and columns follow :mod:`halfstar.llm.corpus`.

    :param mapped_shards: as in :func:`train_language_model`.
    :return: ``docs`` with ``n_tokens``; ``n_known`` of them that were seen in training; the log10
        probability of the text under add-one unigrams, ``base_score``, and under the model,
        ``score``; and the model's ``perplexity`` per token.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.score_texts, text_blocks(batches, TEXT_BLOCK_BYTES))

    if model.levels[0].table.shards > mapped_shards:
        scored_df = _score_with_routed_lookups(_assign_blocks(docs), model)
    else:
        scored_df = expand_struct(docs, arrow_udf(score, SCORES_SCHEMA)("text"))
    return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _assign_blocks(docs: DataFrame) -> DataFrame:
    """Materialize ``docs`` with a unique ``row`` ID and hash it to a ``block``, so duplicates are spread out too."""
    indexed_df = docs.withColumn("row", monotonically_increasing_id())
    materialized_df, metrics = materialize_with_metrics(
        indexed_df, size=f"sum(coalesce(octet_length(text), 0L) + {ROW_OVERHEAD_BYTES})"
    )
    num_blocks = math.ceil((metrics["size"] or 1) / TEXT_BLOCK_BYTES)
    return materialized_df.withColumn(
        "block", expr(f"pmod(xxhash64(row), {num_blocks})")
    )


def _ngram_hashes(block: pa.Table, lengths: Sequence[int]) -> Iterator[np.ndarray]:
    return map(TokenBlock(block["text"], max(lengths)).ending_here, lengths)


def _score_with_routed_lookups(blocks_df: DataFrame, model: LanguageModel) -> DataFrame:
    def score(block: pa.Table, lookups: list[Lookup]) -> pa.Table:
        return pa.Table.from_struct_array(
            model.score_texts(block["text"], lookups)
        ).append_column("row", block["row"])

    tables = [level.table for level in model.levels]
    get_lookup_keys = partial(_ngram_hashes, lengths=range(1, len(tables) + 1))
    scores_df = route_lookups(
        blocks_df.select("block", "row", "text"),
        tables,
        get_lookup_keys,
        score,
        f"{SCORES_SCHEMA}, row bigint",
    )
    return blocks_df.join(scores_df, "row").drop("block", "row")


def _count_with_routed_lookups(
    texts: DataFrame, length: int, above: NgramLevel
) -> DataFrame:
    def count(block: pa.Table, lookups: list[Lookup]) -> pa.Table:
        return pa.Table.from_batches(
            _count_block(block["text"], length, above, above.table.shards, *lookups)
        )

    with borrowed(texts.sparkSession, partial(_assign_blocks, texts)) as blocks_df:
        return route_lookups(
            blocks_df,
            [above.table],
            partial(_ngram_hashes, lengths=[length + 1]),
            count,
            PARTIAL_SUMS_SCHEMA,
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    length: int,
    above: NgramLevel | None,
    shards: int,
) -> Iterator[pa.RecordBatch]:
    for texts in text_blocks((batch["text"] for batch in batches), TEXT_BLOCK_BYTES):
        yield from _count_block(texts, length, above, shards)


def _count_block(
    texts: pa.Array,
    length: int,
    above: NgramLevel | None,
    shards: int,
    lookup: Lookup | None = None,
) -> Iterator[pa.RecordBatch]:
    tokens = TokenBlock(texts, length + 1)
    columns = [tokens.predicted]
    if above:
        higher_order_values = (lookup or above.table.get)(
            tokens.ending_here(length + 1)
        )
        weights = tokens.predicted / np.maximum(higher_order_values[COUNT], 1)
        # Shift left: the n-gram ending at one position is the context of the longer n-gram ending at the next.
        columns += [
            weights,
            *(
                np.roll(weights * value, -1)
                for value in above.adjusted(higher_order_values)
            ),
        ]
    return compute_partial_sums(tokens.ending_here(length), columns, shards)


def _adjusted_counts(values: np.ndarray) -> np.ndarray:
    return values[ADJUSTED if len(values) > ADJUSTED else COUNT]


def _finalize_shard(sums: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Round away floating-point error in ``sums`` and return them with the shard's partial :class:`NgramLevel` totals."""
    values = np.vstack(
        [np.rint(sums[:DISCOUNTED]), sums[DISCOUNTED:].astype(np.float32)]
    )
    adjusted_counts = _adjusted_counts(values)
    counts_of_counts = np.bincount(
        np.minimum(adjusted_counts, 5).astype(np.intp), minlength=6
    )[1:]
    return values, [
        int(values[COUNT].sum()),
        int(adjusted_counts.sum()),
        *counts_of_counts.tolist(),
    ]
