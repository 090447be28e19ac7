"""Select documents that resemble a target corpus using importance resampling (Xie et al., NeurIPS 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from halfstar.functions.expressions import named_exprs
from halfstar.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_text_hash,
    isolate_columns,
)
from halfstar.llm.words import Words, make_translation_table, row_blocks, ngram_hashes
from halfstar.operators.ranking import with_running_totals
from halfstar.storage.scratch import materialize_with_metrics

LOWERCASE_TABLE = make_translation_table(lower=True)
NGRAM_LENGTHS = (1, 2)
UNIFORM_BITS = 52


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weights(self, texts: pa.Array, example_words: int | None) -> np.ndarray:
        """Return each text's log importance weight, or negative infinity if it has no words."""
        words = Words.of(texts, LOWERCASE_TABLE)
        weights = np.zeros(len(texts))
        for length, bucket_ids in _hash_ngram_features(words, len(self.log_ratios)):
            text_indices = np.repeat(
                np.arange(len(texts)), np.maximum(words.counts - length + 1, 0)
            )
            weights += np.bincount(
                text_indices, self.log_ratios[bucket_ids], len(texts)
            )
        if example_words:
            weights *= example_words / np.maximum(words.counts, example_words)
        return np.where(words.counts > 0, weights, -np.inf)


def fit_importance(
    target: DataFrame, raw: DataFrame, buckets: int = 1 << 18, smoothing: float = 0.01
) -> ImportanceModel:
    """Fit a model to the n-gram counts of ``text`` in both tables. Nulls are skipped; duplicate rows all count.

    :param buckets: number of hash buckets, which fixes the model size regardless of corpus size.
    :param smoothing: fraction of the probability mass that is spread uniformly over the buckets. A
        table with no words gets a uniform distribution.
    """

    def estimate_log_probs(docs: DataFrame) -> np.ndarray:
        partials = docs.select("text").mapInArrow(
            partial(_count_features, buckets=buckets), "bucket bigint, n bigint"
        )
        totals = partials.groupBy("bucket").agg(*named_exprs(n="sum(n)")).toArrow()
        counts = np.zeros(buckets)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        probs = counts / counts.sum() if counts.any() else np.full(buckets, 1 / buckets)
        return np.log((1 - smoothing) * probs + smoothing / buckets)

    return ImportanceModel(estimate_log_probs(target) - estimate_log_probs(raw))


@isolate_columns("doc_id", "text")
def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    seed: int = 0,
    example_words: int | None = None,
) -> DataFrame:
    """Sample a ``share`` of the documents by importance weight, rounding to the nearest document count.

    The noise depends only on ``seed`` and the document, so the result is deterministic across retries
    and repartitioning. Null and empty texts have zero weight and are never sampled, and long texts are
    not truncated. Ties are broken by ascending ``doc_id``, nulls first. Duplicate rows count as one
    document and get the same result. See :mod:`halfstar.llm.corpus` for other row and column edge cases.

    :param example_words: if set, the log weights of longer texts are normalized to this many words.
        This reduces length bias, but sampling no longer follows the exact probability ratio.
    :return: ``docs`` with ``log_weight``, the 1-based sampling ``rank``, and ``kept`` for sampled documents.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share must lie between 0 and 1")

    def compute_log_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            weights = model.log_weights(block["text"], example_words)
            yield block.select(DOCUMENT_KEY).append_column(
                "log_weight", pa.array(weights)
            )

    texts = with_text_hash(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "text_hash", "text"
    )
    weighted = texts.mapInArrow(
        compute_log_weights, "doc_id bigint, text_hash bigint, log_weight double"
    ).dropDuplicates(DOCUMENT_KEY)
    hash_bits = f"shiftrightunsigned(xxhash64(doc_id, text_hash, {int(seed)}L), {64 - UNIFORM_BITS})"
    perturbed = weighted.withColumn(
        "draw",
        expr(f"log_weight - ln(-ln(({hash_bits} + 0.5D) / {1 << UNIFORM_BITS}L))"),
    )
    perturbed, metrics = materialize_with_metrics(perturbed, documents="count(*)")
    ranked = with_running_totals(perturbed, [desc("draw"), *DOCUMENT_KEY], rank="1")
    is_sampled = expr(
        f"rank <= {round(share * metrics['documents'])} AND log_weight > double('-Infinity')"
    )
    return (
        join_by_document(with_text_hash(docs), ranked)
        .withColumn("kept", is_sampled)
        .drop("text_hash", "draw")
    )


def _hash_ngram_features(
    words: Words, buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    hashes = words.hashes()
    for length in NGRAM_LENGTHS:
        ngrams = ngram_hashes(hashes, length)[words.run_starts(length)]
        yield length, ((ngrams >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _count_features(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for block in row_blocks(batches):
        for _, bucket_ids in _hash_ngram_features(
            Words.of(block["text"], LOWERCASE_TABLE), buckets
        ):
            np.add.at(counts, bucket_ids, 1)
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})
