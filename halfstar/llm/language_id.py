"""Language identification with a bag-of-subwords classifier (Joulin et al., "Bag of Tricks", 2016).

Each text is represented by the mean embedding of its words' hashed byte n-grams and classified by a
linear softmax layer. The model is trained with stochastic gradient descent (SGD) on a size-bounded
sample. Part of the sample is held out to calibrate the probabilities used to reject predictions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, when

from halfstar.functions.expressions import double
from halfstar.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_text_hash,
    isolate_columns,
    expand_struct,
)
from halfstar.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    PUNCTUATION_AND_WHITESPACE,
    Words,
    make_translation_table,
    block_slices,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
    text_blocks,
)
from halfstar.operators.joins import lookup_join
from halfstar.operators.ranking import top_k
from halfstar.storage.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
LETTERS_TABLE = make_translation_table(
    PUNCTUATION_AND_WHITESPACE + b"0123456789", lower=True
)
# Subwords are byte n-grams of these lengths, taken from a word and its surrounding spaces.
SUBWORD_BYTES = (2, 3, 4)
PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"
# Words are deduplicated within each text block, then embedded in chunks of EMBEDDING_CHUNK_BYTES.
TEXT_BLOCK_BYTES = 4 << 20
EMBEDDING_CHUNK_BYTES = 1 << 16

SGD_BATCH_SIZE = 64
CALIBRATE_EVERY = 8
CALIBRATION_WORDS = (1, 2, 4, 8, 16, 32, 64)
SHARPNESS_GRID = list(product(2 ** np.arange(-6, 3, 0.25), (0.0, 0.25, 0.5, 0.75, 1.0)))


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training a language identifier.

    :param per_language: maximum number of documents randomly sampled per language.
    :param sample_bytes: total byte budget for the sample, split equally across languages.
        If none of a language's sampled texts fits, its shortest one is still included.
    :param example_words: maximum number of words per training example. Example lengths range from 1
        to this value, so the model also learns to classify short texts.
    :param min_score: minimum calibrated probability for a prediction to be accepted.
    """

    per_language: int = 1_000
    sample_bytes: int = 8 << 20
    buckets: int = 1 << 17
    dimensions: int = 16
    example_words: int = 12
    steps: int = 3_000
    learning_rate: float = 0.5
    min_score: float = 0.9
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier. Logits for a text with ``n`` subwords are scaled by ``sharpness * n ** growth``."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float
    sharpness: float = 1.0
    growth: float = 0.0

    def logits(self, words: Words, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each word span delimited by ``bounds``."""
        encoded_words = words.spelled().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy().astype(np.intp)
        # One column per distinct word: row 0 is its subword count, the rest is the sum of its subword embeddings.
        sums = [np.zeros((len(self.embeddings) + 1, 0), np.float32)]
        for chunk_slice in block_slices(
            encoded_words.dictionary, EMBEDDING_CHUNK_BYTES
        ):
            chunk_words = Words.of(encoded_words.dictionary[chunk_slice], LETTERS_TABLE)
            buckets, counts = _hash_subwords(
                chunk_words, slice(None), self.embeddings.shape[1]
            )
            sums.append(
                np.vstack(
                    [
                        counts.astype(np.float32),
                        _segment_sums(
                            self.embeddings, buckets, lengths_to_offsets(counts)
                        ),
                    ]
                )
            )
        totals = _segment_sums(np.hstack(sums), word_ids, bounds)
        return (totals[1:] / np.maximum(totals[0], 1)).T @ self.weights, totals[0]

    def chances(self, logits: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, with one column per language."""
        return _softmax(
            logits.astype(float)
            * (self.sharpness * subword_counts[:, None] ** self.growth)
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a :data:`PREDICTION_SCHEMA` struct per text. Texts with no letters must be passed as null."""
        words = Words.of(texts, LETTERS_TABLE)
        probs = self.chances(*self.logits(words, words.bounds))
        has_letters = np.asarray(texts.is_valid())
        can_predict = has_letters & (self.languages != [UNDETERMINED])
        scores = probs.max(axis=1) * can_predict
        languages = pc.if_else(
            can_predict,
            pa.array(self.languages).take(probs.argmax(axis=1)),
            UNDETERMINED,
        )
        return struct_array(
            lang_pred=languages,
            score=scores,
            accepted=can_predict & (scores >= self.min_score),
        )


def fit_language_identifier(
    docs: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text`` on a sample of whole documents, bounded by ``config``.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are sampled at most once.
    ``doc_id`` is used only for sampling. With no usable training data, the model always predicts ``und``.
    """
    sample = sample_training_data(docs, config)
    rng = np.random.default_rng(config.seed)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    model = LanguageIdentifier(
        languages,
        np.zeros((config.dimensions, config.buckets), np.float32),
        rng.normal(size=(config.dimensions, len(languages))).astype(np.float32),
        config.min_score,
    )
    is_holdout = sample["rank"].to_numpy() % CALIBRATE_EVERY == 0
    if len(sample):
        _run_sgd(
            model,
            Words.of(sample["text"].filter(~is_holdout), LETTERS_TABLE),
            labels[~is_holdout],
            config,
            rng,
        )
    if is_holdout.any():
        model = _calibrate(
            model,
            Words.of(sample["text"].filter(is_holdout), LETTERS_TABLE),
            labels[is_holdout],
        )
    return model


@isolate_columns("text")
def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict the language of each document from its full text, independently of other rows.

    Texts that are null, empty or contain no letters get ``und`` with a score of 0. Ties go to the
    language that sorts first. See :mod:`halfstar.llm.corpus` for other row and column edge cases.

    :return: ``docs`` with the most likely language ``lang_pred``, its calibrated probability
        ``score``, and ``accepted``, which is true if the score meets the model's ``min_score``.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.predict, text_blocks(batches, TEXT_BLOCK_BYTES))

    text_with_letters = when(col("text").rlike(LETTER_PATTERN), col("text"))
    return expand_struct(docs, arrow_udf(predict, PREDICTION_SCHEMA)(text_with_letters))


def sample_training_data(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample documents per language using only their keys and sizes, then join back to fetch the text."""
    is_usable = col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    labelled_df = with_text_hash(docs.select("doc_id", "text", "lang").where(is_usable))
    sample_key_sql = (
        f"xxhash64(doc_id, text_hash, {config.seed}) / {double(2**64)} + 0.5D AS ticket"
    )
    keys_df = materialize(
        labelled_df.selectExpr(
            *DOCUMENT_KEY, "lang", "octet_length(text) AS size", sample_key_sql
        ).distinct()
    )
    # Only the lowest sampling keys can be selected, so pre-filter to avoid ranking a whole language in one task.
    lang_counts_df = materialize(keys_df.groupBy("lang").count())
    candidates_df = lookup_join(keys_df, lang_counts_df, "lang").where(
        f"ticket * count <= {2 * config.per_language + 50}"
    )
    sampled = (
        top_k(candidates_df, ["lang"], ["ticket"], config.per_language)
        .toArrow()
        .sort_by(_ascending_sort_keys("rank", "lang"))
    )
    ranks = _select_within_budget(
        sampled["lang"].to_pylist(), sampled["size"].to_pylist(), config.sample_bytes
    )
    selected = (
        sampled.select([*DOCUMENT_KEY, "lang"])
        .append_column("rank", [ranks])
        .filter(ranks > 0)
    )
    selected_df = broadcast(docs.sparkSession.createDataFrame(selected))
    texts_df = join_by_document(
        labelled_df, selected_df, "inner", also=["lang"]
    ).dropDuplicates(["lang", "rank"])
    return (
        texts_df.select("lang", "rank", "text")
        .toArrow()
        .sort_by(_ascending_sort_keys("lang", "rank"))
    )


def _ascending_sort_keys(*columns: str) -> list[tuple[str, str]]:
    return [(column, "ascending") for column in columns]


def _select_within_budget(
    languages: list[str], sizes: list[int], budget: int
) -> np.ndarray:
    """Return each selected text's 1-based rank within its language, or 0 for texts that are not selected.

    Each language first fills an equal share of ``budget``. Any remainder is then available to all languages.
    """
    ranks = np.zeros(len(sizes), np.int64)
    text_counts = Counter()
    used_bytes = Counter()

    def add_to_sample(idx: int) -> None:
        text_counts[languages[idx]] += 1
        used_bytes[languages[idx]] += sizes[idx]
        ranks[idx] = text_counts[languages[idx]]

    language_budget = budget // max(len(set(languages)), 1)
    for idx, language in enumerate(languages):
        if used_bytes[language] + sizes[idx] <= language_budget:
            add_to_sample(idx)
    for idx in np.argsort(sizes, kind="stable"):
        if not text_counts[languages[idx]]:
            add_to_sample(idx)
    remaining_bytes = budget - used_bytes.total()
    for idx in np.flatnonzero(ranks == 0):
        if sizes[idx] <= remaining_bytes:
            add_to_sample(idx)
            remaining_bytes -= sizes[idx]
    return ranks


def _hash_subwords(
    words: Words, positions: np.ndarray | slice, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets of the words at ``positions``, in word order, and the subword count per word."""
    sizes = np.array(SUBWORD_BYTES)
    counts = np.maximum(
        (words.ends[positions] - words.starts[positions])[:, None] + 3 - sizes, 0
    )
    starts = concat_ranges(
        np.repeat(words.starts[positions] - 1, len(sizes)), counts.ravel()
    )
    masks = np.repeat(np.tile(LOW_BYTE_MASKS[sizes], len(counts)), counts.ravel())
    hashes = (
        np.ndarray(len(words.data) - 7, "<u8", words.data, strides=1)[starts] & masks
    ) * GOLDEN_RATIO_64
    return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), counts.sum(
        axis=1
    )


def _segment_sums(
    matrix: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum ``matrix[:, indices]`` over the segments delimited by ``offsets``, one row at a time to save memory."""
    sums = np.zeros((len(matrix), len(offsets) - 1), matrix.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    for row_sums, row in zip(sums, matrix, strict=True):
        row_sums[non_empty] = np.add.reduceat(row[indices], offsets[non_empty])
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _run_sgd(
    model: LanguageIdentifier,
    words: Words,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place by minimizing cross-entropy on random mini-batches, with linear learning rate decay.

    ``labels`` must be sorted. Languages are sampled uniformly, regardless of how many texts each has.
    """
    label_offsets = lengths_to_offsets(np.bincount(labels))
    for step in range(config.steps):
        language_ids = rng.integers(len(model.languages), size=SGD_BATCH_SIZE)
        text_ids = rng.integers(
            label_offsets[language_ids], label_offsets[language_ids + 1]
        )
        lengths = np.minimum(
            rng.integers(1, config.example_words + 1, len(text_ids)),
            words.counts[text_ids],
        )
        starts = words.bounds[text_ids] + rng.integers(
            words.counts[text_ids] - lengths + 1
        )
        buckets, counts = _hash_subwords(
            words, concat_ranges(starts, lengths), config.buckets
        )
        counts = np.add.reduceat(counts, lengths_to_offsets(lengths)[:-1])

        mean_embeddings = (
            _segment_sums(model.embeddings, buckets, lengths_to_offsets(counts))
            / counts
        )
        errors = _softmax(mean_embeddings.T @ model.weights)
        errors[np.arange(len(text_ids)), labels[text_ids]] -= 1
        errors *= config.learning_rate * (1 - step / config.steps)
        for row, update in zip(
            model.embeddings,
            (model.weights @ errors.T / counts).astype(np.float32),
            strict=True,
        ):
            np.subtract.at(row, buckets, np.repeat(update, counts))
        model.weights[:] -= mean_embeddings @ errors / len(text_ids)


def _calibrate(
    model: LanguageIdentifier, words: Words, labels: np.ndarray
) -> LanguageIdentifier:
    """Grid-search ``sharpness`` and ``growth`` by maximum likelihood on held-out spans of varying length."""
    split_points = np.minimum(
        words.bounds[:-1, None] + lengths_to_offsets(CALIBRATION_WORDS),
        words.bounds[1:, None],
    )
    bounds = np.union1d(split_points, words.bounds)
    logits, subword_counts = model.logits(words, bounds)
    span_labels = labels[words.owners(bounds[:-1])]

    def log_likelihood(candidate: LanguageIdentifier) -> float:
        return np.log(
            candidate.chances(logits, subword_counts)[
                np.arange(len(span_labels)), span_labels
            ]
            + 1e-6
        ).sum()

    return max(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in SHARPNESS_GRID
        ),
        key=log_likelihood,
    )
