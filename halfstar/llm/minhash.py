"""Shingling, MinHash signatures and candidate pair pruning for near-duplicate detection.

Pruning uses the BayesLSH-Lite sequential test (Satuluri and Parthasarathy, VLDB 2012): signatures are compared
in batches, and a pair is pruned once its posterior probability of meeting the similarity threshold is negligible.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from halfstar.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    make_translation_table,
    change_mask,
    mix,
    ngram_hashes,
    text_blocks,
)

LOWERCASE_TABLE = make_translation_table(lower=True)
BAND_HASHES = 6
BANDS_PER_BATCH = 8
# Hash shingles in chunks of this size so the hash matrix fits in the CPU cache.
SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    :param shingle_words: number of words per shingle. A shorter text is treated as a single shingle.
    :param min_percent: minimum Jaccard similarity, in percent, for two texts to be near duplicates.
    :param miss: maximum probability that a pair exactly at the threshold shares no LSH band. Also the
        posterior match probability below which a candidate pair is pruned.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.min_percent < 100 and 0 < self.miss < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that keeps the false negative rate within ``miss``."""
        return math.ceil(
            math.log(self.miss) / math.log1p(-((self.min_percent / 100) ** BAND_HASHES))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        sets = []
        for block in text_blocks([texts]):
            words = Words.of(block, LOWERCASE_TABLE)
            hashes = words.hashes()
            shingles = ngram_hashes(hashes, self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.shingle_words:
                    sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
                else:
                    sorted_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    sets.append(sorted_shingles[change_mask(sorted_shingles)])
        return sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set, with the minimum under each permutation hashed to one byte."""
        multipliers = (
            mix(
                np.arange(1, self.bands * BAND_HASHES + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                odd_hashes = (
                    shingles[start : start + SHINGLES_PER_STEP, None].astype(np.uint32)
                    | 1
                )
                np.minimum(row, (odd_hashes * multipliers).min(axis=0), out=row)
        return mix(min_hashes.astype(np.uint64)).astype(np.uint8)

    def least_matches(self) -> dict[int, int]:
        """Map the number of hashes compared after each batch to the minimum matches needed to avoid pruning.

        Under a uniform prior, the probability that the similarity is at least ``t`` after ``m`` matches
        in ``n`` hashes equals the binomial probability of at most ``m`` successes in ``n + 1`` trials
        at rate ``t``. Byte collisions only make the test more conservative.
        """
        threshold = self.min_percent / 100
        num_hashes = self.bands * BAND_HASHES
        batch_size = BANDS_PER_BATCH * BAND_HASHES

        def compute_min_matches(num_compared: int) -> int:
            trials = num_compared + 1
            binomial_pmf = (
                math.exp(
                    math.log(math.comb(trials, k))
                    + k * math.log(threshold)
                    + (trials - k) * math.log1p(-threshold)
                )
                for k in range(num_compared)
            )
            return sum(posterior < self.miss for posterior in accumulate(binomial_pmf))

        return {
            num_compared: compute_min_matches(num_compared)
            for num_compared in [*range(batch_size, num_hashes, batch_size), num_hashes]
        }

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        intersection_size = (
            len(left)
            + len(right)
            - np.count_nonzero(change_mask(np.sort(np.concatenate([left, right]))))
        )
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    bands: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices in ``left`` and ``right`` that pass the sequential test.

    ``bands`` gives the LSH band in which each row became a candidate. Pairs that also collide in an
    earlier band are dropped, so each pair is handled only by its first matching band.
    """
    matches, start = np.zeros(len(left), np.int64), 0
    for end, required_matches in min_matches.items():
        if not len(left):
            break
        is_match = signatures[left, start:end] == signatures[right, start:end]
        matches += np.count_nonzero(is_match, axis=1)
        is_earlier_band = (
            np.arange(start, end, BAND_HASHES) < BAND_HASHES * bands[left, None]
        )
        has_earlier_collision = (
            is_match.reshape(len(left), -1, BAND_HASHES).all(axis=2) & is_earlier_band
        ).any(axis=1)
        keep_mask = (matches >= required_matches) & ~has_earlier_collision
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = end
    return left, right
