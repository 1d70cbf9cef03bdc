"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs by signature.

The pruning implements BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search".
"""

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
    offsets_to_run_ids,
)
from ledgerlens.llm.words import NOT_SPACE, split_words, window_hashes

SIGNATURE_VALUES = 256
_VALUES_PER_STEP = 32
_BAND_MISS_PROBABILITY = 1e-5
_COLUMNS_PER_PRODUCT = 4096
_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_VALUES + 1)).astype(np.uint32) | 1


class Shingles:
    """Shingles of ``width`` lower-cased words per text. A shorter text has one shingle, or none if it has no words."""

    def __init__(self, texts: pa.Array, width: int):
        self._width = width
        self._words = split_words(pc.utf8_lower(texts), NOT_SPACE)
        word_counts = self._words.counts
        self._padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        self.counts = np.maximum(word_counts + self._padding - width + 1, 0)
        self.bounds = lengths_to_offsets(self.counts)
        self._firsts = concat_ranges(
            lengths_to_offsets(word_counts + self._padding)[:-1], self.counts
        )

    def hashes(self) -> np.ndarray:
        return window_hashes(self._padded(self._words.hashes()), self._width)[
            self._firsts
        ]

    def overlaps(self) -> np.ndarray:
        """Count the distinct shingles shared by each pair of texts, comparing actual words rather than hashes."""
        num_texts = len(self.counts)
        flat_indices = np.sort(
            self._numbers() * num_texts + offsets_to_run_ids(self.bounds)
        )
        shingle_ids, rows = np.divmod(
            flat_indices[find_run_offsets(flat_indices)[:-1]], num_texts
        )
        doc_freqs = np.diff(find_run_offsets(shingle_ids))
        set_sizes = np.bincount(rows, minlength=num_texts)
        rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
        offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
        overlap_counts = np.zeros((num_texts, num_texts))
        for start in range(0, len(offsets) - 1, _COLUMNS_PER_PRODUCT):
            chunk_offsets = offsets[start : start + _COLUMNS_PER_PRODUCT + 1]
            incidence = np.zeros((num_texts, len(chunk_offsets) - 1), np.float32)
            incidence[
                rows[chunk_offsets[0] : chunk_offsets[-1]],
                offsets_to_run_ids(chunk_offsets),
            ] = 1
            overlap_counts += incidence @ incidence.T
        np.fill_diagonal(overlap_counts, set_sizes)
        return overlap_counts

    def _numbers(self) -> np.ndarray:
        word_ids = self._padded(
            self._words.strings().dictionary_encode().indices.to_numpy() + np.int64(1)
        )
        shingle_ids = word_ids[self._firsts]
        for position in range(1, self._width):
            extended_ids = pa.array(
                shingle_ids * (len(word_ids) + 1) + word_ids[self._firsts + position]
            )
            shingle_ids = (
                extended_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return shingle_ids

    def _padded(self, word_values: np.ndarray) -> np.ndarray:
        return np.insert(
            word_values, np.repeat(self._words.bounds[1:], self._padding), 0
        )


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signature row per text: its minimum shingle hash under each permutation, hashed to one byte."""
    has_shingles = np.diff(offsets) > 0
    hashes32 = hashes.astype(np.uint32)
    minima = np.zeros((SIGNATURE_VALUES, len(has_shingles)), np.uint32)
    starts = offsets[:-1][has_shingles]
    permuted = np.empty_like(hashes32)
    for row, multiplier in zip(minima, _PERMUTATIONS):
        row[has_shingles] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(mix64(minima).T, np.uint8)


def choose_band_width(threshold: float) -> int:
    """Return the largest LSH band width that meets the target miss probability at ``threshold``, or 1 if none does."""
    widths = range(1, _VALUES_PER_STEP + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (SIGNATURE_VALUES // width)
        <= _BAND_MISS_PROBABILITY
    ]
    return max(valid_widths, default=1)


class BayesianFilter:
    """Compares signatures incrementally, and prunes a pair as soon as it is unlikely to be similar.

    With a uniform prior, the posterior match rate after ``m`` matches in ``n`` values is Beta(m + 1, n - m + 1). A
    pair is pruned once the probability that it reaches the rate implied by ``threshold`` is below ``tolerance``.
    """

    def __init__(self, threshold: float, tolerance: float):
        # Different minima collide on the same byte with probability 1/256.
        match_rate = threshold + (1 - threshold) / 256
        self.fewest_matches = {
            num_compared: bisect_left(
                _posterior_tail_probabilities(match_rate, num_compared), tolerance
            )
            for num_compared in range(
                _VALUES_PER_STEP, SIGNATURE_VALUES + 1, _VALUES_PER_STEP
            )
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices that pass every pruning step."""
        matches = np.zeros(len(left), np.int16)
        for num_compared, min_matches in self.fewest_matches.items():
            values = signatures[:, num_compared - _VALUES_PER_STEP : num_compared]
            matches += (values[left] == values[right]).sum(axis=1, dtype=np.int16)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def _posterior_tail_probabilities(rate: float, num_compared: int) -> list[float]:
    """Return P(match rate >= ``rate``) for each match count, computing the Beta tail as a binomial sum.

    The last entry is fixed at 1 so that a pair that matches on every value is never pruned.
    """
    num_trials = num_compared + 1
    return [
        *accumulate(
            math.comb(num_trials, m) * rate**m * (1 - rate) ** (num_trials - m)
            for m in range(num_compared)
        ),
        1.0,
    ]
