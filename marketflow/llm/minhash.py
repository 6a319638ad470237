"""Shingling, MinHash signatures and Bayesian candidate pruning for a batch of texts.

The pruning test is BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search" (2012).
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from marketflow.llm.words import (
    HASH_BASE,
    mix64,
    concat_ranges,
    run_start_mask,
    split_words,
    window_hashes,
)

_CELLS_PER_CHUNK = 1 << 18
_COLUMNS_PER_CHUNK = 2048


@dataclass(frozen=True)
class Shingles:
    """Hashed word n-grams of a batch of texts, including duplicates. Every text has at least one."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Shingle texts that have words. A text of fewer than `size` words is a single shingle."""
        words = split_words(texts)
        counts = np.maximum(words.counts - size + 1, 1)
        padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
        hashes = window_hashes(padded, size)[concat_ranges(words.bounds[:-1], counts)]
        offsets = np.cumsum(counts) - counts
        for length in np.unique(words.counts[words.counts < size]):
            short_idx = np.flatnonzero(words.counts == length)
            word_hashes = words.hashes[
                concat_ranges(words.bounds[short_idx], words.counts[short_idx])
            ]
            hashes[offsets[short_idx]] = window_hashes(word_hashes, int(length))[
                ::length
            ]
        return cls(mix64(hashes), counts)

    def minhashes(self, start: int, n_hashes: int) -> np.ndarray:
        """Compute MinHash values for `n_hashes` hash functions from `start`, one column per text."""
        seeds = mix64(
            np.arange(start + 1, start + n_hashes + 1, dtype=np.uint64) * HASH_BASE
        )
        multipliers = seeds.astype(np.uint32)[:, None] | 1
        values = (self.hashes >> 32).astype(np.uint32) | 1
        offsets = np.cumsum(self.counts) - self.counts
        chunk_size = max(1, _CELLS_PER_CHUNK // len(values))
        chunks = (
            multipliers[i : i + chunk_size] for i in range(0, n_hashes, chunk_size)
        )
        return np.concatenate(
            [np.minimum.reduceat(chunk * values, offsets, 1) for chunk in chunks]
        )

    def band_keys(self, bands: int, band_size: int) -> np.ndarray:
        """Hash each band of `band_size` MinHash values to an LSH bucket key, one row per text."""
        signatures = self.minhashes(0, bands * band_size).reshape(band_size, bands, -1)
        keys = np.arange(bands, dtype=np.uint64)[:, None]
        for row in signatures:
            keys = mix64(keys * HASH_BASE + row)
        return np.ascontiguousarray(keys.T).view(np.int64)

    def jaccard(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of the shingle sets of each given pair of texts."""
        left_texts, left_rows = np.unique(left_idx, return_inverse=True)
        right_texts, right_rows = np.unique(right_idx, return_inverse=True)
        text_idx, shingles = self._distinct_members(np.union1d(left_texts, right_texts))
        set_sizes = np.bincount(text_idx, minlength=len(self.counts))

        is_run_start = run_start_mask(shingles)
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        text_idx = text_idx[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        intersection_matrix = np.zeros((len(left_texts), len(right_texts)))
        splits = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_CHUNK))[1:]
        for chunk_rows, chunk_cols in zip(
            np.split(text_idx, splits), np.split(columns % _COLUMNS_PER_CHUNK, splits)
        ):
            incidence = np.zeros((len(self.counts), _COLUMNS_PER_CHUNK), np.float32)
            incidence[chunk_rows, chunk_cols] = 1
            intersection_matrix += incidence[left_texts] @ incidence[right_texts].T
        intersections = intersection_matrix[left_rows, right_rows]
        return intersections / (
            set_sizes[left_idx] + set_sizes[right_idx] - intersections
        )

    def _distinct_members(
        self, selected_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle) pairs of the given texts, sorted by shingle."""
        counts = self.counts[selected_idx]
        shingles = self.hashes[
            concat_ranges((np.cumsum(self.counts) - self.counts)[selected_idx], counts)
        ]
        order = np.argsort(shingles, kind="stable")
        text_idx = np.repeat(selected_idx.astype(np.int32), counts)[order]
        shingles = shingles[order]
        is_first = run_start_mask(shingles) | run_start_mask(text_idx)
        return text_idx[is_first], shingles[is_first]


def posterior_tail_probability(threshold: float, matches: int, compared: int) -> float:
    """Return P(similarity >= threshold) given `matches` matching values out of `compared`.

    With a uniform prior, the posterior is Beta(matches + 1, compared - matches + 1), whose tail is
    a binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


@cache
def matches_needed(threshold: float, tolerance: float, compared: int) -> int:
    """Return the minimum match count whose posterior tail probability is at least `tolerance`."""
    posteriors = (
        posterior_tail_probability(threshold, matches, compared)
        for matches in range(compared)
    )
    return sum(posterior < tolerance for posterior in posteriors)
