"""Task-local shingling, MinHash signatures and candidate pair filtering."""

from __future__ import annotations

from itertools import accumulate
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ocellus.llm import arrays

# Number of MinHash values compared between pruning checks.
STEP = 32

Pairs = tuple[np.ndarray, np.ndarray]


class SimilarityConfig(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_width) ** bands``. With
    the defaults, that is 3 in a million at 0.8 and under 1 in a trillion at 0.9. A pair is pruned once its
    probability of reaching ``threshold`` falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    tolerance: float = 1e-7
    seed: int = 0

    @property
    def values(self) -> int:
        return self.bands * self.band_width

    def required_matches(self) -> list[int]:
        """Return the number of matching MinHash values a pair needs after each step to remain a candidate.

        With a uniform prior, m matches in n values give a Beta(m + 1, n - m + 1) posterior for the
        similarity. The probability that it reaches the threshold t equals P(Binomial(n + 1, t) <= m).
        """
        t, min_matches = self.threshold, []
        for offset in range(0, self.values, STEP):
            n = min(offset + STEP, self.values)
            posteriors = accumulate(
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(
                sum(posterior < self.tolerance for posterior in posteriors)
            )
        return min_matches


class ShingleSets:
    """Distinct word shingles per text, as sorted 64-bit hashes. A text under ``width`` words is one shingle."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = arrays.WordTokens(texts, lower=True)
        lengths = np.diff(words.bounds)
        padded_offsets = arrays.lengths_to_offsets(
            np.where(lengths > 0, np.maximum(lengths, width), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], lengths)] = words.symbols()

        starts, text_idx = arrays.window_starts(padded_offsets, width)
        shingles = arrays.window_hashes(padded, width)[starts]
        for text_shingles in np.split(
            shingles, np.flatnonzero(arrays.changes(text_idx))
        ):
            text_shingles.sort()
        is_distinct = arrays.changes(shingles) | arrays.changes(text_idx)
        self.shingles = shingles[is_distinct]
        self.text = text_idx[is_distinct]
        self.sizes = np.bincount(self.text, minlength=len(texts))

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each text's shingle set as two 64-bit integers."""
        return np.column_stack(
            [
                self._reduce(np.add, hashes)
                for hashes in (self.shingles, arrays.mix_bits(self.shingles))
            ]
        )

    def signatures(self, similarity: SimilarityConfig) -> np.ndarray:
        """Return one MinHash signature per text. The low 16 bits of each value suffice for equality checks."""
        counters = np.arange(2 * similarity.values, dtype=np.uint64) + 1
        coefficients = (
            arrays.mix_bits(arrays.mix_bits(counters) + similarity.seed)
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        shingles = self.shingles.astype(np.uint32)
        min_hashes = [
            self._reduce(np.minimum, shingles * (factor | 1) + shift)
            for factor, shift in coefficients
        ]
        return np.column_stack(min_hashes).astype(np.uint16)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's exact Jaccard similarity using bitsets of the shingles found in multiple texts."""
        _, shingle_idx, doc_freq = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_idx] > 1
        bit_idx = np.cumsum(doc_freq > 1)[shingle_idx[is_shared]]
        bitsets = np.zeros(
            (len(self.sizes), bit_idx.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            bitsets,
            (self.text[is_shared], bit_idx // 64),
            np.uint64(1) << (bit_idx % 64).astype(np.uint64),
        )

        intersection = np.zeros(len(left), np.int64)
        for chunk in arrays.slice_by_weight(
            np.full(len(left), bitsets[0].nbytes), arrays.SLICE_BYTES
        ):
            intersection[chunk] = np.bitwise_count(
                bitsets[left[chunk]] & bitsets[right[chunk]]
            ).sum(axis=1)
        return intersection / (self.sizes[left] + self.sizes[right] - intersection)

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        has_shingles = self.sizes > 0
        reduced = np.zeros(len(has_shingles), values.dtype)
        reduced[has_shingles] = operation.reduceat(
            values, arrays.lengths_to_offsets(self.sizes[has_shingles])[:-1]
        )
        return reduced


class Signatures:
    """MinHash signatures for a batch of rows, used to filter candidate pairs by row index."""

    def __init__(self, column: pa.Array, similarity: SimilarityConfig) -> None:
        values = (
            arrays.byte_view(column)[0]
            .view(np.uint16)
            .reshape(len(column), similarity.values)
        )
        self._steps = [
            values[:, offset : offset + STEP].copy()
            for offset in range(0, similarity.values, STEP)
        ]
        hashes = arrays.window_hashes(values.ravel(), similarity.band_width)[
            :: similarity.band_width
        ]
        self._bands = hashes.reshape(len(column), similarity.bands).T.copy()

    def first_met_in(
        self, band: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        """Keep pairs that share no band before their rows' ``band``, so each is compared in only one bucket."""
        for band_idx, keys in enumerate(self._bands[: band[left].max(initial=0)]):
            is_new = (keys[left] != keys[right]) | (band[left] <= band_idx)
            left, right = left[is_new], right[is_new]
        return left, right

    def plausible(
        self, required_matches: list[int], left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        """Return the pairs that pass Bayesian pruning. Most others are dropped after the first step."""
        matches = np.zeros(len(left), np.int16)
        for values, min_matches in zip(self._steps, required_matches):
            matches += (values.take(left, axis=0) == values.take(right, axis=0)).sum(
                axis=1, dtype=np.int16
            )
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right
