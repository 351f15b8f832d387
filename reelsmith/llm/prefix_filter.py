"""Candidate filtering and verification for one tile of a set-similarity join.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from reelsmith.llm.batches import lengths_to_offsets, concat_ranges

# Equivalent to bisecting each suffix three times in the suffix filter.
SUFFIX_PARTS = 8

_WORDS_PER_STEP = 1 << 20


def prefix_length(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return how many of a set's rarest tokens guarantee an overlap with every set that meets ``threshold``."""
    return sizes + (-sizes * threshold.numerator // threshold.denominator) + 1


class TokenSets:
    """Token sets of the given ``sizes``, each sorted by ascending frequency and omitting tokens unique to that set.

    An *entry* is an index into ``tokens``, the concatenation of all sets. A candidate pair is identified by the two
    entries of the rarest token that its sets share.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._n_ranks = len(vocabulary)
        self._sizes = sizes
        self._threshold = threshold
        self.origins = lengths_to_offsets(lengths)
        self.holders = np.repeat(np.arange(len(sizes)), lengths)
        self._n_from_here = self.origins[1:][self.holders] - np.arange(len(tokens))

    def join_prefixes(
        self, left_mask: np.ndarray, right_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one candidate for each pair of a left and a right set whose prefixes share a token."""
        in_prefix = (
            self._n_from_here
            > (self._sizes - prefix_length(self._sizes, self._threshold))[self.holders]
        )
        probes, index = (
            np.flatnonzero(in_prefix & mask[self.holders])
            for mask in (left_mask, right_mask)
        )
        index = index[np.argsort(self._ranks[index])]
        low, high = (
            np.searchsorted(self._ranks[index], self._ranks[probes], side)
            for side in ("left", "right")
        )
        left = np.repeat(probes, high - low)
        right = index[concat_ranges(low, high - low)]
        first_match = np.full(len(left_mask) ** 2, len(left))
        np.minimum.at(
            first_match,
            self.holders[left] * len(left_mask) + self.holders[right],
            np.arange(len(left)),
        )
        first_match = first_match[first_match < len(left)]
        return left[first_match], right[first_match]

    def similar(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both set indices and the overlap for each candidate pair that meets the threshold.

        The length, positional and suffix filters give increasingly tight and expensive upper bounds on the overlap.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        size_sum = self._sizes[self.holders[left]] + self._sizes[self.holders[right]]
        min_overlap = -(-size_sum * numerator // (numerator + denominator))
        for upper_bound in (
            self._by_length,
            self._by_position,
            self._by_suffix,
            self._overlap,
        ):
            overlap = upper_bound(left, right)
            passes = overlap >= min_overlap
            left = left[passes]
            right = right[passes]
            min_overlap = min_overlap[passes]
            overlap = overlap[passes]
            if not len(left):
                break
        return self.holders[left], self.holders[right], overlap

    def _by_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(
            self._sizes[self.holders[left]], self._sizes[self.holders[right]]
        )

    def _by_position(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(self._n_from_here[left], self._n_from_here[right])

    def _by_suffix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing the shorter part of each pair."""
        left_splits = (
            left[:, None]
            + self._n_from_here[left, None]
            * np.arange(SUFFIX_PARTS + 1)
            // SUFFIX_PARTS
        )
        pivots = (
            self.holders[right, None] * self._n_ranks + self._ranks[left_splits[:, :-1]]
        )
        right_splits = np.searchsorted(
            self.holders * self._n_ranks + self._ranks, pivots
        )
        right_splits = np.column_stack((right_splits, right + self._n_from_here[right]))
        return np.minimum(np.diff(left_splits), np.diff(right_splits)).sum(axis=1)

    def _overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_words = self._n_ranks // 64 + 1
        bitsets = np.zeros(len(self._sizes) * n_words, np.uint64)
        word, bit = np.divmod(self._ranks, 64)
        np.add.at(
            bitsets,
            self.holders * n_words + word,
            np.uint64(1) << bit.astype(np.uint64),
        )
        bitsets = bitsets.reshape(-1, n_words)
        overlap = np.zeros(len(left), np.int64)
        chunk_size = _WORDS_PER_STEP // n_words + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(left), chunk_size)
        ):
            intersection = (
                bitsets[self.holders[left[chunk]]] & bitsets[self.holders[right[chunk]]]
            )
            overlap[chunk] = np.bitwise_count(intersection).sum(axis=1)
        return overlap
