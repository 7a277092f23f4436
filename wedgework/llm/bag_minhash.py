"""BagMinHash (Ertl 2018): signatures whose per-component collision probability is the weighted Jaccard similarity.

A *bag* is the multiset of a text's word shingles, weighted by occurrence count. The weighted Jaccard similarity of
two bags is the sum of their element-wise minimum weights divided by the sum of their element-wise maximum weights.

Each weight level 1, 2, 3, ... of a shingle has a rate-1 Poisson process whose points are assigned to random
components. A component's value is its earliest point over all levels up to each shingle's weight. The processes are
not simulated individually. Levels are grouped into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, each range
is simulated as one process with the combined rate, and a point's level is chosen by descending a binary tree, one
random bit per split. A process stops once its time exceeds the signature's maximum, usually after one or two points.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wedgework.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    splitmix64,
)
from wedgework.llm.words import Words, hash_strings, factorize

# The increment of SplitMix64, and the multiplier of Knuth's 64-bit linear congruential generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(6364136223846793005)


class ShingleBags(NamedTuple):
    """Each text's distinct ``shingles`` (64-bit hashes) and their ``weights``, delimited by per-text ``offsets``."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build one bag per text. Empty texts and those under ``shingle_size`` words yield one shingle of all words."""
        words = Words.of(texts)
        # Zero-pad each text to complete short shingles and prevent shingles from crossing text boundaries.
        starts = lengths_to_offsets(words.counts + shingle_size)
        word_hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
        word_hashes[concat_ranges(starts[:-1], words.counts)] = words.spread(
            hash_strings(words.vocabulary)
        )
        window_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(shingle_size):
            window_hashes *= _MULTIPLIER
            window_hashes += word_hashes[shift : shift + len(window_hashes)]
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        shingles = window_hashes[concat_ranges(starts[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            shingles[start:stop].sort()
        run_bounds = run_offsets(shingles, np.repeat(np.arange(len(sizes)), sizes))
        return cls(
            shingles[run_bounds[:-1]],
            np.diff(run_bounds),
            run_bounds.searchsorted(offsets),
        )

    def signatures(self, num_components: int) -> np.ndarray:
        """Compute each bag's signature: the time of the earliest point in each component."""
        num_bags = len(self.offsets) - 1
        range_counts = 1 + np.ceil(np.log2(self.weights)).astype(np.int64)
        range_idx = concat_ranges(np.zeros_like(range_counts), range_counts)
        range_start = (1 << range_idx) >> 1
        # One entry per active process. The shingle's weight covers the first `covered` of its `rate` levels.
        bag_idx = np.repeat(
            np.repeat(np.arange(num_bags), np.diff(self.offsets)), range_counts
        )
        seed = splitmix64(
            np.repeat(self.shingles, range_counts)
            + range_idx.astype(np.uint64) * _GAMMA
        )
        rate, covered = (
            np.maximum(range_start, 1),
            np.repeat(self.weights, range_counts) - range_start,
        )
        time = np.zeros(len(seed))

        min_times = np.full(num_bags * num_components, np.inf)
        num_drawn = 0
        for step in count():
            if not len(seed):
                break
            # Grow the batch size, since small bags have few processes that each need many points.
            points = np.arange(
                num_drawn, num_drawn := num_drawn + (1 << step // 3), dtype=np.uint64
            )[:, None]
            bits = splitmix64(seed + (points + 1) * _GAMMA)
            times = (
                time
                - np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40).cumsum(axis=0)
                / rate
            )
            component = (bits & 0xFFFFFF).view(np.int64) * num_components >> 24
            time = times[-1].copy()
            partial = np.flatnonzero(covered < rate)
            level = (splitmix64(bits[:, partial]) >> 1).view(np.int64) & (
                rate[partial] - 1
            )
            times[:, partial] = np.where(
                level < covered[partial], times[:, partial], np.inf
            )
            np.minimum.at(
                min_times, (bag_idx * num_components + component).ravel(), times.ravel()
            )
            active = np.flatnonzero(
                time < min_times.reshape(num_bags, num_components).max(axis=1)[bag_idx]
            )
            bag_idx, seed, rate, covered, time = (
                values[active] for values in (bag_idx, seed, rate, covered, time)
            )
        return min_times.reshape(num_bags, num_components)


class WeightedJaccardMatcher:
    """Verifies candidate bags against a threshold using exact weighted Jaccard similarity."""

    def __init__(self, bags: ShingleBags, threshold: float):
        ids = factorize(bags.shingles)
        # Shingles that occur in only one bag cannot contribute to an intersection.
        is_shared = np.bincount(ids)[ids] > 1
        self._ids = ids[is_shared]
        self._weights = bags.weights[is_shared]
        self._threshold = threshold
        self._sizes = segment_sums(is_shared, bags.offsets)
        self._offsets = lengths_to_offsets(self._sizes)
        self._totals, self._shareable = segment_sums(
            bags.weights, bags.offsets
        ), segment_sums(self._weights, self._offsets)
        self._probe = np.zeros(len(ids), np.int64)

    def __call__(self, bag: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose similarity to ``bag`` meets the threshold."""
        candidates = self._reaching(
            bag,
            candidates,
            np.minimum(self._shareable[bag], self._shareable[candidates]),
        )
        span = slice(*self._offsets[bag : bag + 2])
        indices = concat_ranges(self._offsets[candidates], self._sizes[candidates])
        self._probe[self._ids[span]] = self._weights[span]
        min_weights = np.minimum(
            self._probe[self._ids[indices]], self._weights[indices]
        )
        self._probe[self._ids[span]] = 0
        return self._reaching(
            bag,
            candidates,
            segment_sums(min_weights, lengths_to_offsets(self._sizes[candidates])),
        )

    def _reaching(
        self, bag: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps / (self._totals[bag] + self._totals[candidates] - overlaps)
            >= self._threshold
        ]
