"""Partition-based signatures for set similarity joins, using the pigeonhole principle.

Based on Deng, Li, Wen and Feng (2015). Sets are grouped into size bands, and each band
hash-partitions the tokens into segments. A set's signatures are its subset in each segment and that
subset's one-deletion neighbours. A candidate that does not share the subset differs by at least one
token in that segment, or by at least two if it shares none of the neighbours either. Similar sets
differ by a bounded number of tokens, so once the allocated signatures account for one more
difference than that bound, every similar set must share at least one of them.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tickerloom.llm.words import mix64

# Index the one-deletion neighbourhood of every Nth segment, at a cost of one signature per token.
NEIGHBOURHOOD_SPACING = 4


@dataclass(frozen=True)
class SizeBand:
    """Partitioning parameters for a set within one size band.

    Attributes:
        number: Bit length of the set sizes in this band.
        segments: Number of segments that tokens are hashed into.
        max_distance: Maximum number of tokens by which the set can differ from a similar set
            compared in this band.
    """

    number: int
    segments: int
    max_distance: int

    def subsets(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's segment id and the signature of each segment's subset.

        Signatures are additive, so a token can be deleted by subtracting it.
        """
        segment_ids = (tokens % np.uint64(self.segments)).view(np.int64)
        signatures = mix64(np.arange(self.segments) + (self.number << 40))
        np.add.at(signatures, segment_ids, tokens)
        return segment_ids, signatures

    def filled_subsets(self, tokens: np.ndarray) -> np.ndarray:
        """Return the signatures of the non-empty subsets."""
        segment_ids, signatures = self.subsets(tokens)
        return signatures[np.bincount(segment_ids, minlength=self.segments) > 0]

    def signatures(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return subset signatures followed by one-deletion signatures, and their segment ids."""
        segment_ids, subsets = self.subsets(tokens)
        deletion_mask = segment_ids % NEIGHBOURHOOD_SPACING == 0
        return (
            np.concatenate(
                [subsets, subsets[segment_ids[deletion_mask]] - tokens[deletion_mask]]
            ),
            np.concatenate([np.arange(self.segments), segment_ids[deletion_mask]]),
        )

    def allocate(
        self, tokens: np.ndarray, cost_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Select the lowest-cost signatures such that every similar set shares at least one.

        A segment's first difference has the cost of its subset signature, and its second has the
        cost of its most expensive signature. The ``max_distance + 1`` cheapest differences set the
        cutoff, and all signatures up to it are selected. All sets use the same global ordering, by
        cost and then by value, so two similar sets both select their first shared signature.
        """
        signatures, segment_ids = self.signatures(tokens)
        order = np.lexsort([signatures, cost_fn(signatures)])
        ranks = np.argsort(order)
        max_ranks = np.zeros(self.segments, np.int64)
        np.maximum.at(max_ranks, segment_ids, ranks)
        difference_ranks = np.concatenate(
            [ranks[: self.segments], max_ranks[::NEIGHBOURHOOD_SPACING]]
        )
        return signatures[order[: np.sort(difference_ranks)[self.max_distance] + 1]]


@functools.lru_cache(maxsize=2**16)
def bands(size: int, threshold: Fraction) -> list[SizeBand]:
    """Return the size bands to search for a set. Pairs are compared in the smaller set's band."""
    if not size:
        return []
    home_band = size.bit_length()
    size_bands = []
    for band_number in range(math.ceil(size * threshold).bit_length(), home_band + 1):
        max_band_size = 2**band_number - 1
        max_candidate_size = (
            math.floor(size / threshold) if band_number == home_band else max_band_size
        )
        max_distance = math.floor(
            (size + max_candidate_size) * (1 - threshold) / (1 + threshold)
        )
        # Use a third more segments than the band's largest set needs, so costly ones can be skipped.
        n_segments = math.ceil(max_band_size * (1 - threshold) / threshold * 4 / 3) + 1
        size_bands.append(SizeBand(band_number, n_segments, max_distance))
    return size_bands
