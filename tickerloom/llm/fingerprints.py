"""Similarity digests built from a text's statistically improbable features (Roussev, 2010).

Each sliding window of bytes is assigned an entropy class, and the classes are ranked by their
rarity in a corpus. A window is selected as a feature if it is the rarest in enough neighbourhoods.
Selection depends only on nearby bytes, so it is robust to edits elsewhere in the text. Features are
inserted into a chain of Bloom filters, and two digests are scored by how many more bits their
filters share than expected by chance.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnOrName
from tickerloom.llm.words import distinct, mix64, concat_ranges, lengths_to_offsets
from tickerloom.llm.workers import map_arrays, map_texts, pieces, ship_library

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1001
# A feature must be the rarest window in at least this many neighbourhoods, each made up of
# WINDOW_BYTES consecutive windows.
MIN_POPULARITY = 8

FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

# Windows below this entropy class, such as horizontal rules and padding, are shared by unrelated
# texts, so they rank last regardless of rarity.
_WEAK_CLASSES = 300
# Bit overlap counts only if it exceeds the chance overlap by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 4.5
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

# Lookup table of c * log2(c) for each byte count c. Fixed-point integers keep cumulative sums exact
# regardless of a text's position in the batch.
_FIXED_POINT_SCALE = 2**16
_ENTROPY_WEIGHTS = np.array(
    [round(c * math.log2(c or 1) * _FIXED_POINT_SCALE) for c in range(WINDOW_BYTES + 1)]
)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests using a rank for each entropy class, where 0 is the rarest.

    Digests are only comparable if they were computed with the same ``ranks``.
    """

    ranks: np.ndarray

    def digest(self, text: ColumnOrName) -> Column:
        """Return the Base64-encoded Bloom filter chain for the whole text.

        Null and empty texts produce an empty digest. Any other text has at least one feature, since
        short texts are padded to a full window. Identical texts produce identical digests.
        """
        return map_texts(text, self._digests, "string")

    def _digests(self, texts: list[str]) -> list[str]:
        data, starts, counts = _pack_texts(texts)
        positions = _select_popular_windows(
            self.ranks[_compute_entropy_classes(data)], concat_ranges(starts, counts)
        )
        features = np.zeros(len(positions), np.uint64)
        for block in sliding_window_view(data, WINDOW_BYTES)[positions].view("<u8").T:
            features = mix64(features + block)
        return list(
            map(_chain, np.split(features, np.searchsorted(positions, starts[1:])))
        )


def fit_fingerprinter(documents: DataFrame) -> Fingerprinter:
    """Fit a ``Fingerprinter`` by ranking entropy classes by frequency over all ``text`` windows.

    Ties are broken by entropy, which determines the whole ranking for empty input. Duplicate rows
    are each counted, and other columns are ignored.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES, np.int64)
        for texts in (chunk for batch in batches for chunk in pieces(batch[0])):
            data, starts, counts = _pack_texts(texts)
            classes = _compute_entropy_classes(data)[concat_ranges(starts, counts)]
            histogram += np.bincount(classes, minlength=ENTROPY_CLASSES)
        yield pa.record_batch(
            {"class": np.arange(ENTROPY_CLASSES), "windows": histogram}
        )

    ship_library()
    texts = documents.select(F.col("text").cast("string"))
    partition_counts = texts.mapInArrow(count_windows, "class bigint, windows bigint")
    class_counts = dict(partition_counts.groupBy("class").sum("windows").collect())
    order = sorted(
        range(ENTROPY_CLASSES),
        key=lambda c: (c < _WEAK_CLASSES, class_counts.get(c, 0)),
    )
    return Fingerprinter(np.argsort(order))


def _pack_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as one padded byte buffer, with each text's offset and window count."""
    encoded = [
        text.encode().ljust(WINDOW_BYTES if text else 0, _PADDING) for text in texts
    ]
    sizes = np.array(list(map(len, encoded)))
    padding = _PADDING * WINDOW_BYTES
    data = np.frombuffer(b"".join([padding, *encoded, padding]), np.uint8)
    return (
        data,
        lengths_to_offsets(sizes) + WINDOW_BYTES,
        np.maximum(sizes - WINDOW_BYTES + 1, 0),
    )


def _compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute the entropy class of the window at each offset, where 0 is a single repeated byte.

    Entropy is updated incrementally: sliding the window only changes the counts of the entering and
    leaving bytes. Those counts are the numbers of equal bytes within one window before the entering
    byte and after the leaving byte.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    increments = np.diff(_ENTROPY_WEIGHTS)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    weights = np.cumsum(deltas)[WINDOW_BYTES - 1 :]
    return (
        (_ENTROPY_WEIGHTS[-1] - weights) * (ENTROPY_CLASSES - 1) // _ENTROPY_WEIGHTS[-1]
    )


def _select_popular_windows(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Select the ``positions`` with the lowest rank in at least ``MIN_POPULARITY`` neighbourhoods.

    Ties go to the leftmost window. Windows from different texts are a full neighbourhood apart, so
    texts do not affect each other.
    """
    position_bits = 32
    keys = np.full(len(ranks), ENTROPY_CLASSES << position_bits)
    keys[positions] = ranks[positions] << position_bits | positions
    for level in range(WINDOW_BYTES.bit_length() - 1):
        keys = np.minimum(keys[2**level :], keys[: -(2**level)])
    popularity = np.bincount(keys & (2**position_bits - 1), minlength=1)
    # Neighbourhoods with no valid window are counted at position 0, which is padding.
    popularity[0] = 0
    return np.flatnonzero(popularity >= MIN_POPULARITY)


def _chain(features: np.ndarray) -> str:
    """Deduplicate features in order and insert them into a Base64-encoded chain of Bloom filters."""
    if len(distinct(features)) < len(features):
        features = features[np.sort(np.unique(features, return_index=True)[1])]
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    filters = np.zeros((-(-len(features) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    filter_indices = np.arange(len(features)) // FEATURES_PER_FILTER
    filters[
        filter_indices[:, None],
        features[:, None] >> shifts & np.uint64(FILTER_BITS - 1),
    ] = True
    return base64.b64encode(np.packbits(filters)).decode()


def digest_similarity(
    first: ColumnOrName, second: ColumnOrName, containment: bool = False
) -> Column:
    """Estimate the fraction of features that two digests share, from 0 to 1.

    Null is treated as the empty digest. Identical digests score 1, and an empty digest scores 0
    against a non-empty one.

    Args:
        containment: Normalize by the smaller digest only, to detect a text inside a longer one.
    """

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> list[float]:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return [
            _compute_similarity(left or "", right or "", containment)
            for left, right in pairs
        ]

    return map_arrays(compare_batch, "double", first, second)


def _compute_similarity(left: str, right: str, containment: bool) -> float:
    if left == right or not (left and right):
        return float(left == right)
    chains = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in sorted([left, right])
    )
    smaller, larger = sorted(chains, key=lambda chain: _count_set_bits(chain).sum())
    smaller_bits = _count_set_bits(smaller)
    larger_bits = _count_set_bits(larger)
    density = larger_bits / FILTER_BITS
    shared_bits = 0.0
    for bloom_filter, set_bits in zip(smaller, smaller_bits):
        excess = _count_set_bits(larger & bloom_filter) - set_bits * density
        stddev = np.sqrt(
            set_bits * (1 - set_bits / FILTER_BITS) * density * (1 - density)
        )
        overlap = np.where(excess > _SIGNIFICANCE_THRESHOLD * stddev, excess, 0.0)
        overlap /= 1 - np.maximum(density, set_bits / FILTER_BITS)
        # An insertion shifts features along the chain, so a match may span two adjacent filters.
        shared_bits += min(np.convolve(overlap, [1, 1]).max(), set_bits)
    sizes = (
        [smaller_bits.sum()] if containment else [smaller_bits.sum(), larger_bits.sum()]
    )
    return float(shared_bits / np.mean(sizes))


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
