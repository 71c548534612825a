"""Exact Jaccard similarity between groups of sets, computed one tile (pair of blocks) at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.words import distinct
from tickerloom.llm.workers import ship_library
from tickerloom.operators.joins import salted_join
from tickerloom.scratch import materialize

# Groups are split into blocks of about this many tokens. Each set adds a fixed overhead, which
# also limits the number of sets per block when the sets are tiny.
BLOCK_TOKENS = 2**17
_SET_OVERHEAD = 256
_MATRIX_COLUMNS = 2048

Links = tuple[np.ndarray, np.ndarray, np.ndarray]
# Selects the edges to keep, given two blocks' ids and their similarities (0 below the threshold).
LinkSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], Links]


def all_links(
    ids: np.ndarray, other_ids: np.ndarray, similarities: np.ndarray
) -> Links:
    """Return every edge in a tile, with its similarity."""
    rows, columns = np.nonzero(similarities)
    return ids[rows], other_ids[columns], similarities[rows, columns]


def spanning_links(
    ids: np.ndarray, other_ids: np.ndarray, similarities: np.ndarray
) -> Links:
    """Link each set to the smallest id in its connected component in the tile, with NaN similarity."""
    nodes, node_indices = np.unique(
        np.concatenate([ids, other_ids]), return_inverse=True
    )
    rows, columns = np.nonzero(similarities)
    src = node_indices[rows]
    dst = node_indices[len(ids) + columns]
    roots = np.arange(len(nodes))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[roots[non_roots]], nodes[non_roots], np.full(len(non_roots), np.nan)


def compare_groups(
    token_sets: DataFrame,
    group_pairs: DataFrame,
    threshold: Fraction,
    select_links: LinkSelector,
) -> DataFrame:
    """Return edges between similar sets in paired groups: ``one_id`` < ``other_id`` and ``jaccard``.

    Args:
        token_sets: One row per set, with ``set_id``, ``group``, ``doc_id`` and distinct ``tokens``.
        group_pairs: Unique pairs of groups to compare, ``one`` and ``other``, which may be equal.
    """
    token_sets = materialize(
        _filter_by_token_overlap(token_sets, group_pairs, threshold)
    )
    group_weight = F.sum(F.size("tokens") + _SET_OVERHEAD)
    block_counts = token_sets.groupBy("group").agg(
        F.ceil(group_weight / BLOCK_TOKENS).alias("blocks")
    )
    sized_pairs = group_pairs.join(block_counts.toDF("one", "one_blocks"), "one").join(
        block_counts.toDF("other", "other_blocks"), "other"
    )
    sides = [
        F.struct(F.col(f"{side}_blocks").alias("blocks"), F.col(side).alias("group"))
        for side in ("one", "other")
    ]
    # Order each pair by size so that the smaller group's blocks are the ones replicated.
    tiles = sized_pairs.select(
        F.least(*sides).alias("smaller"), F.greatest(*sides).alias("larger")
    )
    blocks = materialize(
        salted_join(token_sets, block_counts, ["group"])
        .groupBy("group", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("doc_id", "tokens")).alias("sets"))
    )
    for side in ("smaller", "larger"):
        join_keys = [f"{side}_group", f"{side}_block"]
        tiles = (
            tiles.withColumn(join_keys[0], F.col(f"{side}.group"))
            .withColumn(
                join_keys[1],
                F.explode(F.sequence(F.lit(0), F.col(f"{side}.blocks") - 1)),
            )
            .join(blocks.toDF(*join_keys, f"{side}_sets"), join_keys)
        )
    same_group = F.col("smaller_group") == F.col("larger_group")
    tiles = tiles.filter(~same_group | F.expr("smaller_block <= larger_block")).select(
        "smaller_sets",
        "larger_sets",
        same_group & F.expr("smaller_block = larger_block"),
    )

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right, is_diagonal in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            left = _TokenSetBlock.of(left.values)
            right = _TokenSetBlock.of(right.values)
            similarities = _compute_jaccard_similarities(left, right, threshold)
            if is_diagonal.as_py():
                similarities = np.triu(similarities, 1)
            *ids, jaccard = select_links(left.ids, right.ids, similarities)
            if len(jaccard):
                yield pa.record_batch(
                    {
                        "one_id": np.minimum(*ids),
                        "other_id": np.maximum(*ids),
                        "jaccard": jaccard,
                    }
                )

    ship_library()
    return tiles.mapInArrow(
        compare_blocks, "one_id bigint, other_id bigint, jaccard double"
    )


def _filter_by_token_overlap(
    token_sets: DataFrame, group_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets in paired groups that share enough tokens with others to reach the threshold.

    Templated pages with some unique words share signatures without being similar. Pruning them
    keeps large groups of such false positives out of the pairwise comparison.
    """
    paired_groups = group_pairs.select(
        F.explode(F.array("one", "other")).alias("group")
    ).distinct()
    candidates = materialize(token_sets.join(paired_groups, "group"))
    unshared_counts = (
        candidates.select("set_id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("sets"))
        .filter("sets = 1")
        .groupBy("set_id")
        .count()
    )
    set_size = F.size("tokens").cast("bigint")
    can_match = (
        set_size - F.zeroifnull("count")
    ) * threshold.denominator >= set_size * threshold.numerator
    return (
        candidates.join(unshared_counts, "set_id", "left")
        .filter(can_match)
        .select("group", "doc_id", "tokens")
    )


class _TokenSetBlock(NamedTuple):
    """A block of sets: their ids and sizes, all tokens sorted, and the set index of each token."""

    ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, token_sets: pa.StructArray) -> _TokenSetBlock:
        ids, token_lists = token_sets.flatten()
        sizes = token_lists.value_lengths().to_numpy().astype(np.int64)
        tokens = token_lists.flatten().to_numpy()
        order = np.argsort(tokens)
        set_indices = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            ids.to_numpy().astype(np.int64), sizes, tokens[order], set_indices[order]
        )

    def incidence(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the binary set-by-token incidence matrix for a sorted ``vocabulary``."""
        token_range = slice(
            self.tokens.searchsorted(vocabulary[0]),
            self.tokens.searchsorted(vocabulary[-1], "right"),
        )
        column_indices = vocabulary.searchsorted(self.tokens[token_range])
        in_vocabulary = vocabulary[column_indices] == self.tokens[token_range]
        matrix = np.zeros((len(self.ids), len(vocabulary)), np.float32)
        matrix[
            self.owners[token_range][in_vocabulary], column_indices[in_vocabulary]
        ] = 1
        return matrix


def _compute_jaccard_similarities(
    one: _TokenSetBlock, other: _TokenSetBlock, threshold: Fraction
) -> np.ndarray:
    shared_tokens = np.intersect1d(
        distinct(one.tokens), distinct(other.tokens), assume_unique=True
    )
    intersection = np.zeros((len(one.ids), len(other.ids)), np.int64)
    for start in range(0, len(shared_tokens), _MATRIX_COLUMNS):
        chunk = shared_tokens[start : start + _MATRIX_COLUMNS]
        intersection += (one.incidence(chunk) @ other.incidence(chunk).T).astype(
            np.int64
        )
    union = one.sizes[:, None] + other.sizes - intersection
    meets_threshold = (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return np.where(meets_threshold, intersection / union, 0)
