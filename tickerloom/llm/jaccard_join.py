"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

1. Documents with identical shingle sets are deduplicated into a single set.
2. Segment subsets are counted across the corpus. A set with enough unique subsets has a zero-cost
   allocation and therefore no match. This prunes most sets.
3. The remaining sets are indexed with their neighbourhoods and select their lowest-cost signatures,
   as described in ``pigeonhole``.
4. Each set is compared with one leader, chosen from the sets that share a selected signature with
   it. Sets that match the same leader form a group and need no pairwise comparison, so a large
   cluster of near duplicates takes linear work. The leader's unmatched sets form a second group.
5. Groups that share a signature are compared exactly, in tiles of bounded size.

Shingles are compared by 64-bit hashes. Nothing is capped or sampled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.components import connected_components
from tickerloom.llm.pigeonhole import bands
from tickerloom.llm.tiles import all_links, compare_groups, spanning_links
from tickerloom.llm.words import lookup_sorted, non_spaces, split_words
from tickerloom.llm.workers import map_arrays, map_texts
from tickerloom.operators.joins import salted_join
from tickerloom.scratch import materialize, release_shuffle_files


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, its group's smallest id.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A document's shingle
    set is its distinct runs of ``shingle_words`` words, or a single shingle of all its words if it
    has fewer. Two documents match when the Jaccard similarity of their sets is at least
    ``threshold``, and groups are the connected components of those matches.

    A null or empty text has no shingles and matches nothing, so its ``component_id`` is its own id.
    Rows with a null id also match nothing. Duplicate rows are all returned, and a match with any
    text of an id counts as a match with that id. Other columns are ignored. Empty input produces
    empty output.
    """
    join = _JaccardJoin.of(threshold, shingle_words)
    members = join.members(documents)
    groups, pairs = join.candidates(documents, members)
    leader_edges = groups.filter("linked").select("doc_id", "leader_id")
    pending_pairs = pairs.filter("one <> other OR NOT linked")
    verified_edges = compare_groups(
        groups, pending_pairs, join.threshold, spanning_links
    )
    roots = connected_components(
        leader_edges.union(verified_edges.select("one_id", "other_id"))
    )
    roots_by_digest = _get_representative_ids(members).join(
        roots.toDF("first_id", "root"), "first_id", "left"
    )
    return salted_join(members.drop("bands"), roots_by_digest, ["digest"]).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "first_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return matching pairs as ``one_id`` < ``other_id`` with their ``jaccard`` similarity.

    Matching follows ``find_near_duplicate_groups``. Documents with identical shingle sets are
    represented by their smallest id, which is paired with each of its duplicates and with the
    representative of every other set that meets the threshold.
    """
    join = _JaccardJoin.of(threshold, shingle_words)
    members = join.members(documents)
    duplicates = salted_join(
        members, _get_representative_ids(members), ["digest"]
    ).filter("first_id < doc_id")
    similar_pairs = compare_groups(
        *join.candidates(documents, members), join.threshold, all_links
    )
    return similar_pairs.union(
        duplicates.select("first_id", "doc_id", F.lit(1.0)).distinct()
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group.

    All columns are preserved. Rows with the same id and text are deduplicated, but rows with a null
    id are all kept.
    """
    groups = find_near_duplicate_groups(documents, threshold, shingle_words)
    duplicate_ids = materialize(groups.filter("component_id < doc_id").select("doc_id"))
    keyed_rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("doc_id", "text").orderBy("text")
    return (
        keyed_rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1 OR doc_id IS NULL")
        .select("row.*")
    )


@dataclass(frozen=True)
class _JaccardJoin:
    threshold: Fraction
    shingle_words: int

    @classmethod
    def of(cls, threshold: float, shingle_words: int) -> _JaccardJoin:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        return cls(Fraction(threshold).limit_denominator(10**6), shingle_words)

    def members(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``n_shingles``, ``bands`` and set ``digest`` (null if it cannot match)."""

        def summarize_set(tokens: np.ndarray) -> tuple:
            digest = _hash_tokens(tokens)
            set_bands = bands(len(tokens), self.threshold)
            return (
                digest,
                len(tokens),
                [(_owner(digest, b.number), b.max_distance) for b in set_bands],
            )

        band_schema = "struct<owner: bigint, max_distance: bigint>"
        schema = f"digest binary, n_shingles bigint, bands array<{band_schema}>"
        can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        return materialize(
            documents.select(
                "doc_id", self._of_sets(summarize_set, schema).alias("set")
            )
            .select("doc_id", "set.*")
            .withColumn("digest", F.when(can_match, F.col("digest")))
        )

    def candidates(
        self, documents: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate sets assigned to groups, and the pairs of groups to compare."""
        sets = self._unsettled_sets(documents, members)
        selected_signatures = materialize(self._allocate(sets)).select(
            "set_id", "rank", F.explode("signatures").alias("signature")
        )
        groups = self._group_by_leader(sets, selected_signatures)
        buckets = (
            selected_signatures.join(groups, "set_id")
            .select("signature", "group")
            .distinct()
        )
        cross_group_pairs = (
            buckets.toDF("signature", "one")
            .join(buckets.toDF("signature", "other"), "signature")
            .filter("one < other")
            .select("one", "other", F.lit(False).alias("linked"))
        )
        self_pairs = groups.select("group", "group", "linked")
        return groups, materialize(cross_group_pairs.union(self_pairs).distinct())

    def _of_sets(
        self, func: Callable[[np.ndarray], object], return_type: str
    ) -> Column:
        def process_batch(texts: list[str]) -> list:
            sets = split_words(texts, non_spaces()).shingle_sets(self.shingle_words)
            return list(map(func, sets))

        return map_texts("text", process_batch, return_type)

    def _unsettled_sets(self, documents: DataFrame, members: DataFrame) -> DataFrame:
        """Return ``set_id``, ``doc_id`` and ``tokens`` of sets with too few unique subsets to prune."""

        def get_band_subsets(tokens: np.ndarray) -> list[tuple]:
            digest = _hash_tokens(tokens)
            return [
                (
                    _owner(digest, band.number),
                    band.filled_subsets(tokens).view(np.int64),
                )
                for band in bands(len(tokens), self.threshold)
            ]

        schema = "array<struct<owner: bigint, subsets: array<bigint>>>"
        unique_subset_counts = (
            documents.select(F.inline_outer(self._of_sets(get_band_subsets, schema)))
            .select("owner", F.explode("subsets").alias("subset"))
            .groupBy("subset")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .filter("owner = last_owner")
            .groupBy("owner")
            .agg(F.count("*").alias("private"))
        )
        candidate_ids = materialize(
            members.select("doc_id", F.inline("bands"))
            .groupBy("owner")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.max("max_distance").alias("max_distance"),
            )
            .join(unique_subset_counts, "owner", "left")
            .filter("coalesce(private, 0) <= max_distance")
            .select("doc_id")
        )
        release_shuffle_files(documents.sparkSession)
        tokens = self._of_sets(lambda tokens: tokens.view(np.int64), "array<bigint>")
        sets = materialize(
            documents.select("doc_id", "text")
            .join(candidate_ids, "doc_id", "left_semi")
            .withColumn("set_id", F.monotonically_increasing_id())
            .select("set_id", "doc_id", tokens.alias("tokens"))
        )
        release_shuffle_files(documents.sparkSession)
        return sets

    def _allocate(self, sets: DataFrame) -> DataFrame:
        """Select each set's lowest-cost ``signatures``, keep the shared ones and add a leader ``rank``.

        A signature's cost is the number of sets that contain it. The set with the lowest fraction
        of unique signatures is the most central of its near duplicates, so it is the best leader.
        """

        def compute_signatures(token_arrays: pa.ListArray) -> list[np.ndarray]:
            return [
                _concat_as_int64(
                    band.signatures(tokens)[0]
                    for band in bands(len(tokens), self.threshold)
                )
                for tokens in _rows(token_arrays)
            ]

        def select_signatures(
            tokens: np.ndarray, shared: np.ndarray, counts: np.ndarray
        ) -> tuple:
            order = np.argsort(shared)

            def get_cost(signatures: np.ndarray) -> np.ndarray:
                return lookup_sorted(
                    shared[order], counts[order], signatures.view(np.uint64), 1
                )

            selected = _concat_as_int64(
                b.allocate(tokens, get_cost) for b in bands(len(tokens), self.threshold)
            )
            is_shared = get_cost(selected) > 1
            return selected[is_shared], 1 - is_shared.mean()

        signatures = map_arrays(compute_signatures, "array<bigint>", "tokens")
        postings = sets.select("set_id", F.explode_outer(signatures).alias("signature"))
        counts = materialize(postings.groupBy("signature").count().filter("count > 1"))
        shared_signatures = (
            salted_join(postings, counts, ["signature"], "inner", counts=counts)
            .groupBy("set_id")
            .agg(F.collect_list(F.struct("signature", "count")).alias("shared"))
        )
        allocation = map_arrays(
            lambda *arrays: list(map(select_signatures, *map(_rows, arrays))),
            "signatures array<bigint>, private_share double",
            "tokens",
            "shared.signature",
            "shared.count",
        )
        tie_break = F.pmod(F.xxhash64("doc_id"), F.lit(2**40))
        return (
            sets.join(shared_signatures, "set_id")
            .select("set_id", "doc_id", allocation.alias("taken"))
            .select(
                "set_id",
                "taken.signatures",
                (
                    F.ceil(F.col("taken.private_share") * 2**20) * 2**40 + tie_break
                ).alias("rank"),
            )
        )

    def _group_by_leader(
        self, sets: DataFrame, selected_signatures: DataFrame
    ) -> DataFrame:
        """Add each set's ``leader_id``, whether it matches that leader (``linked``), and its ``group``."""
        leader_aggs = F.min_by("set_id", "rank").alias("leader"), F.min("rank").alias(
            "leader_rank"
        )
        signature_leaders = materialize(
            selected_signatures.groupBy("signature").agg(
                *leader_aggs, F.count("*").alias("count")
            )
        )
        set_leaders = (
            salted_join(
                selected_signatures,
                signature_leaders,
                ["signature"],
                "inner",
                counts=signature_leaders,
            )
            .groupBy("set_id")
            .agg(F.min_by("leader", "leader_rank").alias("leader"))
        )
        overlap = F.size(F.array_intersect("tokens", "leader_tokens")).cast("bigint")
        total_size = F.size("tokens").cast("bigint") + F.size("leader_tokens")
        min_ratio = self.threshold / (1 + self.threshold)
        leaders = sets.toDF("leader", "leader_id", "leader_tokens")
        follower_counts = signature_leaders.groupBy("leader").agg(
            F.max("count").alias("count")
        )
        return materialize(
            salted_join(
                sets.join(set_leaders, "set_id"),
                leaders,
                ["leader"],
                counts=follower_counts,
            )
            .withColumn(
                "linked",
                overlap * min_ratio.denominator >= total_size * min_ratio.numerator,
            )
            .withColumn("group", F.col("leader") * 2 + F.col("linked").cast("bigint"))
            .select("set_id", "doc_id", "tokens", "leader_id", "linked", "group")
        )


def _get_representative_ids(members: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each shingle set, which represents its duplicates."""
    return members.groupBy("digest").agg(F.min("doc_id").alias("first_id"))


def _hash_tokens(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens, digest_size=16).digest()


def _owner(digest: bytes, band_number: int) -> int:
    """Derive a 64-bit key for a shingle set within a band."""
    return int.from_bytes(digest[:8], "little", signed=True) ^ band_number


def _rows(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    return (row.values.to_numpy().view(np.uint64) for row in list_array)


def _concat_as_int64(arrays: Iterator[np.ndarray]) -> np.ndarray:
    return np.concatenate(list(arrays)).view(np.int64)
