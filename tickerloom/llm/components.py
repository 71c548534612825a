"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import salted_join
from tickerloom.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two columns of node ids. Roots are not listed as nodes, and
    self-loops and edges with a null endpoint are ignored. Each iteration preserves connectivity,
    never increases the edge count and shortens paths, so the number of iterations is logarithmic
    in the longest path. Each node's minimum neighbour is partially aggregated before any shuffle,
    and joins are salted to handle skew from high-degree nodes.
    """
    valid_edges = links.dropna().toDF("one", "other").filter("one <> other")
    directed_edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = materialize(directed_edges.distinct())
    steps = itertools.cycle([_apply_small_star, _apply_large_star])
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges).distinct())
    return edges


def _get_min_neighbours(links: DataFrame, key_name: str) -> DataFrame:
    return links.groupBy(F.col("node").alias(key_name)).agg(
        F.min("root").alias("smallest")
    )


def _apply_large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(links, _get_min_neighbours(links, "root"), ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _apply_small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(links, _get_min_neighbours(links, "node"), ["node"])
    return joined.select(relinked_node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node has exactly one root, and no root has a root of its own."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("links")
    )
    return degrees.filter("is_node = 1 AND links > 1").count() == 0
