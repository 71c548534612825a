"""Traversal of parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import salted_join
from tickerloom.scratch import materialize


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root``, ``depth`` and ``family_size`` of each node.

    A root is a node whose parent is null or does not exist. ``family_size`` is the number of nodes
    with the same root. All three columns are null for a node that is in a cycle or leads into one.

    Only non-leaf nodes are traversed, once each regardless of their number of children. Every node
    is then joined to its parent's result.
    """
    nodes = df.select(
        F.col(node_col).alias("_node"), F.col(parent_col).alias("_parent")
    )
    child_counts = df.groupBy(F.col(parent_col).alias("_node")).agg(
        F.count("*").alias("_children")
    )
    parents = _resolve_roots(materialize(nodes.join(child_counts, "_node")))

    is_resolved = F.col("_done")
    tree_sizes = (
        parents.filter(is_resolved)
        .groupBy("_ancestor")
        .agg((F.sum("_children") + 1).alias("_size"))
    )
    parent_lookup = salted_join(parents, tree_sizes, ["_ancestor"])
    parent_lookup = parent_lookup.withColumnRenamed("_node", "_parent")
    joined_df = salted_join(nodes, parent_lookup, ["_parent"])

    is_root = is_resolved.isNull()
    size = F.when(is_root, F.coalesce("_own_size", F.lit(1))).otherwise(F.col("_size"))
    return joined_df.join(
        tree_sizes.toDF("_node", "_own_size"), "_node", "left"
    ).select(
        F.col("_node").alias(node_col),
        F.when(is_root, F.col("_node"))
        .when(is_resolved, F.col("_ancestor"))
        .alias("root"),
        F.when(is_root, 0).when(is_resolved, F.col("_depth") + 1).alias("depth"),
        size.alias("family_size"),
    )


def _resolve_roots(nodes: DataFrame) -> DataFrame:
    """Set each node's ``_ancestor`` to its root, marking nodes that reach one as ``_done``.

    Uses pointer jumping, so the number of iterations is logarithmic in the maximum depth. If an
    iteration resolves no new nodes, only cycles remain and the loop stops.
    """
    node_lookup = nodes.selectExpr("_node AS _parent", "_node AS _known")
    has_parent = F.col("_known").isNotNull()
    pointers = materialize(
        salted_join(nodes, node_lookup, ["_parent"]).select(
            "_node",
            "_children",
            F.coalesce("_known", "_node").alias("_ancestor"),
            has_parent.cast("bigint").alias("_depth"),
            (~has_parent).alias("_done"),
        )
    )
    is_unresolved = ~F.col("_done")
    previous_count = None
    unresolved_count = pointers.filter(is_unresolved).count()
    while unresolved_count not in (0, previous_count):
        advanced_df = _jump_pointers(pointers.filter(is_unresolved), pointers)
        pointers = materialize(pointers.filter(~is_unresolved).unionByName(advanced_df))
        previous_count = unresolved_count
        unresolved_count = pointers.filter(is_unresolved).count()
    return pointers


def _jump_pointers(unresolved_df: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each unresolved node to its ancestor's ancestor. A root points to itself."""
    next_hops = pointers.selectExpr(
        "_node AS _ancestor",
        "_ancestor AS _next",
        "_depth AS _distance",
        "_done AS _arrives",
    )
    return salted_join(unresolved_df, next_hops, ["_ancestor"]).selectExpr(
        "_node",
        "_children",
        "_next AS _ancestor",
        "_depth + _distance AS _depth",
        "_arrives AS _done",
    )
