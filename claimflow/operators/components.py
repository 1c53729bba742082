"""Connected components, for grouping records that are linked through shared keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import lookup_join, disable_broadcast
from claimflow.sources.scratch import stage, stage_with_counters


def link_by_shared_key(
    node_keys: DataFrame, is_trusted: Column | None = None
) -> DataFrame:
    """Build (high, low) edges from each ``node`` to the minimum node with the same ``key``.

    Each key's nodes form a star, so a key shared by n nodes produces O(n) edges rather than O(n^2). If
    the aggregate condition ``is_trusted`` is given, only keys for which it is true produce edges.
    """
    is_shared = F.max("node") > F.min("node")
    min_node = F.when(
        is_shared if is_trusted is None else is_shared & is_trusted, F.min("node")
    )
    centers = disable_broadcast(
        node_keys.groupBy("key").agg(min_node.alias("low")).dropna()
    )
    return (
        lookup_join(node_keys, centers, ["key"], "inner")
        .filter("node > low")
        .selectExpr("node AS high", "low")
    )


def _find_parents(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbor as ``parent`` for each node that has a smaller neighbor."""
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("parent")
    )


def _with_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    return lookup_join(edges, _find_parents(edges, endpoint_col), [endpoint_col])


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the graph by replacing each node with its parent and dropping self-loops."""
    relabeled = _with_parent(edges, "low").selectExpr(
        "high", "coalesce(parent, low) AS low"
    )
    return (
        lookup_join(relabeled, _find_parents(edges, "high"), ["high"], "inner")
        .filter("parent <> low")
        .selectExpr("greatest(parent, low) AS high", "least(parent, low) AS low")
    )


def _run_large_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors (large-star), then smaller ones (small-star), to its minimum neighbor."""
    large_star = _with_parent(edges, "low").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )
    small_star = _with_parent(large_star, "high").selectExpr(
        "if(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low <> parent AS moved",
    )
    return small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def _converge_to_stars(edges: DataFrame) -> DataFrame:
    """Iterate until every edge points directly to its component's minimum node.

    Implements the large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Even long chains converge in few iterations, and the edge count never exceeds its initial value.
    """
    staged = stage_with_counters(edges.distinct(), {"unsettled": F.count("*")})
    while staged.counts["unsettled"]:
        staged = stage_with_counters(
            _run_large_small_star(staged.rows), {"unsettled": F.count_if("moved")}
        )
    return staged.rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum nodes themselves are omitted.

    Edges are (high, low) with high > low. Most components are small and are resolved by a single
    contraction, so the iterative algorithm only runs on the rest.
    """
    edges = stage(edges.distinct())
    roots = _converge_to_stars(_contract_edges(edges)).selectExpr(
        "high AS parent", "low AS root"
    )
    # A node smaller than all its neighbors is its own parent, but its component may still have a smaller root.
    with_self_loops = edges.unionByName(edges.selectExpr("low AS high", "low"))
    labeled = lookup_join(_find_parents(with_self_loops, "node"), roots, ["parent"])
    return labeled.selectExpr("node", "coalesce(root, parent) AS component").filter(
        "component < node"
    )
