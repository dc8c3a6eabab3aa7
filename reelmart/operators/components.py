"""Connected components by alternating star contractions.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths
shrink geometrically, the edge count never grows, and no node's adjacency list is collected in a
single task: each step is an aggregation and a skew-safe join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookup import join_dimensions
from reelmart.sources.scratch import materialize, release


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    ``src_col`` and ``dst_col`` hold the integer endpoints of undirected edges. Root nodes do not
    get a row of their own.
    """
    oriented_edges = edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    links = materialize(oriented_edges.distinct(), "components")
    while not _is_star_forest(links):
        for contract in (_link_to_min_parent, _compress_paths):
            previous_links = links
            links = materialize(contract(links), "components")
            release(previous_links)
    return links.withColumnRenamed("parent", "root")


def _find_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_min_parent(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    return (
        join_dimensions(links, {"node": _find_min_parents(links)}, row_id="parent")
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _compress_paths(links: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _find_min_parents(links).withColumnRenamed("node", "parent")
    return (
        join_dimensions(links, {"parent": grandparents}, row_id="node", how="left")
        .selectExpr("node", "coalesce(lowest, parent) AS parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge, counting both endpoints."""
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0
