"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.operators.frames import aggregate, skew_join
from tablegate.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given integer pairs, return each ``node`` with its component's minimum node as ``root``; roots are omitted.

    Converges in few iterations, even on long chains. Neighbours are only aggregated and joined, never collected into
    a list, so nodes may have arbitrarily high degree.
    """
    oriented_df = (
        pairs_df.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = materialize(oriented_df.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    return (
        aggregate(endpoints_df, ["node"], tangled="count(*) > 1 AND bool_or(is_leaf)")
        .where("tangled")
        .isEmpty()
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = aggregate(
        edges, ["node"], smallest="min(root)"
    ).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbour_df, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges, aggregate(edges, ["node"], smallest="min(root)"), ["node"]
    )
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
