"""Connected components by alternating star contractions (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii, 2014).

The number of edges never grows, and the number of iterations is polylogarithmic even for a long chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from priceloom.operators.joins import join_aggregate
from priceloom.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest id in its component (``root``).

    Roots and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = stage(oriented_edges.where(col("node") != col("root")).distinct())
    while not _has_converged(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    min_neighbors = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("least")
    )
    return stage(
        join_aggregate(edges, min_neighbors, ["root"])
        .select("node", coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return stage(
        join_aggregate(edges, min_neighbors, ["node"])
        .select(node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has no other edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "id"))
    return (
        endpoints.groupBy("id")
        .agg((F.max("is_upper") * count("*")).alias("links"))
        .where("links > 1")
        .isEmpty()
    )
