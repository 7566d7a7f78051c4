"""Ancestor lookup in parent-child hierarchies of arbitrary depth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct, when

from priceloom.sources.scratch import stage

HOPS_PER_PASS = 5


def find_nearest_ancestor(
    nodes: DataFrame,
    node_col: str,
    parent_col: str,
    condition: Column,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Map each node to the ``ancestor_id`` and ``attributes`` of its nearest ancestor matching ``condition``.

    A matching node is its own ancestor. Nodes that reach no match, due to a missing parent or a cycle, are omitted.
    Uses pointer jumping, so the number of passes is logarithmic in the depth.
    """
    pointers = nodes.select(
        node_col,
        when(condition, col(node_col)).otherwise(col(parent_col)).alias("_up"),
        when(condition, struct(col(node_col).alias("ancestor_id"), *attributes)).alias(
            "_found"
        ),
    )
    prev_resolved_count = None
    while True:
        jump_table = pointers.toDF("_up", "_beyond", "_found")
        for _ in range(HOPS_PER_PASS):
            joined = pointers.drop("_found").join(jump_table, "_up")
            pointers = joined.select(node_col, col("_beyond").alias("_up"), "_found")
        pointers = stage(pointers)
        resolved_count, total_count = pointers.agg(count("_found"), count("*")).first()
        if resolved_count in (total_count, prev_resolved_count):
            return pointers.where(col("_found").isNotNull()).select(
                node_col, "_found.*"
            )
        prev_resolved_count = resolved_count
