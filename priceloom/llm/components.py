"""Connected components for graphs with mostly redundant edges."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from priceloom.llm.arrays import UnionFind
from priceloom.llm.batches import map_batches
from priceloom.llm.tables import stage_and_release
from priceloom.operators.components import connected_components

TASK_EDGES = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the minimum id in its component.

    Root nodes have no row of their own. Each task first contracts about ``TASK_EDGES`` edges into star graphs. If there
    are multiple partitions, the stars are then merged across the cluster, which takes fewer passes than the raw edges.
    """
    edges = stage_and_release(edges.toDF("node", "root"))
    n_partitions = max(1, math.ceil(edges.count() / TASK_EDGES))
    star_edges = map_batches(
        edges.coalesce(n_partitions),
        partial(_contract_partition_edges, TASK_EDGES),
        "node bigint, root bigint",
    )
    return (
        connected_components(star_edges)
        if n_partitions > 1
        else stage_and_release(star_edges)
    )


def _contract_partition_edges(
    portion: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    buffer = []
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        if sum(chunk.shape[1] for chunk in buffer) >= portion:
            yield _to_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> list[np.ndarray]:
    ids, endpoints = np.unique(edges, return_inverse=True)
    union_find = UnionFind(len(ids))
    union_find.link(*endpoints)
    return union_find.edges(ids)
