"""Cosine similarity graph construction using locality-sensitive hashing (LSH) to avoid comparing all pairs.

Vectors are hashed into buckets by the nearest axis of random rotations (cross-polytope LSH; Andoni, Indyk,
Laarhoven, Razenshteyn, Schmidt, 2015), using enough independent hash tables that a pair at the threshold collides
with high probability. The search within each bucket is exact, and only a spanning forest of the matches is emitted.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    pmod,
    sequence,
    when,
    xxhash64,
)

from priceloom.functions.vectors import is_valid_vector, to_normalized_matrix
from priceloom.operators.joins import join_aggregate, union_all
from priceloom.operators.ranking import top_n_per_group
from priceloom.sources.scratch import stage

MEAN_BUCKET_ROWS = 256
MAX_TILE_ROWS = 2048
# Search for another core only if the previous one covered at least this fraction of its bucket.
MIN_CORE_SHARE = 0.05
_CALIBRATION_PAIRS = 20_000
_PIVOT_DRAWS = 128


def build_similarity_edges(
    vectors: DataFrame,
    length: int,
    threshold: float,
    recall: float = 0.99,
    max_tile_rows: int = MAX_TILE_ROWS,
) -> DataFrame:
    """Return edges (``id``, ``other``) connecting vectors whose cosine similarity is at least ``threshold``.

    The input needs ``id`` and ``vector`` columns. The endpoints of an edge are always connected by a path of true
    matches. A pair exactly at the threshold is connected with probability ``recall``, and more similar pairs with
    higher probability. Invalid vectors produce no edges.
    """
    valid_vectors = vectors.where(is_valid_vector(col("vector"), length))
    deduplicated = stage(
        valid_vectors.groupBy("vector").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    num_vectors, max_copies = deduplicated.agg(count("*"), F.max("copies")).first()
    hashed = stage(
        _with_lsh_buckets(
            deduplicated, _generate_rotations(num_vectors, length, threshold, recall)
        )
    )
    members = hashed.select("id", "vector", explode("buckets").alias("bucket"))
    edges = _build_bucket_edges(members, threshold, max_tile_rows)
    if num_vectors and max_copies > 1:
        duplicates = deduplicated.where(col("copies") > 1).select(
            "vector", col("id").alias("other")
        )
        edges.append(
            join_aggregate(valid_vectors, duplicates, ["vector"], "inner").select(
                "id", "other"
            )
        )
    return union_all(edges)


def _generate_rotations(
    num_vectors: int, length: int, threshold: float, recall: float
) -> np.ndarray:
    """Return orthonormal axes indexed by (table, hash function, coordinate, axis). A bucket is one axis per hash."""
    rng = np.random.default_rng(0)
    num_buckets = max(2.0, num_vectors / MEAN_BUCKET_ROWS)
    num_hashes = math.ceil(math.log(num_buckets, 2 * length))
    num_axes = min(length, math.ceil(num_buckets ** (1 / num_hashes) / 2))

    bases = np.linalg.qr(rng.standard_normal((_CALIBRATION_PAIRS, length, 2))).Q[
        :, :num_axes
    ]
    neighbours = bases @ [threshold, math.sqrt(1 - threshold**2)]
    collision_prob = min(
        recall,
        np.mean(_nearest_axis(bases[..., 0]) == _nearest_axis(neighbours))
        ** num_hashes,
    )
    num_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    return np.linalg.qr(
        rng.standard_normal((num_tables, num_hashes, length, num_axes))
    ).Q


def _nearest_axis(coordinates: np.ndarray) -> np.ndarray:
    """Return the index of the signed axis onto which each vector has the largest projection."""
    return np.concatenate([coordinates, -coordinates], axis=-1).argmax(axis=-1)


def _with_lsh_buckets(vectors: DataFrame, rotations: np.ndarray) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_tables, _, _, num_axes = rotations.shape
        for batch in batches:
            unit_vectors = to_normalized_matrix(batch["vector"])
            buckets = np.tile(np.arange(num_tables), (len(unit_vectors), 1))
            for table, table_rotations in enumerate(rotations):
                for rotation in table_rotations:
                    buckets[:, table] = buckets[
                        :, table
                    ] * 2 * num_axes + _nearest_axis(unit_vectors @ rotation)
            offsets = np.arange(0, buckets.size + 1, num_tables, dtype=np.int32)
            yield batch.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    vectors = vectors.select("id", "vector")
    return vectors.mapInArrow(
        add_buckets, f"{vectors.schema.toDDL()}, buckets array<bigint>"
    )


def _build_bucket_edges(
    members: DataFrame, threshold: float, max_tile_rows: int
) -> list[DataFrame]:
    """Build spanning edges for every bucket, with a bounded number of vectors in memory per task.

    Oversized buckets are mostly caused by clusters. Members found to be connected to the bucket's pivot form a core,
    which needs no internal comparisons. The remainder is searched for another core until it fits in a task or stops
    shrinking.
    """
    hot_buckets = stage(
        members.groupBy("bucket")
        .count()
        .where(col("count") > max_tile_rows)
        .select("bucket")
    )
    if hot_buckets.isEmpty():
        return [_tile_edges(members, ["bucket"], threshold)]

    edges = [
        _tile_edges(
            members.join(hot_buckets, "bucket", "left_anti"), ["bucket"], threshold
        )
    ]
    while not hot_buckets.isEmpty():
        hot_rows = members.join(hot_buckets, "bucket", "left_semi")
        hot_rows = stage(
            _with_core_membership(
                join_aggregate(
                    hot_rows, _select_pivots(hot_rows, threshold), ["bucket"]
                ),
                threshold,
            )
        )
        in_core = col("in_core")
        non_core_count = count_if(~col("in_core"))
        bucket_stats = hot_rows.groupBy("bucket").agg(
            F.min(when(~in_core, col("angle"))).alias("nearest_rest"),
            F.max(when(in_core, col("angle"))).alias("furthest_core"),
            (
                (non_core_count > max_tile_rows)
                & (count_if(in_core) >= MIN_CORE_SHARE * count("*"))
            ).alias("goes_on"),
        )
        bucket_stats = stage(bucket_stats)
        tiles = _assign_tiles(
            hot_rows.join(bucket_stats, "bucket"), math.acos(threshold), max_tile_rows
        )
        edges.append(
            hot_rows.where(in_core).select("id", col("pivot_id").alias("other"))
        )
        edges.append(_tile_edges(tiles, ["bucket", "low", "high"], threshold))
        members = hot_rows.where(~in_core).select(*members.columns)
        hot_buckets = bucket_stats.where("goes_on")
    return edges


def _select_pivots(members: DataFrame, threshold: float) -> DataFrame:
    """Select the highest-degree member of a sample of each bucket. The choice affects only performance."""

    def select_highest_degree(table: pa.Table) -> pa.Table:
        unit_vectors = to_normalized_matrix(table["vector"])
        return table.take(
            [
                np.count_nonzero(
                    unit_vectors @ unit_vectors.T >= threshold, axis=1
                ).argmax()
            ]
        )

    sample = top_n_per_group(
        members, ["bucket"], [xxhash64("id", "bucket")], _PIVOT_DRAWS
    )
    pivots = sample.groupBy("bucket").applyInArrow(select_highest_degree, sample.schema)
    return pivots.select(
        "bucket", col("id").alias("pivot_id"), col("vector").alias("pivot")
    )


def _with_core_membership(members: DataFrame, threshold: float) -> DataFrame:
    """Replace ``pivot`` with the ``angle`` to it and an ``in_core`` flag for rows connected to it within their batch.

    Transitive matches matter for sparse clusters, where any one member directly matches only part of the cluster.
    """

    def flag_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_normalized_matrix(batch["vector"])
            buckets = batch["bucket"].to_numpy()
            similarity = (
                (unit_vectors * to_normalized_matrix(batch["pivot"]))
                .sum(axis=1)
                .clip(-1, 1)
            )
            in_core = similarity >= threshold
            for bucket in np.unique(buckets[~in_core]):
                frontier = np.flatnonzero((buckets == bucket) & in_core)
                while len(frontier):
                    unvisited = np.flatnonzero((buckets == bucket) & ~in_core)
                    frontier = unvisited[
                        (
                            unit_vectors[unvisited] @ unit_vectors[frontier].T
                            >= threshold
                        ).any(axis=1)
                    ]
                    in_core[frontier] = True
            with_angle = batch.drop_columns("pivot").append_column(
                "angle", pa.array(np.arccos(similarity))
            )
            yield with_angle.append_column("in_core", pa.array(in_core))

    return members.mapInArrow(
        flag_core_members,
        f"{members.drop('pivot').schema.toDDL()}, angle double, in_core boolean",
    )


def _assign_tiles(
    members: DataFrame, max_angle: float, max_tile_rows: int
) -> DataFrame:
    """Shard the core and non-core members, and assign each pair of shards to be compared to a tile.

    Non-core shards are compared with each other only in the bucket's last iteration, when ``goes_on`` is false.

    By the triangle inequality, two vectors whose angles to the pivot differ by more than ``max_angle`` cannot match.
    This prunes core members close to the pivot, such as near-duplicates, and non-core members far from the pivot
    when they are compared only with the core.
    """
    angle = col("angle")
    is_non_core = ~col("in_core")
    has_next_pass = col("goes_on")
    can_match_core = angle <= col("furthest_core") + max_angle
    candidates = members.where(
        (angle >= col("nearest_rest") - max_angle) & (can_match_core | ~has_next_pass)
    )
    shard_counts = candidates.groupBy("bucket").agg(
        ceil(2 * count_if(is_non_core) / max_tile_rows).alias("rest_shards"),
        ceil(2 * count_if(~is_non_core) / max_tile_rows).alias("core_shards"),
    )
    non_core_shards = col("rest_shards")
    core_shards = col("core_shards")
    id_hash = xxhash64("id")
    shard = when(is_non_core, pmod(id_hash, non_core_shards)).otherwise(
        non_core_shards + pmod(id_hash, core_shards)
    )
    first = (is_non_core & has_next_pass).cast("int") * non_core_shards
    last = non_core_shards + is_non_core.cast("int") * core_shards - 1
    return (
        join_aggregate(candidates, shard_counts, ["bucket"])
        .withColumn("shard", shard)
        .withColumn("partner", explode(when(first <= last, sequence(first, last))))
        .withColumns(
            {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
        )
    )


def _tile_edges(members: DataFrame, tile: list[str], threshold: float) -> DataFrame:
    def build_spanning_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        unit_vectors = to_normalized_matrix(table["vector"])
        roots = _label_components(unit_vectors @ unit_vectors.T >= threshold)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "id": table["id"].take(non_roots),
                "other": table["id"].take(roots[non_roots]),
            }
        )

    return (
        members.select(*tile, "id", "vector")
        .groupBy(*tile)
        .applyInArrow(build_spanning_edges, "id bigint, other bigint")
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = np.count_nonzero(adjacency, axis=1) > 1
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier] = False
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
