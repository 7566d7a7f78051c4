"""Verify candidate clusters with exact Jaccard similarity, checking every edge that affects connected components.

A cluster that fits in one block is compared in a single task. A larger one is first compared against a pivot
document. Documents that match the pivot are already connected and need no pairwise comparison, so a group of
near-duplicates takes linear time. By the triangle inequality for Jaccard distance, they only need to be compared with
unmatched documents at a similar distance from the pivot. The unmatched documents then form a cluster of their own.
Once a pivot matches too small a fraction of a cluster, the rest is compared block by block or, if that shuffles fewer
texts, within each tree leaf. A long chain of revisions therefore also takes linear time.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from priceloom.llm.arrays import (
    UnionFind,
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_offsets,
)
from priceloom.llm.batches import map_groups, iter_group_pairs
from priceloom.llm.tables import stage_and_release
from priceloom.llm.tiles import (
    TILE_COLUMNS,
    block_count,
    replicate_to_grid_tiles,
    replicate_to_triangle_tiles,
)
from priceloom.llm.words import Shingles, WordBatch
from priceloom.operators.joins import union_all
from priceloom.session import get_shuffle_partitions

BLOCK_BYTES = 2 << 20
# Minimum weight of a document in bytes, which caps the number of documents per block.
MIN_WEIGHT = 2048
MIN_PIVOT_SHARE = 0.125
# Up to this many blocks, a document is replicated to fewer tiles than it has leaves.
FEW_BLOCKS = 16
# Documents that match a pivot are bucketed into this many rings by their distance from it.
RINGS = 4
MATRIX_CELLS = 1 << 22
ROUNDING_MARGIN = 1e-9


def verify_candidate_edges(
    members: DataFrame,
    leaves: DataFrame,
    documents: DataFrame,
    width: int,
    similarity: Fraction,
) -> DataFrame:
    """Return verified edges that give the same connected components as all matching pairs within each cluster.

    All inputs have ``doc_id``. In addition, ``members`` has ``neighbourhood`` (the cluster id), ``crowds`` and
    ``n_bytes``, ``leaves`` has ``node``, and ``documents`` has ``text``.
    """
    members = members.withColumns(
        {"weight": greatest("n_bytes", lit(MIN_WEIGHT)), "is_linked": lit(False)}
    )
    groups = _get_unresolved_groups(members, is_first_pass=True)
    texts, pivot_group_texts = _get_candidate_texts(members, groups, documents)
    pivot_edges, tiles = [], []
    while True:
        remaining = members.where("not is_linked").select(
            "doc_id", "neighbourhood", "crowds", "weight"
        )
        tiles.append(
            _build_exhaustive_tiles(remaining, groups.where("not needs_pivot"), leaves)
        )
        if groups.where("needs_pivot").count() == 0:
            break
        members = _pivot_distances(
            remaining, groups.where("needs_pivot"), pivot_group_texts, width, similarity
        )
        pivot_edges.append(
            members.where("is_linked").select("doc_id", col("pivot").alias("other_id"))
        )
        tiles.append(_build_ring_tiles(members, float(1 - similarity)))
        groups = _get_unresolved_groups(members, is_first_pass=False)

    keys = ["pivot", "part", *TILE_COLUMNS]
    tiled_texts = union_all(df.select("doc_id", *keys) for df in tiles).join(
        texts, "doc_id"
    )
    kernel = partial(_find_tile_edges, width, similarity)
    partitions = get_shuffle_partitions(texts.sparkSession)
    return union_all(
        [
            map_groups(
                tiled_texts, keys, kernel, "doc_id bigint, other_id bigint", partitions
            ),
            *pivot_edges,
        ]
    )


def _get_unresolved_groups(members: DataFrame, is_first_pass: bool) -> DataFrame:
    """Return ``blocks``, ``pivot`` and ``needs_pivot`` for each cluster with at least two unmatched documents."""
    is_unmatched = ~col("is_linked")
    blocks = block_count(when(is_unmatched, col("weight")), BLOCK_BYTES)
    has_shrunk = count_if("is_linked") >= MIN_PIVOT_SHARE * count("*")
    groups = members.groupBy("neighbourhood").agg(
        blocks.alias("blocks"),
        min_by("doc_id", when(is_unmatched, struct(-col("crowds"), "doc_id"))).alias(
            "pivot"
        ),
        ((blocks > 1) & (has_shrunk | lit(is_first_pass))).alias("needs_pivot"),
        count_if(is_unmatched).alias("size"),
    )
    return stage_and_release(groups.where("size > 1"))


def _get_candidate_texts(
    members: DataFrame, groups: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the texts of all ``groups`` and of those needing a pivot. Only the latter are reshuffled on each pass."""
    candidate_ids = stage_and_release(
        members.join(groups, "neighbourhood").select("doc_id", "needs_pivot")
    )
    texts = stage_and_release(documents.join(candidate_ids, "doc_id"))
    return texts.drop("needs_pivot"), texts.where("needs_pivot").drop("needs_pivot")


def _pivot_distances(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    width: int,
    similarity: Fraction,
) -> DataFrame:
    """Return the members of ``groups`` with their exact ``distance`` from the ``pivot`` and an ``is_linked`` flag."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hash_block = array(pmod(xxhash64("doc_id"), "blocks"))
    blocks = when(col("doc_id") == col("pivot"), all_blocks).otherwise(hash_block)
    block_rows = members.join(groups, "neighbourhood").join(texts, "doc_id")
    block_rows = block_rows.select(
        *members.columns, "pivot", explode(blocks).alias("block"), "text"
    )
    schema = (
        ", ".join(f"{name} bigint" for name in block_rows.columns[:-1])
        + ", distance double, is_linked boolean"
    )
    kernel = partial(_compare_blocks_to_pivot, width, similarity)
    partitions = get_shuffle_partitions(texts.sparkSession)
    distances = map_groups(block_rows, ["pivot", "block"], kernel, schema, partitions)
    return stage_and_release(distances.where("doc_id != pivot or block = 0"))


def _build_exhaustive_tiles(
    members: DataFrame, groups: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Build all-pairs comparison tiles for each group, or for each of its leaves if that produces fewer rows."""
    parts = members.join(groups, "neighbourhood").withColumn("part", lit(-1))
    large_groups = groups.where(col("blocks") > FEW_BLOCKS)
    if large_groups.count():
        leaf_members = members.join(
            large_groups.select("neighbourhood", "pivot"), "neighbourhood"
        )
        leaf_members = leaf_members.join(
            leaves.withColumnRenamed("node", "part"), "doc_id"
        )
        size_aggs = [
            block_count(col("weight"), BLOCK_BYTES).alias("blocks"),
            count("*").alias("size"),
        ]
        leaf_sizes = stage_and_release(
            leaf_members.groupBy("pivot", "part").agg(*size_aggs).where("size > 1")
        )
        costs = leaf_sizes.groupBy("pivot").agg(
            F.sum(col("blocks") * col("size")).alias("leaf_rows")
        )
        sparse_groups = stage_and_release(
            costs.join(large_groups, "pivot")
            .where("leaf_rows < blocks * size")
            .select("pivot")
        )
        leaf_parts = leaf_members.join(
            leaf_sizes.join(sparse_groups, "pivot"), ["pivot", "part"]
        )
        parts = union_all([parts.join(sparse_groups, "pivot", "left_anti"), leaf_parts])
    return replicate_to_triangle_tiles(parts, col("blocks"), "doc_id")


def _build_ring_tiles(members: DataFrame, radius: float) -> DataFrame:
    """Build tiles that compare each distance ring of pivot matches with the unmatched documents within range."""
    ring = floor(col("distance") * RINGS / (radius + ROUNDING_MARGIN))
    matched = members.where("is_linked").withColumn("part", ring)
    rings = matched.groupBy("pivot", "part").agg(
        (F.max("distance") + radius + ROUNDING_MARGIN).alias("reach")
    )
    unmatched = (
        members.where("not is_linked")
        .join(stage_and_release(rings), "pivot")
        .where("distance <= reach")
    )
    candidates = union_all([matched, unmatched])
    return replicate_to_grid_tiles(
        candidates,
        ["pivot", "part"],
        col("is_linked"),
        col("weight"),
        BLOCK_BYTES,
        "doc_id",
    )


def _compare_blocks_to_pivot(
    width: int, similarity: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    for block in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
        shingles, docs = Shingles(WordBatch(block["text"]), width).sets()
        pivot = np.argmax(block["doc_id"].to_numpy() == block["pivot"].to_numpy())
        shingle_ids = offsets_to_group_ids(find_run_offsets(shingles))
        sizes = np.bincount(docs)
        intersection = np.bincount(
            docs[np.isin(shingle_ids, shingle_ids[docs == pivot], kind="table")],
            minlength=len(block),
        )
        union = sizes + sizes[pivot] - intersection
        yield [
            *block.columns[:-1],
            1 - intersection / union,
            _meets_jaccard_threshold(intersection, union, similarity),
        ]


def _find_tile_edges(
    width: int, similarity: Fraction, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    edges = []
    for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
        shingles, docs = Shingles(WordBatch(tile["text"]), width).sets()
        sizes = np.bincount(docs)
        intersection = _compute_intersection_sizes(shingles, docs, len(tile))
        union_find = UnionFind(len(tile))
        for offset in range(0, len(tile), 256):
            rows = slice(offset, offset + 256)
            left, right = np.nonzero(
                _meets_jaccard_threshold(
                    intersection[rows],
                    sizes[rows, None] + sizes - intersection[rows],
                    similarity,
                )
            )
            union_find.link(left + offset, right)
        edges.append(union_find.edges(tile["doc_id"].to_numpy()))
    yield list(np.hstack(edges))


def _compute_intersection_sizes(
    shingles: np.ndarray, docs: np.ndarray, n_docs: int
) -> np.ndarray:
    """Count the shingles shared by each pair of documents. Only entries above the diagonal are valid.

    Shingles with a low document frequency are counted pairwise, the rest by multiplying incidence matrices in chunks.
    """
    doc_freqs = np.diff(find_run_offsets(shingles))
    intersection = np.zeros((n_docs, n_docs), np.int32)
    is_frequent = doc_freqs > max(1, n_docs // 32)
    if (is_rare := (doc_freqs > 1) & ~is_frequent).any():
        rare_docs = docs[np.repeat(is_rare, doc_freqs)]
        for left, right in iter_group_pairs(sizes_to_offsets(doc_freqs[is_rare])):
            np.add.at(
                intersection.ravel(),
                rare_docs[left] * n_docs + rare_docs[right],
                np.int32(1),
            )
    docs = docs[np.repeat(is_frequent, doc_freqs)]
    bounds = sizes_to_offsets(doc_freqs[is_frequent])
    chunk_size = max(1, MATRIX_CELLS // n_docs)
    for offset in range(0, len(bounds) - 1, chunk_size):
        chunk_bounds = bounds[offset : offset + chunk_size + 1]
        incidence = np.zeros((len(chunk_bounds) - 1, n_docs), np.float32)
        incidence[
            offsets_to_group_ids(chunk_bounds), docs[chunk_bounds[0] : chunk_bounds[-1]]
        ] = 1
        intersection += (incidence.T @ incidence).astype(np.int32)
    return intersection


def _meets_jaccard_threshold(
    intersection: np.ndarray, union: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return (
        intersection.astype(np.int64) * similarity.denominator
        >= union * similarity.numerator
    )
