"""Find duplicate embeddings within each label by cosine similarity, using an inverted multi-index.

Each distinct vector is indexed in its nearest grid cell and, as a query, probes its few nearest cells. Cells are
grouped into shards, each query is sent once to every shard it probes, and tasks compare queries with the vectors
indexed in the probed cells. Tasks return neighbour counts and spanning edges, never the full list of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    exists,
    explode,
    floor,
    forall,
    lit,
    size,
    transform,
    when,
    xxhash64,
)

from priceloom.llm.arrays import (
    UnionFind,
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_offsets,
)
from priceloom.llm.batches import make_batch_udf, to_list_array, map_groups, record
from priceloom.llm.components import components
from priceloom.llm.multi_index.grid import (
    MultiIndexGrid,
    find_similar_pairs,
    fit_grid,
    normalize_vectors,
)
from priceloom.llm.multi_index.hubs import HubCentroids, find_hubs
from priceloom.llm.tables import (
    deduplicate_by_key,
    stage_and_release,
    with_struct_fields,
)
from priceloom.llm.tiles import TILE_COLUMNS, replicate_to_grid_tiles
from priceloom.session import get_shuffle_partitions

CELL_VECTORS = 16
MIN_SAMPLES_PER_CENTROID = 16
MIN_SAMPLES_PER_HUB = 32
# A task holds one block of indexed vectors and one of queries, each with about this many scalar values.
BLOCK_VALUES = 1 << 19
# Cap on the number of scalar values in the training sample.
MAX_SAMPLE_VALUES = 1 << 23


@dataclass(frozen=True)
class _VectorIndex:
    dimensions: int
    grid: MultiIndexGrid
    visits: int
    hubs: HubCentroids

    def place(self, vectors: pa.Array, groups: pa.Array) -> pa.Array:
        """Return each vector's nearest cells, assigned hub and hubs to probe.

        Vectors whose dimension differs from the index's share one cell, so they are compared exhaustively.
        """
        dim_matches = vectors.value_lengths().to_numpy() == self.dimensions
        cells = np.tile(np.arange(self.visits, dtype=np.int32), (len(dim_matches), 1))
        hub_ids = np.full(len(dim_matches), -1)
        hub_probe_mask = np.zeros((len(dim_matches), len(self.hubs.groups)), bool)
        if dim_matches.any():
            normalized = normalize_vectors(vectors.filter(dim_matches))
            cells[dim_matches] = self.grid.nearest_cells(normalized, self.visits)
            hub_ids[dim_matches], hub_probe_mask[dim_matches] = self.hubs.place(
                normalized, groups.to_numpy()[dim_matches]
            )
        cell_lists = to_list_array(
            cells.ravel(), np.arange(len(dim_matches) + 1) * self.visits
        )
        return record(
            cells=cell_lists,
            hub=hub_ids,
            near_hubs=to_list_array(
                np.nonzero(hub_probe_mask)[1], sizes_to_offsets(hub_probe_mask.sum(1))
            ),
        )


def find_embedding_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.99,
    max_sample: int = 32_768,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``cosine``.

    Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns. Returns one row per vector with ``vec_id``,
    ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id).
    At most ``max_sample`` vectors are used to fit the codebooks and to calibrate the number of cells to probe, so that
    a pair exactly at the threshold is found with probability ``recall``. Every vector is indexed, and pairs below the
    threshold are never linked.

    A row has no links if its id or label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked; identical ones always are. Rows are
    deduplicated by id, keeping the greatest row. Empty input gives an empty result.
    """
    if not 0 < cosine < 1 or not 0 < recall <= 1:
        raise ValueError("cosine must lie in (0, 1) and recall in (0, 1]")
    deduplicated = _deduplicate_by_vec_id(embeddings)
    valid_vectors = _filter_valid_vectors(deduplicated)
    distinct_vectors = valid_vectors.groupBy("label", "dimensions", "embedding").agg(
        F.min("vec_id").alias("original"), count("*").alias("copies")
    )
    distinct_vectors = stage_and_release(distinct_vectors)
    matches = stage_and_release(
        _find_similar_vectors(distinct_vectors, cosine, recall, max_sample)
    )
    exact_duplicate_counts = distinct_vectors.where("copies > 1").select(
        "original", col("copies") - 1
    )
    partial_counts = matches.select("original", "links").union(exact_duplicate_counts)
    link_counts = partial_counts.groupBy("original").agg(F.sum("links").alias("links"))
    roots = components(matches.select("original", "other_id")).toDF("original", "root")
    counts_with_roots = stage_and_release(link_counts.join(roots, "original", "left"))

    exact_duplicates = valid_vectors.join(
        distinct_vectors.where("copies > 1"), ["label", "embedding"]
    ).select("vec_id", "original")
    id_mapping = deduplicated.select("vec_id").join(
        stage_and_release(exact_duplicates), "vec_id", "left"
    )
    annotated = id_mapping.withColumn("original", coalesce("original", "vec_id")).join(
        counts_with_roots, "original", "left"
    )
    component_id = coalesce("root", "original")
    return annotated.select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    cosine: float = 0.93,
    sample_every: int = 20,
) -> float:
    """Return the fraction of true links that ``result`` reports for vectors whose id is divisible by ``sample_every``.

    Ground truth comes from a tiled brute-force comparison with all rows. Recall is 1 if there are no true links.
    """
    valid_vectors = _filter_valid_vectors(_deduplicate_by_vec_id(embeddings))
    groups = valid_vectors.groupBy("label", "dimensions").agg(
        F.min("vec_id").alias("group")
    )
    corpus = valid_vectors.join(
        stage_and_release(groups), ["label", "dimensions"]
    ).select("group", "vec_id", "embedding")
    queries = corpus.where(col("vec_id") % sample_every == 0).withColumn(
        "is_query", lit(True)
    )
    combined = queries.union(corpus.withColumn("is_query", lit(False)))
    tiles = replicate_to_grid_tiles(
        combined, ["group"], col("is_query"), size("embedding"), BLOCK_VALUES, "vec_id"
    )

    def count_links(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[list]:
        for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            vectors, ids = (
                normalize_vectors(tile["embedding"]),
                tile["vec_id"].to_numpy(),
            )
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            pairs = find_similar_pairs(vectors[is_query], vectors[~is_query], cosine)
            yield [
                [
                    np.count_nonzero(ids[is_query][left] != ids[~is_query][right])
                    for left, right in pairs
                ]
            ]

    true_links = (
        map_groups(tiles, ["group", *TILE_COLUMNS], count_links, "links bigint")
        .agg(F.sum("links"))
        .first()[0]
    )
    reported_links = (
        result.where(col("vec_id") % sample_every == 0).agg(F.sum("n_links")).first()[0]
    )
    return reported_links / true_links if true_links else 1.0


def _deduplicate_by_vec_id(embeddings: DataFrame) -> DataFrame:
    projected = embeddings.select(col("vec_id").cast("long"), "embedding", "label")
    return deduplicate_by_key(projected, "vec_id", "embedding", "label")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        df.dropna()
        .where(is_finite & is_nonzero)
        .withColumn("dimensions", size("embedding"))
    )


def _find_similar_vectors(
    distinct_vectors: DataFrame, cosine: float, recall: float, max_sample: int
) -> DataFrame:
    """Return rows of a vector id (``original``), a partial ``links`` count and an ``other_id`` in its component."""
    groups = distinct_vectors.groupBy("label", "dimensions").agg(
        F.min("original").alias("group"), count("*").alias("size")
    )
    groups = stage_and_release(groups.where("size > 1"))
    vectors = distinct_vectors.join(groups, ["label", "dimensions"])
    index = _fit_index(vectors, groups, cosine, recall, max_sample)
    if not index:
        return vectors.select(
            "original", col("size").alias("links"), col("group").alias("other_id")
        )
    assign_udf = make_batch_udf(
        index.place, "cells array<int>, hub bigint, near_hubs array<bigint>"
    )
    assigned = stage_and_release(
        with_struct_fields(vectors, assign_udf("embedding", "group"))
    )

    # A shard is a contiguous range of cells that fills half a block on average. Each hub has its own negative shard id.
    def cell_to_shard(cell: Column) -> Column:
        return floor(
            cell
            * ceil(2 * col("size") * col("dimensions") / BLOCK_VALUES)
            / index.grid.side**2
        )

    hub_shards = transform("near_hubs", lambda hub: -1 - hub)
    assigned_shard = when(col("hub") < 0, cell_to_shard(col("cells")[0])).otherwise(
        -1 - col("hub")
    )
    probed_shards = when(
        col("hub") < 0, array_union(transform("cells", cell_to_shard), hub_shards)
    ).otherwise(hub_shards)
    # Each query row keeps only its assigned cell and the cells it probes in this shard.
    probed_cells = F.filter(
        "cells",
        lambda cell, position: (position == 0) | (cell_to_shard(cell) == col("shard")),
    )
    columns = ["group", "shard", "original", "copies", "embedding"]
    indexed = assigned.withColumn("shard", assigned_shard).select(
        *columns, "cells", lit(True).alias("resides")
    )
    combined = indexed.union(
        assigned.withColumn("shard", explode(probed_shards)).select(
            *columns, probed_cells, lit(False)
        )
    )
    tiles = replicate_to_grid_tiles(
        combined,
        ["group", "shard"],
        col("resides"),
        size("embedding"),
        BLOCK_VALUES,
        "original",
    )
    schema = "original bigint, links bigint, other_id bigint"
    num_partitions = get_shuffle_partitions(distinct_vectors.sparkSession)
    verified = map_groups(
        tiles,
        ["group", "shard", *TILE_COLUMNS],
        partial(_verify_tiles, cosine),
        schema,
        num_partitions,
    )
    return (
        verified.union(_count_intra_hub_edges(assigned.where("hub >= 0")))
        if len(index.hubs.groups)
        else verified
    )


def _count_intra_hub_edges(members: DataFrame) -> DataFrame:
    hub_stats = members.groupBy("hub").agg(
        F.sum("copies").alias("total"), F.min("original").alias("first_id")
    )
    return members.join(stage_and_release(hub_stats), "hub").select(
        "original", col("total") - col("copies"), "first_id"
    )


def _fit_index(
    vectors: DataFrame, groups: DataFrame, cosine: float, recall: float, max_sample: int
) -> _VectorIndex | None:
    """Fit an index for the most common dimension, sized for the largest group. Return None if there are no groups."""
    dimension_stats = groups.groupBy("dimensions").agg(
        F.sum("size").alias("total"), F.max("size")
    )
    most_common = dimension_stats.orderBy(desc("total"), "dimensions").first()
    if not most_common:
        return None
    dimensions, num_vectors, max_group_size = most_common
    eligible = vectors.withColumn("lot", xxhash64("original") / 2.0**64 + 0.5)
    eligible = eligible.where(col("dimensions") == dimensions)
    sample_size = max(1, min(max_sample, MAX_SAMPLE_VALUES // dimensions))
    sampled_rows = (
        eligible.where(col("lot") < (sample_size + 100) / num_vectors)
        .orderBy("lot")
        .limit(sample_size)
        .select("embedding", "group")
    )
    sampled_rows = sampled_rows.toArrow()
    sample = normalize_vectors(sampled_rows["embedding"].combine_chunks())
    grid = fit_grid(
        sample,
        max(
            1,
            min(
                math.isqrt(max_group_size // CELL_VECTORS),
                len(sample) // MIN_SAMPLES_PER_CENTROID,
            ),
        ),
    )
    # Treat a cluster as a hub once it would fill a quarter of a block.
    min_members = max(
        MIN_SAMPLES_PER_HUB,
        BLOCK_VALUES // 4 // dimensions * len(sample) // num_vectors,
    )
    hubs = find_hubs(sample, sampled_rows["group"].to_numpy(), cosine, min_members)
    return _VectorIndex(
        dimensions, grid, grid.visits_needed(sample, cosine, recall), hubs
    )


def _verify_tiles(
    cosine: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    """Verify each tile's candidate pairs and yield vector ids, link counts and component roots.

    A link always counts for the query. It also counts for the indexed vector, unless the reverse probe finds it too.
    """
    for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
        vectors = normalize_vectors(tile["embedding"])
        ids = tile["original"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_indexed = tile["resides"].to_numpy(zero_copy_only=False)
        is_hub = tile["shard"][0].as_py() < 0
        cell_lists = (
            to_list_array(np.zeros(len(tile), np.int32), np.arange(len(tile) + 1))
            if is_hub
            else tile["cells"]
        )
        cells = cell_lists.flatten().to_numpy().astype(np.int64)
        cell_offsets = sizes_to_offsets(cell_lists.value_lengths())
        assigned_cells = cells[cell_offsets[:-1]]
        probe_keys = np.sort(cells << 32 | offsets_to_group_ids(cell_offsets))
        link_counts = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))
        for query_rows, indexed_rows in _iter_cell_candidates(
            probe_keys, assigned_cells, is_indexed
        ):
            for left, right in find_similar_pairs(
                vectors[query_rows], vectors[indexed_rows], cosine
            ):
                are_distinct = ids[query_rows[left]] != ids[indexed_rows[right]]
                query_idx = query_rows[left[are_distinct]]
                match_idx = indexed_rows[right[are_distinct]]
                reverse_keys = assigned_cells[query_idx] << 32 | match_idx
                has_reverse_probe = (
                    probe_keys.take(
                        np.searchsorted(probe_keys, reverse_keys), mode="clip"
                    )
                    == reverse_keys
                )
                np.add.at(link_counts, query_idx, copies[match_idx])
                np.add.at(
                    link_counts,
                    match_idx,
                    copies[query_idx] * (is_hub | ~has_reverse_probe),
                )
                union_find.link(query_idx, match_idx)
        is_linked = (link_counts > 0) | (union_find.roots != np.arange(len(tile)))
        yield [ids[is_linked], link_counts[is_linked], ids[union_find.roots[is_linked]]]


def _iter_cell_candidates(
    probe_keys: np.ndarray, assigned_cells: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query rows and indexed rows of each non-empty cell, given sorted ``cell << 32 | row`` probe keys."""
    probed_cells, query_rows = np.divmod(
        probe_keys[~is_indexed[probe_keys % 2**32]], 2**32
    )
    indexed_rows = np.flatnonzero(is_indexed)[np.argsort(assigned_cells[is_indexed])]
    offsets = find_run_offsets(assigned_cells[indexed_rows])
    nonempty_cells = assigned_cells[indexed_rows[offsets[:-1]]]
    query_ranges = zip(
        np.searchsorted(probed_cells, nonempty_cells),
        np.searchsorted(probed_cells, nonempty_cells, "right"),
    )
    for (query_start, query_end), start, end in zip(query_ranges, offsets, offsets[1:]):
        yield query_rows[query_start:query_end], indexed_rows[start:end]
