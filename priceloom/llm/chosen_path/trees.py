"""Chosen Path trees that group documents into candidate clusters, so matches are only searched within a cluster.

Each node samples ``1 / similarity`` signature positions on average and routes its documents to child nodes by their
MinHash values at those positions. Two documents at the similarity threshold therefore share one child on average,
while less similar ones are soon separated. Small nodes are compared exhaustively; larger ones are split further.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from priceloom.llm.arrays import (
    UnionFind,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    splitmix64_hash,
)
from priceloom.llm.batches import (
    make_batch_udf,
    map_batches,
    map_groups,
    iter_group_pairs,
)
from priceloom.llm.chosen_path.signatures import (
    SIGNATURE_LENGTH,
    min_matching_hashes,
    to_signature_matrix,
)
from priceloom.llm.components import components
from priceloom.llm.tables import stage_and_release
from priceloom.operators.joins import union_all

# Computing node sizes requires a shuffle, so it is only done once per this many levels.
LEVELS_PER_PASS = 4
MAX_PASSES = 4
SMALL_NODE = 64


def required_tree_count(similarity: float, max_miss_rate: float) -> int:
    """Return how many independent trees meet ``max_miss_rate`` for pairs of this similarity, even at maximum depth."""
    min_branches, extra_branch_prob = divmod(1 / similarity, 1)
    survival_prob = 1.0
    for _ in range(LEVELS_PER_PASS * MAX_PASSES):
        miss_prob = 1 - similarity * survival_prob
        survival_prob = 1 - miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * miss_prob
        )
    return (
        math.ceil(math.log(max_miss_rate) / math.log1p(-survival_prob))
        if survival_prob < 1
        else 1
    )


def find_candidate_clusters(
    signatures: DataFrame, similarity: float, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster id (``neighbourhood``) of each document with a candidate match, and all leaf assignments.

    ``signatures`` has ``doc_id`` and ``signature``. Candidate pairs are never materialized; each task emits only
    enough edges to connect them. In a small node, documents are candidates if enough signature positions match.

    Splitting cannot separate near-duplicates, so in a large node those of its first document are pruned from the tree.
    They form a dense group of mutual candidates, together with every document in the node that could match one of
    them. An entire node becomes a dense group if it is at maximum depth or shrinks more slowly than expected for
    documents below the threshold. ``crowds`` counts a document's dense groups and is highest for representative ones.
    """
    max_miss_rate = (1 - recall) / 2
    max_distance = SIGNATURE_LENGTH - min_matching_hashes(similarity, max_miss_rate)
    trees = range(required_tree_count(similarity, max_miss_rate))
    roots = array(
        *(
            struct(lit(tree).cast("long").alias("node"), lit(2**62).alias("size"))
            for tree in trees
        )
    )
    members = signatures.withColumn("parents", roots)
    small_nodes, dense_groups = [], []
    for pass_number in range(1, MAX_PASSES + 1):
        assignments = _descend_trees(
            members, similarity, is_last=pass_number == MAX_PASSES
        )
        small_nodes.append(assignments.where(col("size") <= SMALL_NODE))
        large_nodes = assignments.where(col("size") > SMALL_NODE)
        if large_nodes.count() == 0:
            break
        member_signatures = _attach_signatures(large_nodes, members)
        large_nodes = _with_distance_from_first(large_nodes, member_signatures)
        dense_groups.append(
            large_nodes.where(
                col("is_stuck") | (col("distance") <= max_distance // 2 + max_distance)
            )
        )
        members = large_nodes.where(
            ~col("is_stuck") & (col("distance") > max_distance // 2)
        )
        if members.count() == 0:
            break
        parents = collect_list(struct("node", "size")).alias("parents")
        next_signatures = member_signatures.select(
            "doc_id", "signature"
        ).dropDuplicates(["doc_id"])
        members = stage_and_release(
            members.groupBy("doc_id").agg(parents).join(next_signatures, "doc_id")
        )

    # Near-duplicates collide in most trees, so deduplicate the document sets to compare each only once.
    doc_sets = (
        union_all(small_nodes)
        .groupBy("node")
        .agg(sort_array(collect_list("doc_id")).alias("ids"))
    )
    doc_sets = (
        doc_sets.select("ids")
        .distinct()
        .select(xxhash64("ids").alias("node"), explode("ids").alias("doc_id"))
    )
    compare = partial(_compare_small_nodes, max_distance)
    edges = map_groups(
        doc_sets.join(signatures, "doc_id"),
        ["node"],
        compare,
        "doc_id bigint, first_id bigint",
    )
    star_edges = components(
        union_all([edges, *dense_groups]).select("doc_id", "first_id")
    )
    grouped_by_doc = union_all(
        [star_edges.withColumn("doc_id", explode(array("node", "root"))), *dense_groups]
    ).groupBy("doc_id")
    clusters = grouped_by_doc.agg(
        F.max("root").alias("neighbourhood"), count_if(isnull("root")).alias("crowds")
    )
    return clusters, union_all([doc_sets, *dense_groups]).select("node", "doc_id")


def _descend_trees(members: DataFrame, similarity: float, is_last: bool) -> DataFrame:
    """Descend one pass and return each document's non-singleton nodes with ``size``, ``first_id`` and ``is_stuck``."""
    schema = "doc_id bigint, node bigint, parent_size bigint"
    children = map_batches(
        members.select("doc_id", "signature", "parents"),
        partial(_assign_child_nodes, similarity),
        schema,
    )
    is_stuck = (
        count("*") > F.max("parent_size") * similarity**LEVELS_PER_PASS
    ) | lit(is_last)
    node_aggs = [
        count("*").alias("size"),
        F.min("doc_id").alias("first_id"),
        is_stuck.alias("is_stuck"),
    ]
    nodes = stage_and_release(
        children.groupBy("node").agg(*node_aggs).where("size > 1")
    )
    return stage_and_release(children.select("node", "doc_id").join(nodes, "node"))


def _attach_signatures(assignments: DataFrame, members: DataFrame) -> DataFrame:
    """Join each distinct (``doc_id``, ``first_id``) pair to the document's ``signature``.

    Larger corpora need more passes. Each pass forwards only these signatures, so later ones never shuffle the full set.
    """
    pairs = stage_and_release(assignments.select("doc_id", "first_id").distinct())
    return stage_and_release(
        pairs.join(members.select("doc_id", "signature"), "doc_id")
    )


def _with_distance_from_first(assignments: DataFrame, signed: DataFrame) -> DataFrame:
    """Add the Hamming distance between each document's signature and that of the first document in its node."""
    first_signatures = signed.where("doc_id = first_id").select(
        "first_id", col("signature").alias("first")
    )
    pairs = signed.join(first_signatures, "first_id")
    hamming_udf = make_batch_udf(
        lambda a, b: pa.array(
            (to_signature_matrix(a) != to_signature_matrix(b)).sum(1)
        ),
        "bigint",
    )
    distances = pairs.select(
        "doc_id", "first_id", hamming_udf("signature", "first").alias("distance")
    )
    return stage_and_release(assignments.join(distances, ["doc_id", "first_id"]))


def _assign_child_nodes(
    similarity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Route documents ``LEVELS_PER_PASS`` levels down. A node's id is a hash of its path and seeds its sampling."""
    for batch in batches:
        signatures, docs = to_signature_matrix(
            batch["signature"]
        ), offsets_to_group_ids(sizes_to_offsets(batch["parents"].value_lengths()))
        nodes, sizes = (
            field.to_numpy() for field in batch["parents"].flatten().flatten()
        )
        for _ in range(LEVELS_PER_PASS):
            seeds = splitmix64_hash(nodes)
            branch_counts = (1 / similarity + (seeds >> 32) / 2**32).astype(np.int64)
            docs, sizes, seeds = (
                np.repeat(column, branch_counts) for column in (docs, sizes, seeds)
            )
            branch_ids = concat_ranges(
                np.zeros_like(branch_counts), branch_counts
            ).astype(np.uint64)
            # An odd stride ensures that a node samples distinct positions.
            positions = (seeds + branch_ids * (seeds >> 16 | 1)) % SIGNATURE_LENGTH
            nodes = splitmix64_hash(
                seeds ^ (branch_ids << 32 | signatures[docs, positions])
            )
        yield [batch["doc_id"].to_numpy()[docs], nodes.view(np.int64), sizes]


def _compare_small_nodes(
    reach: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    signatures = to_signature_matrix(batch["signature"])
    doc_ids, docs = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    union_find = UnionFind(len(doc_ids))
    for left, right in iter_group_pairs(bounds):
        is_disconnected = union_find.roots[docs[left]] != union_find.roots[docs[right]]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_candidate = (signatures[left] != signatures[right]).sum(1) <= reach
        union_find.link(docs[left[is_candidate]], docs[right[is_candidate]])
    yield union_find.edges(doc_ids)
