"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku, Jain, Das Sarma, 2007)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from priceloom.llm.arrays import UnionFind, offsets_to_group_ids, find_run_offsets
from priceloom.llm.batches import make_batch_udf, map_groups, iter_group_pairs
from priceloom.llm.components import components
from priceloom.llm.tables import deduplicate_by_key, stage_and_release
from priceloom.llm.words import WordBatch
from priceloom.operators.joins import union_all
from priceloom.sources.tables import literal_rows

FINGERPRINT_BITS = 64
# Word length is a proxy for rarity, capped at this many bytes.
MAX_WEIGHTED_LENGTH = 8
MAX_RADIUS = 8
# A bucket with more distinct fingerprints than this has more than MAX_RADIUS non-key bits, so it can always be split.
MAX_BUCKET_SIZE = 512


def simhash(text: Column) -> Column:
    """Compute a 64-bit fingerprint of each text, such that similar texts have a small Hamming distance.

    Each distinct word adds its weight to the bits set in its hash and subtracts it from the others. The weight grows
    with log term frequency and word length, so short, common words have little influence. No corpus statistics are
    used, so fingerprints are comparable across runs. A zero sum gives a zero bit, so nulls and texts without words
    return 0.
    """
    return make_batch_udf(_compute_fingerprints, "bigint")(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: about 0.5 for unrelated texts and 1 for identical ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_hamming_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Link all rows whose ``fingerprint`` values are within Hamming distance ``radius``, with no false negatives.

    Returns each ``doc_id`` with its neighbour count ``n_near`` and ``component_id``, the minimum id in its connected
    component.

    When the bits are split into ``radius + 1`` blocks, any two neighbours match on at least one block. Each block
    is the key of one hash table, and only fingerprints with the same key are compared. Oversized buckets are split
    recursively on their remaining bits, so the key length adapts to the data.

    Other columns are ignored. Rows with a null id or fingerprint have no neighbours. Rows are deduplicated by id,
    keeping the maximum fingerprint. Empty input returns an empty result.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must lie between 0 and {MAX_RADIUS}")
    docs = deduplicate_by_key(
        fingerprints.select(col("doc_id").cast("long"), "fingerprint"),
        "doc_id",
        "fingerprint",
    )
    docs = docs.withColumn(
        "fingerprint", when(col("doc_id").isNotNull(), col("fingerprint"))
    )
    distinct = (
        docs.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
    )
    distinct = stage_and_release(distinct)
    kernel = partial(_compare_buckets, radius)
    schema = "original bigint, links bigint, other_id bigint"
    matches = stage_and_release(
        map_groups(_assign_buckets(distinct, radius), ["table", "key"], kernel, schema)
    )
    link_counts = matches.groupBy("original").agg(F.sum("links").alias("links"))
    roots = components(matches.select("original", "other_id")).toDF("original", "root")
    neighbour_stats = stage_and_release(
        distinct.join(link_counts.join(roots, "original", "left"), "original", "left")
    )
    return docs.join(neighbour_stats, "fingerprint", "left").select(
        "doc_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_near"),
        coalesce("root", "original", "doc_id").alias("component_id"),
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    doc_term_keys = np.sort(offsets_to_group_ids(words.bounds) << 32 | words.ids)
    bounds = find_run_offsets(doc_term_keys)
    docs, terms = np.divmod(doc_term_keys[bounds[:-1]], 2**32)
    # Integer weights keep the sums exact, so a fingerprint does not depend on the rest of the batch.
    length_weights = np.minimum(words.vocabulary_lengths(), MAX_WEIGHTED_LENGTH)
    weights = np.rint(4 + 4 * np.log(np.diff(bounds))) * length_weights[terms]
    signs = (
        np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little")
        * 2.0
        - 1
    )
    bit_sums = [
        np.bincount(docs * 256 + hash_byte, weights, len(texts) * 256).reshape(-1, 256)
        @ signs
        for hash_byte in words.vocabulary_hashes()[terms]
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
        .T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_sums) > 0, 1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def _get_table_masks(table: int, radius: int) -> tuple[int, list[int]]:
    """Return a table's key mask and the masks of the blocks that key earlier tables.

    A pair is counted only in the first table where it shares a bucket. Table 0 has no key; the child tables of
    table t are numbered from ``t * (radius + 1) + 1``.
    """
    if table == 0:
        return 0, []
    parent, block_index = divmod(table - 1, radius + 1)
    key_mask, earlier_masks = _get_table_masks(parent, radius)
    free_bits = [1 << bit for bit in range(FINGERPRINT_BITS) if not key_mask >> bit & 1]
    block_masks = [
        sum(free_bits[start :: radius + 1]) for start in range(block_index + 1)
    ]
    return key_mask | block_masks[-1], earlier_masks + block_masks[:-1]


def _assign_buckets(distinct: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint and bucket (``table``, ``key``), omitting singleton buckets."""
    pending, tables, assigned = (
        distinct.withColumn("table", lit(0).cast("long")),
        [0],
        [],
    )
    first_child = col("table") * (radius + 1) + 1
    while tables:
        children = [
            table * (radius + 1) + 1 + block_index
            for table in tables
            for block_index in range(radius + 1)
        ]
        masks = [
            (table, np.uint64(_get_table_masks(table, radius)[0]).view(np.int64))
            for table in children
        ]
        masks = literal_rows(distinct.sparkSession, masks, "table bigint, mask bigint")
        replicated = pending.withColumn(
            "table", explode(sequence(first_child, first_child + radius))
        )
        key = col("fingerprint").bitwiseAND(col("mask")).alias("key")
        keyed = replicated.join(masks, "table").select(*distinct.columns, "table", key)
        sizes = stage_and_release(
            keyed.groupBy("table", "key").count().where("count > 1")
        )
        small, large = sizes.where(col("count") <= MAX_BUCKET_SIZE), sizes.where(
            col("count") > MAX_BUCKET_SIZE
        )
        assigned.append(keyed.join(small, ["table", "key"], "left_semi"))
        if tables := [table for (table,) in large.select("table").distinct().collect()]:
            pending = stage_and_release(
                keyed.join(large, ["table", "key"], "left_semi")
            )
    return union_all(assigned)


def _compare_buckets(
    radius: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    ids = batch["original"].to_numpy()
    copies, (tables, table_indices) = batch["copies"].to_numpy(), np.unique(
        batch["table"], return_inverse=True
    )
    # One row of masks per table, padded with an all-ones mask, under which distinct fingerprints always differ.
    masks = [_get_table_masks(table, radius)[1] for table in tables.tolist()]
    width = max(map(len, masks))
    earlier_masks = np.array(
        [row + [2**FINGERPRINT_BITS - 1] * (width - len(row)) for row in masks],
        np.uint64,
    )
    link_counts = np.zeros(len(batch), np.int64)
    union_find = UnionFind(len(batch))
    for left, right in iter_group_pairs(bounds):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        matches = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        matches = matches[
            (
                diff_bits[matches, None] & earlier_masks[table_indices[left[matches]]]
            ).all(1)
        ]
        left, right = left[matches], right[matches]
        link_counts[left] += copies[right]
        link_counts[right] += copies[left]
        union_find.link(left, right)
    yield [
        ids[link_counts > 0],
        link_counts[link_counts > 0],
        ids[union_find.roots[link_counts > 0]],
    ]
