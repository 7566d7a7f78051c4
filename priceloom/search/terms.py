"""A persistent inverted index with exact top-k search over all query terms.

Joining every query term to all of its postings would pair most queries with most documents, and even one row per
(term, document) pair is many times the size of the corpus. Documents are therefore indexed within their input
partition, in shards of bounded size with one row per term. Each (shard, query block) pair forms a tile, and each tile
emits only its top ``k`` hits per query. The result is identical to scoring every document.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloom.operators.joins import join_null_safe, union_all
from priceloom.operators.ranking import top_n_per_group
from priceloom.search.shards import SCORE_DECIMALS, search_shard, invert, norms
from priceloom.session import get_shuffle_partitions
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

# A shard is flushed at SHARD_SIZE term occurrences; a tile pairs one shard with about QUERIES_PER_BLOCK queries.
SHARD_SIZE = 3_000_000
QUERIES_PER_BLOCK = 100_000
# Shards and tiles are hash-partitioned; several partitions per group make it less likely that groups share a task.
PARTITIONS_PER_GROUP = 4
BM25_K1 = 1.2
BM25_B = 0.75
# A shard's term rows and document rows are written to one table in one pass. Only document rows have a length and keys.
_SHARD_DDL = "shard bigint, number int, term string, holders int, places array<int>, counts array<int>, length int"


class TermIndex:
    """Inverted index of documents identified by ``keys``, scored by BM25 or, with ``cosine``, TF-IDF cosine similarity."""

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], cosine: bool = False
    ):
        self.keys = list(keys)
        self._cosine = cosine
        self._postings = StoredTable(spark, f"{root}/postings")
        self._rarities = StoredTable(spark, f"{root}/rarities")
        self._scales = StoredTable(spark, f"{root}/scales")

    def rebuild(self, docs: DataFrame, shard_size: int = SHARD_SIZE) -> None:
        """Index each row's ``terms`` array, which must not contain nulls. Rows with equal keys form one document."""
        docs, row_count = _merge_duplicate_keys(
            docs.select(*self.keys, "terms"), self.keys
        )
        schema = StructType(
            [*StructType.fromDDL(_SHARD_DDL), *docs.drop("terms").schema]
        ).toNullable()
        shards = self._postings.replace(
            docs.mapInArrow(
                partial(invert, to_arrow_schema(schema), shard_size), schema
            )
        )
        # Unlike dropna, these filters are pushed down to Parquet, which skips pages containing only the other row type.
        postings = shards.where("term is not null")
        doc_metadata = shards.where("length is not null")
        doc_freq = F.sum("holders")
        idf = (
            log1p(row_count / doc_freq)
            if self._cosine
            else log((row_count + 1) / (doc_freq + 0.5))
        )
        term_idfs = self._rarities.replace(
            postings.groupBy("term").agg(idf.alias("rarity"))
        )
        if self._cosine:
            cogroup_inputs = (
                postings.select("shard", "number", "places", "counts"),
                self._postings.read()
                .join(term_idfs, "term")
                .select("shard", "number", "rarity"),
            )
            num_shards = _shard_ids(doc_metadata).count()
            grouped_postings, grouped_idfs = (
                _repartition_by_group_count(df, num_shards, "shard").groupBy("shard")
                for df in cogroup_inputs
            )
            doc_norms = grouped_postings.cogroup(grouped_idfs).applyInArrow(
                norms, "shard bigint, number int, scale double"
            )
            doc_metadata = doc_metadata.join(doc_norms, ["shard", "number"], "left")
        else:
            relative_length = try_divide(
                col("length") * float(row_count),
                doc_metadata.agg(F.sum("length")).scalar(),
            )
            length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
            doc_metadata = doc_metadata.withColumn("scale", length_norm)
        self._scales.replace(
            doc_metadata.select("shard", "number", *self.keys, "scale")
        )

    def search(
        self, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return the keys, ``score`` and ``rank`` of the top ``k`` documents for each ``query_id`` and its ``terms``.

        Only documents that share a term with the query match. Out-of-vocabulary terms are dropped, and ties are broken
        by ascending keys.
        """
        keys = self.keys
        weighting = np.divide if self._cosine else _bm25_tf_weight
        weighted_queries = stage(self._weighted(queries))
        docs = self._scales.read()
        query_terms = stage(
            weighted_queries.select(explode("terms").alias("term")).distinct()
        )
        postings = (
            self._postings.read()
            .select("shard", "term", "places", "counts")
            .join(query_terms, "term", "left_semi")
        )
        shard_ids = stage(_shard_ids(docs))
        num_blocks = max(1, math.ceil(weighted_queries.count() / block_queries))
        cogroup_inputs = (
            weighted_queries.withColumn(
                "block", pmod(F.hash("query_id"), lit(num_blocks))
            ).crossJoin(broadcast(shard_ids)),
            union_all([docs, postings]).withColumn(
                "block", explode(sequence(lit(0), lit(num_blocks - 1)))
            ),
        )
        tile_keys = ["shard", "block"]
        num_tiles = shard_ids.count() * num_blocks
        grouped_queries, grouped_index = (
            _repartition_by_group_count(df, num_tiles, *tile_keys).groupBy(*tile_keys)
            for df in cogroup_inputs
        )
        schema = StructType(
            [weighted_queries.schema["query_id"], *docs.select(*keys).schema]
        ).add("score", "double")
        hits = grouped_queries.cogroup(grouped_index).applyInArrow(
            lambda block, shard: search_shard(keys, weighting, k, block, shard), schema
        )
        return top_n_per_group(
            hits, ["query_id"], [F.round("score", SCORE_DECIMALS).desc(), *keys], k
        )

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's distinct in-vocabulary ``terms``, with their query-side weights as ``factors``."""
        occurrences = queries.dropna(subset="query_id").select(
            "query_id", explode("terms").alias("term")
        )
        matched_terms = stage(occurrences.groupBy("query_id", "term").count()).join(
            self._rarities.read(), "term"
        )
        query_weight = col("rarity") * (
            _normalized_tfidf(["query_id"]) if self._cosine else 1.0
        )
        term_weights = sort_array(collect_list(struct("term", "factor")))
        by_query = matched_terms.withColumn("factor", query_weight).groupBy("query_id")
        return by_query.agg(
            term_weights["term"].alias("terms"), term_weights["factor"].alias("factors")
        )


def _merge_duplicate_keys(
    docs: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return one row per key with its ``terms`` concatenated, and the row count before merging.

    Only the terms of duplicate keys are shuffled.
    """
    key_counts = docs.groupBy(*keys).count()
    row_count, distinct_count = key_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    if row_count == distinct_count:
        return docs, row_count
    flagged = join_null_safe(docs, stage(key_counts.where("count > 1")), keys, "left")
    merged = (
        flagged.dropna(subset="count")
        .groupBy(*keys)
        .agg(flatten(collect_list("terms")).alias("terms"))
    )
    return (
        flagged.where(col("count").isNull()).drop("count").unionByName(merged),
        row_count,
    )


def _shard_ids(docs: DataFrame) -> DataFrame:
    """Return the distinct ``shard`` ids by selecting the first document of each shard."""
    return docs.where("number = 0").select("shard")


def _repartition_by_group_count(
    df: DataFrame, num_groups: int, *keys: str
) -> DataFrame:
    """Repartition based on group count, since AQE sizes partitions by bytes and would underestimate the work."""
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), PARTITIONS_PER_GROUP * num_groups),
        *keys,
    )


def _normalized_tfidf(keys: Sequence[str]) -> Column:
    weight = col("count") * col("rarity")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))


def _bm25_tf_weight(counts: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    return counts * (BM25_K1 + 1) / (counts + dampings)
