"""Exact k-nearest neighbors by cosine similarity. Tasks multiply blocks of vectors and emit only each block's top k."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence

from priceloom.functions.vectors import is_valid_vector, to_normalized_matrix
from priceloom.operators.ranking import top_n_per_group
from priceloom.sources.scratch import stage

BLOCK_ROWS = 2048
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("similarity", pa.float64())]
)
_HIT_DDL = "query_id bigint, id bigint, similarity double"
_MATMUL_TOLERANCE = 1e-12


def find_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    length: int,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest rows of ``corpus`` as ``query_id``, ``id``, ``similarity`` and ``rank``.

    Both inputs need an integer ``id`` and a ``vector``. Invalid vectors are ignored, and ties go to the smaller id.
    Up to ``block_rows`` queries are sent to every task, which avoids shuffling the corpus. With more queries, both
    inputs are split into blocks and every pair of query and corpus blocks is cogrouped.
    """
    queries = stage(
        queries.where(is_valid_vector(col("vector"), length)).select("id", "vector")
    )
    corpus = corpus.where(is_valid_vector(col("vector"), length)).select("id", "vector")
    num_query_blocks = math.ceil(queries.count() / block_rows)
    if num_query_blocks <= 1:
        query_table = queries.toArrow()

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _block_top_k(query_table, pa.table(batch), k).to_batches()

        hits = corpus.mapInArrow(search_partition, _HIT_DDL)
    else:
        num_corpus_blocks = max(1, math.ceil(corpus.count() / block_rows))
        block_keys = ["query_block", "corpus_block"]
        query_blocks = queries.withColumns(
            {
                "query_block": _hash_block_id(num_query_blocks),
                "corpus_block": _explode_block_ids(num_corpus_blocks),
            }
        )
        corpus_blocks = corpus.withColumns(
            {
                "query_block": _explode_block_ids(num_query_blocks),
                "corpus_block": _hash_block_id(num_corpus_blocks),
            }
        )
        block_pairs = query_blocks.groupBy(*block_keys).cogroup(
            corpus_blocks.groupBy(*block_keys)
        )
        hits = block_pairs.applyInArrow(
            lambda left, right: _block_top_k(left, right, k), _HIT_DDL
        )
    return top_n_per_group(hits, ["query_id"], [desc("similarity"), "id"], k)


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(F.hash("id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _block_top_k(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not corpus.num_rows:
        return _HIT_SCHEMA.empty_table()
    k = min(k, corpus.num_rows)
    ids = corpus["id"].to_numpy()
    corpus_matrix = to_normalized_matrix(corpus["vector"])
    query_matrix = to_normalized_matrix(queries["vector"])
    neighbor_ids, similarities = [], []
    for query, scores in zip(query_matrix, query_matrix @ corpus_matrix.T, strict=True):
        # Matrix multiplication may round identical vectors' scores differently, so rescore the candidates row by row.
        candidates = np.flatnonzero(
            scores >= np.partition(scores, -k)[-k] - _MATMUL_TOLERANCE
        )
        exact_scores = (corpus_matrix[candidates] * query).sum(axis=1)
        top_k_indices = np.lexsort((ids[candidates], -exact_scores))[:k]
        neighbor_ids.append(ids[candidates[top_k_indices]])
        similarities.append(exact_scores[top_k_indices])
    columns = [
        queries["id"].to_numpy().repeat(k),
        np.concatenate(neighbor_ids),
        np.concatenate(similarities),
    ]
    return pa.table(columns, schema=_HIT_SCHEMA)
