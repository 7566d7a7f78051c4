"""Executor-side operations on an inverted index shard: building postings, computing norms and scoring queries.

Terms and documents each have zero-based ids local to their shard. A term's ``places`` are the ids of the documents that
contain it, in ascending order, and its ``counts`` are the corresponding term frequencies.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

# Round scores to this many decimals for ranking, so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9
ROUNDING_MARGIN = 2 * 10.0**-SCORE_DECIMALS

Weighting = Callable[[np.ndarray, np.ndarray], np.ndarray]


def invert(
    schema: pa.Schema, shard_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into shards and emit one row per term and one per document for each shard."""
    for shard_id, docs in enumerate(
        _rebatch(batches, shard_size), TaskContext.get().partitionId() << 32
    ):
        doc_lengths = pc.list_value_length(docs["terms"]).fill_null(0).to_numpy()
        doc_metadata = docs.drop_columns("terms").append_column("length", [doc_lengths])
        for table in (_postings(docs["terms"], doc_lengths), doc_metadata):
            size = len(table)
            arrays = {
                "shard": np.full(size, shard_id),
                "number": np.arange(size),
                **dict(zip(table.column_names, table)),
            }
            columns = [
                arrays.get(field.name, pa.nulls(size, field.type)) for field in schema
            ]
            yield from pa.table(columns, schema=schema).to_batches()


def norms(postings: pa.Table, rarities: pa.Table) -> pa.Table:
    """Return the L2 norm of each document's TF-IDF vector as ``scale``."""
    postings = postings.sort_by("number")
    idf = rarities.sort_by("number")["rarity"].to_numpy()
    weights = _flatten_lists(postings["counts"]) * idf.repeat(
        _list_lengths(postings["counts"])
    )
    l2_norms = np.sqrt(
        np.bincount(_flatten_lists(postings["places"]), weights * weights)
    )
    doc_ids = np.arange(len(l2_norms), dtype=np.int32)
    return pa.table(
        {
            "shard": pa.repeat(postings["shard"][0], len(l2_norms)),
            "number": doc_ids,
            "scale": l2_norms,
        }
    )


def search_shard(
    keys: Sequence[str],
    weighting: Weighting,
    k: int,
    queries: pa.Table,
    shard: pa.Table,
) -> pa.Table:
    """Return the top ``k`` documents per query from ``shard``, which holds document rows and query-term postings."""
    docs = (
        shard.select([*keys, "number", "scale"])
        .filter(shard["term"].is_null())
        .sort_by("number")
    )
    postings = shard.select(["term", "places", "counts"]).filter(
        shard["term"].is_valid()
    )
    key_ranks = np.argsort(
        pc.sort_indices(
            docs, [(key, "ascending") for key in keys], null_placement="at_start"
        )
    )
    doc_ids = _flatten_lists(postings["places"]).astype(np.intp)
    offsets = np.append(0, _list_lengths(postings["places"]).cumsum())
    weights = weighting(
        _flatten_lists(postings["counts"]), docs["scale"].to_numpy()[doc_ids]
    )

    term_indices = (
        pc.index_in(pc.list_flatten(queries["terms"]), postings["term"])
        .fill_null(-1)
        .to_numpy()
    )
    query_indices = np.arange(len(queries)).repeat(_list_lengths(queries["terms"]))
    query_indices, query_weights, term_indices = (
        column[term_indices >= 0]
        for column in (query_indices, _flatten_lists(queries["factors"]), term_indices)
    )
    upper_bounds = (
        query_weights * np.maximum.reduceat(weights, offsets[:-1])[term_indices]
    )
    order = np.lexsort((-upper_bounds, query_indices))
    term_records = np.rec.fromarrays(
        [offsets[term_indices], offsets[term_indices + 1], query_weights, upper_bounds]
    )[order].view(np.ndarray)
    query_offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))

    top_docs = np.full((len(queries), k), -1)
    scores = np.zeros((len(queries), k))
    accumulators = np.zeros(len(docs))
    # Queries that differ only in terms missing from this shard are deduplicated and scored once.
    canonical_query = np.arange(len(queries))
    query_by_terms = {}
    for query in np.unique(query_indices):
        query_terms = term_records[query_offsets[query] : query_offsets[query + 1]]
        canonical_query[query] = query_by_terms.setdefault(query_terms.tobytes(), query)
        if canonical_query[query] == query:
            candidates, candidate_scores = _score_candidates(
                query_terms.tolist(), doc_ids, weights, accumulators, k
            )
            top_k = np.lexsort(
                (key_ranks[candidates], -candidate_scores.round(SCORE_DECIMALS))
            )[:k]
            top_docs[query, : len(top_k)], scores[query, : len(top_k)] = (
                candidates[top_k],
                candidate_scores[top_k],
            )
    top_docs = top_docs[canonical_query]
    scores = scores[canonical_query]
    is_hit = top_docs >= 0
    hits = (
        docs.select(keys)
        .take(top_docs[is_hit])
        .append_column("score", [scores[is_hit]])
    )
    return hits.add_column(0, "query_id", queries["query_id"].take(is_hit.nonzero()[0]))


def _score_candidates(
    terms: list[tuple[int, int, float, float]],
    doc_ids: np.ndarray,
    weights: np.ndarray,
    accumulators: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the documents that may rank in a query's top ``k`` after rounding, with their full scores.

    ``terms`` holds (postings start, postings end, query weight, score upper bound) tuples, sorted by descending upper
    bound. As in MaxScore (Turtle and Flood, 1995), terms whose combined upper bound is below the current k-th score
    only update existing candidates. ``accumulators`` is a scratch buffer that is all zeros on entry and on return.
    """
    threshold = -np.inf
    remaining_bound = sum(term[3] for term in terms)
    candidates_by_term = []
    for start, end, query_weight, upper_bound in terms:
        if remaining_bound < threshold:
            break
        posting_list = doc_ids[start:end]
        previous_scores = accumulators[posting_list]
        accumulators[posting_list] = updated_scores = (
            previous_scores + query_weight * weights[start:end]
        )
        candidates_by_term.append(posting_list[previous_scores == 0])
        threshold = max(threshold, _pruning_threshold(updated_scores, k))
        remaining_bound = remaining_bound - upper_bound
    candidates = np.concatenate(candidates_by_term)
    scores = accumulators[candidates]
    accumulators[candidates] = 0
    for start, end, query_weight, upper_bound in terms[len(candidates_by_term) :]:
        is_competitive = scores >= threshold - remaining_bound
        posting_list = doc_ids[start:end]
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
        positions = posting_list[:-1].searchsorted(candidates)
        scores += (
            query_weight
            * weights[start:end][positions]
            * (posting_list[positions] == candidates)
        )
        remaining_bound -= upper_bound
    is_competitive = scores >= _pruning_threshold(scores, k)
    return candidates[is_competitive], scores[is_competitive]


def _pruning_threshold(lower_bounds: np.ndarray, k: int) -> float:
    """Return a score below which no document can rank in the top ``k``, even after rounding."""
    return (
        np.partition(lower_bounds, -k)[-k] - ROUNDING_MARGIN
        if len(lower_bounds) >= k
        else -np.inf
    )


def _rebatch(batches: Iterator[pa.RecordBatch], target_size: int) -> Iterator[pa.Table]:
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += len(batch) + len(batch["terms"].flatten())
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield pa.Table.from_batches(buffer)


def _postings(terms: pa.ChunkedArray, doc_lengths: np.ndarray) -> pa.Table:
    num_docs = len(doc_lengths)
    encoded = pc.list_flatten(terms).combine_chunks().dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) * num_docs + np.arange(
        num_docs
    ).repeat(doc_lengths)
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    offsets = np.searchsorted(
        term_doc_keys, np.arange(len(encoded.dictionary) + 1) * num_docs
    ).astype(np.int32)
    doc_ids, counts = (
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (term_doc_keys % num_docs, counts)
    )
    return pa.table(
        {
            "term": encoded.dictionary,
            "holders": np.diff(offsets),
            "places": doc_ids,
            "counts": counts,
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
