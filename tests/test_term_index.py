"""Tests that term index search is exact across shards and tiles, and that rows written scale linearly with input."""

import math
import random
from collections import Counter
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest

from priceloom.plans.facts import summarize_plan
from priceloom.search.retrieval import PassageIndex, chunk_documents
from priceloom.search.terms import TermIndex
from priceloom.sources import scratch
from priceloom.sources.stored import StoredTable
from tests.comparison import assert_rows

TEXT_SCHEMA = "id bigint, terms array<string>"
QUERY_SCHEMA = "query_id bigint, terms array<string>"


@pytest.fixture
def rows_written(monkeypatch, tmp_path) -> Callable[[], int]:
    """Return a function that counts the rows in all stored and intermediate tables written by the test."""
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return lambda: sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )


def brute_force_top_k(
    documents: list[tuple], queries: list[tuple], cosine: bool, k: int
) -> list[tuple]:
    term_counts = {}
    for doc_id, terms in documents:
        term_counts.setdefault(doc_id, Counter()).update(terms)
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    num_docs = len(documents)
    mean_length = sum(counts.total() for counts in term_counts.values()) / num_docs

    def normalized_tfidf(counts: Counter) -> dict:
        weights = {
            term: tf * math.log1p(num_docs / doc_freqs[term])
            for term, tf in counts.items()
            if term in doc_freqs
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def bm25(counts: Counter) -> dict:
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return {
            t: math.log((num_docs + 1) / (doc_freqs[t] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for t, tf in counts.items()
        }

    vectors = {
        doc_id: normalized_tfidf(counts) if cosine else bm25(counts)
        for doc_id, counts in term_counts.items()
    }
    expected = []
    for query_id, terms in queries:
        query_vector = (
            normalized_tfidf(Counter(terms))
            if cosine
            else dict.fromkeys(terms or [], 1)
        )
        term_scores = {
            doc_id: [query_vector[t] * vector[t] for t in query_vector if t in vector]
            for doc_id, vector in vectors.items()
        }
        ranking = sorted(
            (-round(sum(scores), 9), doc_id, sum(scores))
            for doc_id, scores in term_scores.items()
            if scores
        )
        expected += [
            (query_id, doc_id, score, rank)
            for rank, (_, doc_id, score) in enumerate(ranking[:k], start=1)
        ]
    return expected


@pytest.mark.parametrize("cosine", [False, True])
def test_search_across_tiles_matches_brute_force(spark, frame, root, cosine):
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(80)]
    term_lists = [
        rng.choices(vocabulary, [1 / n for n in range(1, 81)], k=rng.randrange(9))
        for _ in range(800)
    ]
    documents = [
        *zip(rng.sample(range(600), 600), term_lists),
        (7, ["w1", "again"]),
        (600, None),
    ]
    queries = [
        *enumerate(term_lists[600:]),
        (-1, None),
        (-2, ["unknown"]),
        (-3, ["again"]),
    ]
    index = TermIndex(spark, root, ["id"], cosine)
    index.rebuild(frame(documents, TEXT_SCHEMA).coalesce(2), shard_size=50)
    assert_rows(
        index.search(frame(queries, QUERY_SCHEMA), 3, block_queries=70),
        brute_force_top_k(documents, queries, cosine, 3),
    )


@pytest.mark.parametrize(
    ("texts", "cosine"), [([], True), ([(1, []), (2, None)], False)]
)
def test_index_without_terms_returns_no_results(spark, frame, root, texts, cosine):
    index = TermIndex(spark, root, ["id"], cosine)
    index.rebuild(frame(texts, TEXT_SCHEMA))
    assert_rows(index.search(frame([(1, ["kettle"])], QUERY_SCHEMA), 3), [])


def test_queries_matching_all_documents_do_not_materialize_cross_product(
    spark, frame, root, rows_written
):
    index = TermIndex(spark, root, ["id"])
    index.rebuild(frame([(n, ["steel", "kettle"]) for n in range(1000)], TEXT_SCHEMA))
    results = index.search(
        frame([(n, ["kettle", "steel"]) for n in range(200)], QUERY_SCHEMA), 3
    )
    assert_rows(
        results.drop("score"),
        [(n, rank - 1, rank) for n in range(200) for rank in (1, 2, 3)],
    )
    assert rows_written() < 5 * (1000 + 200)


def test_passage_index_avoids_per_token_rows_and_text_shuffles(
    spark, frame, root, rows_written
):
    text = " ".join(f"w{n}" for n in range(100))
    index = PassageIndex(spark, root)
    index.rebuild(
        chunk_documents(
            frame([(n, text) for n in range(500)], "doc_id bigint, text string")
        )
    )
    results = index.search(frame([(1, text)], "query_id bigint, text string"), k=3)
    assert rows_written() < 10 * 500
    assert summarize_plan(results).shuffles == 0
    assert_rows(results, [(1, rank, rank - 1, 0, 1.0, text) for rank in (1, 2, 3)])


def test_rebuild_scans_documents_once_for_keys_and_once_for_terms(
    spark, frame, root, metered
):
    documents, rows_read = metered(
        frame([(n, ["steel", f"w{n}"]) for n in range(50)], TEXT_SCHEMA)
    )
    TermIndex(spark, root, ["id"], cosine=True).rebuild(documents)
    assert rows_read.value == 2 * 50


def test_shard_document_scan_pushes_down_filter_to_skip_postings(
    spark, frame, root, monkeypatch
):
    pushed_filters = []
    original_replace = StoredTable.replace

    def record_filters_and_replace(table, df):
        pushed_filters.extend(summarize_plan(df).pushed_filters)
        return original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", record_filters_and_replace)
    TermIndex(spark, root, ["id"], cosine=True).rebuild(
        frame([(1, ["steel", "kettle"])], TEXT_SCHEMA)
    )
    assert "[IsNotNull(length)]" in pushed_filters


def test_idf_counts_null_keys_duplicate_keys_and_empty_documents(spark, frame, root):
    documents = [
        (1, None),
        (2, []),
        (None, ["steel"]),
        (None, ["pan"]),
        (3, ["lid"]),
        (3, ["lid"]),
        (4, ["pan", "lid"]),
    ]
    queries = [(1, ["steel", "lid"]), (2, ["pan"])]
    index = TermIndex(spark, root, ["id"], cosine=True)
    index.rebuild(frame(documents, TEXT_SCHEMA))
    assert_rows(
        index.search(frame(queries, QUERY_SCHEMA), 3),
        brute_force_top_k(documents, queries, True, 3),
    )
