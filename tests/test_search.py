import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, avg, col, concat_ws, lit, struct

from priceloom.operators import similarity
from priceloom.operators.components import connected_components
from priceloom.operators.nearest import find_nearest_neighbors
from priceloom.operators.similarity import build_similarity_edges
from priceloom.search import queries
from priceloom.search.questions import CatalogIndex, score_answers
from priceloom.search.retrieval import (
    PassageIndex,
    chunk_documents,
    hit_rate,
    retrieve_with_relevance,
)
from priceloom.sources.tables import read_table
from tests.comparison import assert_rows, connect_duckdb

VECTOR_SCHEMA = "id bigint, vector array<double>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def brute_force_similar_pairs(vectors: dict[int, list[float]]) -> list[tuple[int, int]]:
    ids = list(vectors)
    unit_vectors = l2_normalize(np.array(list(vectors.values())))
    return [
        (ids[a], ids[b])
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1))
    ]


def find_component_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to the root of its connected component using union-find."""
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def test_connected_components_handles_chains_stars_and_cycles(frame):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((999, n) for n in range(100, 300)),
        (-1, -2),
        (-2, -1),
        (7000, 7000),
    ]
    assert_rows(
        connected_components(frame(edges, "a bigint, b bigint")),
        find_component_roots(edges).items(),
    )


def test_duplicate_clusters_approximate_brute_force(spark, awkward_dir):
    products = (
        connect_duckdb(awkward_dir)
        .sql("SELECT product_id, title_embedding FROM products")
        .fetchall()
    )
    edges = brute_force_similar_pairs(
        {
            n: v
            for n, v in products
            if v and len(v) == 32 and None not in v and any(v) and np.isfinite(v).all()
        }
    )
    expected = find_component_roots(edges)
    result = queries.embedding_duplicate_clusters(spark, awkward_dir).collect()
    cluster_ids = {row.product_id: row.cluster_id for row in result}
    sizes = Counter(cluster_ids.values())
    assert len(result) == len(cluster_ids) == len(products)
    assert all(
        row.cluster_size == sizes[row.cluster_id]
        and cluster_ids[row.cluster_id] == row.cluster_id <= row.product_id
        for row in result
    )
    assert all(
        expected.get(product, product) == expected.get(root, root)
        for product, root in cluster_ids.items()
    )
    assert np.mean([cluster_ids[a] == cluster_ids[b] for a, b in edges]) >= 0.95


def test_finds_pairs_just_above_similarity_threshold(frame):
    bases = np.linalg.qr(np.random.default_rng(6).standard_normal((10_000, 32, 2))).Q
    vectors = np.stack(
        [bases[..., 0], bases @ [0.9001, np.sqrt(1 - 0.9001**2)]], axis=1
    ).reshape(-1, 32)
    edges = build_similarity_edges(
        frame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA), 32, 0.9
    )
    assert edges.where("id = other + 1 AND other % 2 = 0").distinct().count() >= 9_800


def test_tiling_oversized_buckets_preserves_components(frame):
    rng = np.random.default_rng(7)
    near_duplicates = l2_normalize(rng.standard_normal(8)) + rng.standard_normal(
        (300, 8)
    ) * rng.uniform(0, 0.4, (300, 1))
    vectors = frame(
        list(
            enumerate(
                [*near_duplicates.tolist(), *rng.standard_normal((300, 8)).tolist()]
            )
        ),
        VECTOR_SCHEMA,
    )
    untiled, tiled = (
        find_component_roots(
            build_similarity_edges(vectors, 8, 0.9, max_tile_rows=size).collect()
        )
        for size in (1000, 100)
    )
    assert tiled == untiled


def test_two_large_clusters_in_one_bucket_avoid_all_pairs_comparison(
    frame, monkeypatch
):
    tile_row_counts = []
    original_tile_edges = similarity._tile_edges

    def tile_edges_spy(members, *args):
        tile_row_counts.append(members.count())
        return original_tile_edges(members, *args)

    monkeypatch.setattr(similarity, "_tile_edges", tile_edges_spy)
    vectors = np.repeat([[1, 0, 0], [0.8, 0.6, 0]], 1000, 0) + np.random.default_rng(
        9
    ).normal(0, 0.02, (2000, 3))
    members = frame(
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        f"{VECTOR_SCHEMA}, bucket bigint",
    )
    roots = find_component_roots(
        [
            edge
            for edges in similarity._build_bucket_edges(members, 0.9, 50)
            for edge in edges.collect()
        ]
    )
    assert Counter(roots.values()) == {0: 999, 1000: 999} and sum(
        tile_row_counts
    ) < len(vectors)


@pytest.mark.parametrize("block_rows", [1000, 16])
def test_nearest_neighbors_match_brute_force(frame, block_rows):
    rng = np.random.default_rng(8)
    corpus = np.tile(rng.standard_normal((50, 8)), (2, 1))
    query_vectors = rng.standard_normal((40, 8))
    expected = []
    for query_id, query in enumerate(l2_normalize(query_vectors)):
        ranking = sorted(
            (-float(vector @ query), n) for n, vector in enumerate(l2_normalize(corpus))
        )
        expected += [
            (query_id, n, -distance, rank)
            for rank, (distance, n) in enumerate(ranking[:3], start=1)
        ]
    inputs = (
        frame([*enumerate(matrix.tolist()), (-1, [0.0] * 8), (-2, None)], VECTOR_SCHEMA)
        for matrix in (query_vectors, corpus)
    )
    assert_rows(
        find_nearest_neighbors(*inputs, length=8, k=3, block_rows=block_rows), expected
    )


def test_query_is_a_hit_if_any_neighbor_matches_its_label(frame):
    corpus = frame(
        [(1, [1.0, 0.0], None), (2, [1.0, 0.1], 7), (3, [0.0, 1.0], 8)],
        f"{VECTOR_SCHEMA}, label int",
    )
    result = retrieve_with_relevance(
        frame([(7, [1.0, 0.0]), (8, [1.0, 0.0])], VECTOR_SCHEMA), corpus, length=2, k=2
    )
    assert_rows(
        result.where("query_id = 7").select("id", "is_relevant", "hit"),
        [(1, False, True), (2, True, True)],
    )
    assert_rows(hit_rate(result), [(2, 0.5)])


def test_questions_are_answered_from_the_cited_product(spark, frame, awkward_dir, root):
    products = read_table(spark, awkward_dir, "products")
    branded = {
        row.product_id: row
        for row in products.select("product_id", "title", "brand").dropna().collect()
    }
    # Lowercase each title and reverse its word order so the question is never an exact title match.
    questions = [
        (n, f"Which brand is the {' '.join(row.title.lower().split()[::-1])}?")
        for n, row in branded.items()
    ]
    index = CatalogIndex(spark, root)
    index.rebuild(products)
    questions_df = frame(
        [*questions, (-1, "What does the zzzz cost?")],
        "question_id bigint, question string",
    )
    answers = {row.question_id: row for row in index.answer(questions_df).collect()}

    assert answers.pop(-1)[2:] == ("price", None, [])
    assert np.mean([n in row.citations for n, row in answers.items()]) >= 0.9
    assert (
        np.mean([row.answer == branded[n].brand for n, row in answers.items()]) >= 0.9
    )
    assert all(
        row.answer == branded[row.citations[0]].brand
        for row in answers.values()
        if row.answer
    )


def test_search_covers_all_fields_and_single_rare_term_does_not_dominate(
    spark, frame, root
):
    rows = [
        (1, "Acme steel kettle", "Acme", 30, "Northwind", []),
        (3, "Zed new ball", "Zed", 5, "Southpole", []),
    ]
    rows += [(2, "Acme glass kettle", "Acme", 20, "Northwind", ["eco"])]
    rows += [(n, "mug", None, n, None, None) for n in range(4, 12)]
    products = frame(
        rows,
        "product_id long, title string, brand string, price int, name string, tags array<string>",
    )
    defaults = {
        "category": lit(None).cast("string"),
        "in_stock": lit(None).cast("boolean"),
        "attrs": lit("{}"),
    }
    index = CatalogIndex(spark, root)
    index.rebuild(products.withColumns({"seller": struct("name"), **defaults}))
    cases = [
        ("How much does the new Acme steel kettle cost?", "30 USD"),
        ("Which brand does Southpole carry?", "Zed"),
        ("What is the price of the eco one?", "20 USD"),
        ("What does product 11 cost?", "11 USD"),
        ("", None),
        (None, None),
    ]
    questions_df = frame(
        [(n, question) for n, (question, _) in enumerate(cases)],
        "question_id bigint, question string",
    )
    assert_rows(index.answer(questions_df).select("question", "answer"), cases)


def test_retrieves_products_by_attributes_without_title(spark, data_dir, root):
    index = CatalogIndex(spark, root)
    index.rebuild(read_table(spark, data_dir, "products"))
    attributes = (
        col("facts")[name]
        for name in ("color", "material", "brand", "category", "seller")
    )
    question = concat_ws(
        " ", lit("What is the price of the"), *attributes, lit("thing (maybe ZM203)?")
    )
    questions_df = index.documents.read().select(
        col("product_id").alias("question_id"), question.alias("question")
    )
    is_hit = array_contains("citations", col("question_id"))
    assert index.answer(questions_df).agg(avg(is_hit.cast("int"))).first()[0] >= 0.8


def test_ranks_passages_when_only_common_terms_match(spark, frame, root):
    documents = frame(
        enumerate(["the the cat", "The Ünï", *["the dog"] * 20, "?!"]),
        "doc_id bigint, text string",
    )
    PassageIndex(spark, root).rebuild(chunk_documents(documents))
    queries_df = frame(
        enumerate(["THE unheard", "ünï", None]), "query_id bigint, text string"
    )
    result = (
        PassageIndex(spark, root)
        .search(queries_df, k=3)
        .select("query_id", "rank", "doc_id", "similarity")
    )
    idf_the = np.log1p(23 / 22)
    idf_dog = np.log1p(23 / 20)
    assert_rows(
        result,
        [
            (0, rank, rank + 1, float(idf_the / np.hypot(idf_the, idf_dog)))
            for rank in (1, 2, 3)
        ],
    )


def test_answers_are_scored_by_citation_and_by_content(frame):
    answers = frame(
        [(1, "brand", "Acme", [8, 7]), (2, "brand", None, []), (3, "color", None, [9])],
        "question_id int, fact string, answer string, citations array<bigint>",
    )
    labels = frame(
        [(1, 7, "Acme"), (2, 5, "Acme"), (3, 9, None)],
        "question_id int, product_id bigint, truth string",
    )
    assert_rows(
        score_answers(answers, labels),
        [("brand", 2, 0.5, 0.0, 0.5), ("color", 1, 1.0, 1.0, 1.0)],
    )
