import math

import numpy as np

from priceloom.llm.multi_index import dedup
from priceloom.llm.multi_index.dedup import find_embedding_duplicates, measure_recall
from priceloom.llm.multi_index.grid import fit_grid
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import reference_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors(seed, cluster_sizes, noise_std, dimensions=32):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), dimensions)), cluster_sizes, 0
    )
    return (centroids + rng.normal(0, noise_std, centroids.shape)).astype(np.float32)


def table(frame, vectors, labels):
    return frame(zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA)


def brute_force_clusters(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(n, int(adjacency[n].sum()), root, n == root) for n, root in roots.items()]


def test_finds_near_threshold_pairs_without_false_positives(frame):
    vectors = make_clustered_vectors(0, [3] * 1000, 0.27)
    labels = np.arange(len(vectors)) // 6 % 2
    embeddings_df = table(frame, vectors, labels)
    result_df = find_embedding_duplicates(embeddings_df)
    actual_degrees, expected_degrees = (
        np.array([row[1] for row in rows])
        for rows in (
            collect_sorted_rows(result_df),
            brute_force_clusters(vectors, labels),
        )
    )
    assert (
        (actual_degrees <= expected_degrees).all()
        and actual_degrees.sum() % 2 == 0
        and actual_degrees.sum() >= 0.97 * expected_degrees.sum() > 1000
    )
    assert (
        measure_recall(embeddings_df, result_df)
        == actual_degrees[::20].sum() / expected_degrees[::20].sum()
    )


def test_counts_are_exact_with_hubs_shards_and_duplicate_vectors(frame, monkeypatch):
    hubs, original_find_hubs = [], dedup.find_hubs
    monkeypatch.setattr(dedup, "BLOCK_VALUES", 32 * 100)
    monkeypatch.setattr(
        dedup,
        "find_hubs",
        lambda *args: hubs.append(original_find_hubs(*args)) or hubs[-1],
    )
    dense_clusters = make_clustered_vectors(1, [300, 200], 0.02)
    nearby_cluster = dense_clusters[:150] + make_clustered_vectors(2, [1], 0) * 0.38
    vectors = np.vstack(
        [
            dense_clusters,
            nearby_cluster,
            make_clustered_vectors(1, [40, 40], 0.3),
            make_clustered_vectors(3, [2] * 200, 0.05),
            dense_clusters[::50],
        ]
    )
    labels = np.zeros(len(vectors), int)
    assert_rows(
        find_embedding_duplicates(table(frame, vectors, labels), recall=1.0),
        brute_force_clusters(vectors, labels),
    )
    assert len(hubs[0].groups) >= 2


def test_nearest_cells_are_sorted_by_distance():
    sample = np.random.default_rng(0).normal(size=(200, 7))
    grid = fit_grid(sample, 5)
    cell_centroids = np.array(
        [
            np.concatenate([first, second])
            for first in grid.codebooks[0]
            for second in grid.codebooks[1]
        ]
    )
    assert np.array_equal(
        grid.nearest_cells(sample, 25),
        ((sample[:, None] - cell_centroids) ** 2).sum(2).argsort(1),
    )


def test_handles_invalid_vectors_nulls_duplicates_and_empty_input(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(10 + n, vector, 1, 0) for n, vector in enumerate(invalid_vectors)] + [
        (1, [1.0, 0.0], 1, 0)
    ] * 2
    rows += [
        (2, [1.0, 0.0], 1, 0),
        (3, [3e38, 1.0], 1, 0),
        (4, [1.0, 0.0], 2, 0),
        (None, [1.0, 0.0], 1, 0),
    ]
    rows += [
        (5, [1.0, 0.0], None, 0),
        (6, [1.0, 0.0], None, 0),
        (7, [1.0, 0.0, 0.0], 1, 0),
        (8, [1.0, 0.0, 0.1], 1, 0),
    ]
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (7, 1, 7, True),
        (8, 1, 7, False),
    ]
    expected += [(n, 0, n, True) for n in (None, 4, 5, 6, *range(10, 22))]
    assert_rows(
        find_embedding_duplicates(frame(rows, f"{SCHEMA}, n_links int")), expected
    )
    assert find_embedding_duplicates(frame([], SCHEMA)).collect() == []
