"""Inverted multi-index: the product grid of two codebooks, and the order in which its cells are probed."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

KMEANS_PASSES = 10
CALIBRATION_VECTORS = 2000
MAX_MATRIX_ELEMENTS = 1 << 21


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix of L2-normalized rows. Vectors must be finite, non-zero and of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of unit-vector pairs with similarity of at least ``min_cosine``, in bounded chunks."""
    chunk_size = max(1, MAX_MATRIX_ELEMENTS // max(len(right), 1))
    for start in range(0, len(left), chunk_size):
        rows, columns = np.nonzero(
            left[start : start + chunk_size] @ right.T >= min_cosine
        )
        yield rows + start, columns


@dataclass(frozen=True)
class MultiIndexGrid:
    """One codebook for each half of a vector. A cell is a pair of centroids, with id ``first * side + second``."""

    codebooks: list[np.ndarray]

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, using the multi-sequence algorithm.

        A cell's distance is the sum of its two centroid distances. With both codebooks sorted by distance, the next
        cell is the nearest one on the frontier of those already probed, so the full grid is never materialized.
        """
        distances = [
            _centroid_distances(subvectors, codebook)
            for subvectors, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]
        first_order, second_order = (
            np.argsort(dists, 1, kind="stable") for dists in distances
        )
        first_dists, second_dists = (np.sort(dists, 1) for dists in distances)
        second_dists = np.pad(second_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        next_column = np.zeros(first_dists.shape, np.int64)
        frontier = first_dists + second_dists[:, :1]
        for num_probed in range(self.side**2):
            row = frontier[:, : num_probed + 1].argmin(1)
            yield first_order[vector_idx, row] * self.side + second_order[
                vector_idx, next_column[vector_idx, row]
            ]
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                first_dists[vector_idx, row]
                + second_dists[vector_idx, next_column[vector_idx, row]]
            )

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        chunks = np.array_split(
            vectors, 1 + 4 * len(vectors) * self.side // MAX_MATRIX_ELEMENTS
        )
        return np.vstack(
            [
                np.column_stack(list(islice(self.traverse(chunk), num_cells)))
                for chunk in chunks
            ]
        )

    def visits_needed(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Return the number of cells each vector must probe to reach the target ``recall``.

        The target must be met both on pairs found in the sample by brute force and on worst-case synthetic pairs: a
        sample vector and a neighbour exactly at the threshold, in the direction of another sample vector.
        """
        queries = sample[:CALIBRATION_VECTORS]
        orthogonal = np.roll(sample, 1, 0)[: len(queries)] + np.random.default_rng(
            0
        ).normal(0, 1e-6, queries.shape)
        orthogonal -= queries * (orthogonal * queries).sum(1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbours = np.full(len(queries), -1)
        for query_idx, match_idx in find_similar_pairs(queries, sample, min_cosine):
            neighbours[query_idx[query_idx != match_idx]] = match_idx[
                query_idx != match_idx
            ]
        return max(
            self._visits_until(
                queries,
                min_cosine * queries + np.sqrt(1 - min_cosine**2) * orthogonal,
                recall,
            ),
            self._visits_until(
                queries[neighbours >= 0], sample[neighbours[neighbours >= 0]], recall
            ),
        )

    def _visits_until(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        left_assigned = next(self.traverse(left))
        right_assigned = next(self.traverse(right))
        is_found = np.zeros(len(left), bool)
        for num_probes, (left_cell, right_cell) in enumerate(
            zip(self.traverse(left), self.traverse(right)), 1
        ):
            is_found |= (left_cell == right_assigned) | (right_cell == left_assigned)
            if is_found.sum() >= recall * len(left):
                return num_probes
        return self.side**2


def fit_grid(sample: np.ndarray, num_centroids: int) -> MultiIndexGrid:
    """Run k-means on each half of the vectors in a shuffled sample of at least ``num_centroids`` unit vectors."""
    codebooks = []
    for subvectors in _split_subvectors(sample):
        centroids, chunks = subvectors[:num_centroids].copy(), np.array_split(
            subvectors, 1 + len(subvectors) * num_centroids // MAX_MATRIX_ELEMENTS
        )
        for _ in range(KMEANS_PASSES):
            assignments = np.concatenate(
                [_centroid_distances(chunk, centroids).argmin(1) for chunk in chunks]
            )
            sums = np.zeros_like(centroids)
            counts = np.bincount(assignments, minlength=num_centroids)[:, None]
            np.add.at(sums, assignments, subvectors)
            np.divide(sums, counts, out=centroids, where=counts > 0)
        codebooks.append(centroids)
    return MultiIndexGrid(codebooks)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's squared norm since it does not affect the ranking."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T
