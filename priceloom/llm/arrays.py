"""NumPy helpers for ragged arrays. ``offsets`` always refers to the n + 1 boundaries of n consecutive groups."""

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_minimum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element. Groups must be non-empty."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each integer, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


class UnionFind:
    """Union-find over one task's rows, so the task emits fewer edges than rows regardless of how many it finds."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self, ids: np.ndarray) -> list[np.ndarray]:
        """Return edges from each non-root node to its component's root, as two parallel arrays of ``ids``."""
        non_root_indices = np.flatnonzero(ids != ids[self.roots])
        return [ids[non_root_indices], ids[self.roots[non_root_indices]]]
