"""Merge sorted runs of strings using LCP-aware loser trees (Bingmann, Eberle, Sanders, 2017).

Each string in a tree stores its longest common prefix (LCP) length with the string it last lost to. If two strings
lost to the same winner, the one with the longer LCP sorts first, so no bytes need to be read; if the LCPs are equal,
comparison starts after the prefix. As in a parallel multiway merge, the key range is partitioned into lanes with one
tree each, and all trees advance in lockstep using vectorized operations.
"""

import numpy as np

from priceloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_offsets,
)
from priceloom.llm.suffixes.anchors import as_byte_strings

TREE_LEVELS = 4
LANE_STRINGS = 48
SAMPLES_PER_LANE = 6
# Sentinel LCP that makes an exhausted run lose every comparison.
EXHAUSTED = -1


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row of a byte matrix with the previous row."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(1).astype(np.int16)


def merge_runs(
    keys: np.ndarray, lcp: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the rows of ``keys`` and the LCP array in that order.

    ``bounds`` delimits the sorted input runs, and ``lcp`` holds the LCP lengths within each run.
    """
    merge_keys = _MergeKeys(keys)
    lanes = merge_keys.lanes()
    order = np.arange(len(keys))
    lcp = lcp.astype(np.int64)
    run_ids = offsets_to_group_ids(bounds)
    duplicate_rows = np.flatnonzero(lcp == keys.shape[1])
    lcp[duplicate_rows] = merge_keys.compare(
        duplicate_rows - 1, duplicate_rows, lcp[duplicate_rows]
    )[0]
    while len(run_ids) and run_ids[-1] > 0:
        levels = min(TREE_LEVELS, int(run_ids[-1]).bit_length())
        merged_run_ids = run_ids >> levels
        leaf_ids = run_ids % (1 << levels)
        coalesced_lanes = lanes[order] // (merged_run_ids[-1] + 1)
        tree_ids = merged_run_ids * (coalesced_lanes.max() + 1) + coalesced_lanes
        order, lcp = _tournament_merge(
            merge_keys, order, lcp, tree_ids, leaf_ids, levels
        )
        run_ids = merged_run_ids
    return order, np.minimum(lcp, keys.shape[1]).astype(np.int16)


class _MergeKeys:
    """Sort keys with the row index appended as a tie-breaker, making every key unique."""

    def __init__(self, keys: np.ndarray):
        self._rows = np.hstack(
            [keys, np.arange(len(keys), dtype=">u4").view(np.uint8).reshape(-1, 4)]
        )
        self._bytes = np.append(self._rows, np.zeros(8, np.uint8))
        self._words = np.ndarray(self._rows.size, "<u8", self._bytes, strides=(1,))

    def lanes(self) -> np.ndarray:
        values = as_byte_strings(self._rows)
        sample = np.random.default_rng(0).choice(
            values, len(values) * SAMPLES_PER_LANE // LANE_STRINGS
        )
        return np.searchsorted(
            np.sort(sample)[SAMPLES_PER_LANE::SAMPLES_PER_LANE], values
        )

    def compare(
        self, left: np.ndarray, right: np.ndarray, known: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP length and whether ``right`` sorts first, skipping the first ``known`` bytes."""
        start = left * self._rows.shape[1]
        delta = (right - left) * self._rows.shape[1]
        offsets = start + known
        diff_bits = self._words[offsets] ^ self._words[offsets + delta]
        tied = np.flatnonzero(diff_bits == 0)
        while len(tied):
            next_offsets = offsets[tied] = offsets[tied] + 8
            next_diff_bits = diff_bits[tied] = (
                self._words[next_offsets] ^ self._words[next_offsets + delta[tied]]
            )
            tied = tied[next_diff_bits == 0]
        offsets += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        return offsets - start, self._bytes[offsets + delta] < self._bytes[offsets]

    def play(
        self,
        left: np.ndarray,
        left_lcp: np.ndarray,
        right: np.ndarray,
        right_lcp: np.ndarray,
    ) -> tuple:
        """Compare one pair per tree. Return the winners, their LCPs, the losers and their LCPs with the winners."""
        right_wins = right_lcp > left_lcp
        winner_lcp = np.maximum(left_lcp, right_lcp)
        loser_lcp = np.minimum(left_lcp, right_lcp)
        tied = np.flatnonzero((left_lcp == right_lcp) & (left_lcp != EXHAUSTED))
        loser_lcp[tied], right_wins[tied] = self.compare(
            left[tied], right[tied], left_lcp[tied]
        )
        swap = (right - left) * right_wins
        return left + swap, winner_lcp, right - swap, loser_lcp


def _tournament_merge(
    merge_keys: _MergeKeys,
    order: np.ndarray,
    lcp: np.ndarray,
    tree_ids: np.ndarray,
    leaf_ids: np.ndarray,
    levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs at the leaves of each tree and concatenate the outputs in tree order."""
    fan_in = 1 << levels
    sizes = np.bincount(tree_ids)
    run_bounds = find_run_offsets(tree_ids, leaf_ids)
    successor = np.empty_like(order)
    successor_lcp = np.empty_like(order)
    successor[order], successor_lcp[order] = np.roll(order, -1), np.roll(lcp, -1)
    successor_lcp[order[run_bounds[1:] - 1]] = EXHAUSTED

    winner = np.zeros(len(sizes) * fan_in, np.int64)
    winner_lcp = np.full(len(sizes) * fan_in, EXHAUSTED)
    head_slots = (tree_ids * fan_in + leaf_ids)[run_bounds[:-1]]
    winner[head_slots], winner_lcp[head_slots] = order[run_bounds[:-1]], 0
    loser = np.empty_like(winner)
    loser_lcp = np.empty_like(winner)
    for level in reversed(range(levels)):
        nodes = np.add.outer(
            np.arange(len(sizes)) * fan_in, np.arange(1 << level, 2 << level)
        ).ravel()
        pairs = winner[::2], winner_lcp[::2], winner[1::2], winner_lcp[1::2]
        winner, winner_lcp, loser[nodes], loser_lcp[nodes] = merge_keys.play(*pairs)

    # Sort trees by descending size so the active trees always form a prefix.
    by_size = np.argsort(-sizes)
    starts = sizes_to_offsets(sizes)[:-1]
    winner = winner[by_size]
    winner_lcp = winner_lcp[by_size]
    roots = by_size * fan_in
    output_offsets = starts[by_size]
    leaf_node = np.empty_like(order)
    merged = np.empty_like(order)
    merged_lcp = np.empty_like(order)
    leaf_node[order] = fan_in + leaf_ids
    for step, n_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        min_rows = winner[:n_active]
        output_indices = output_offsets[:n_active] + step
        merged[output_indices], merged_lcp[output_indices] = (
            min_rows,
            winner_lcp[:n_active],
        )
        winner = successor[min_rows]
        winner_lcp = successor_lcp[min_rows]
        path = leaf_node[min_rows]
        for level in range(1, levels + 1):
            nodes = roots[:n_active] + (path >> level)
            pairs = winner, winner_lcp, loser[nodes], loser_lcp[nodes]
            winner, winner_lcp, loser[nodes], loser_lcp[nodes] = merge_keys.play(*pairs)

    boundaries = starts[sizes > 0][1:]
    merged_lcp[boundaries] = merge_keys.compare(
        merged[boundaries - 1], merged[boundaries], np.zeros_like(boundaries)
    )[0]
    return merged, merged_lcp
