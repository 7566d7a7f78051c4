"""Find duplicate windows in a sorted range of the suffix array."""

import numpy as np

from priceloom.llm.arrays import group_minimum, find_run_offsets
from priceloom.llm.suffixes.anchors import WindowConfig, SuffixBatch, as_byte_strings
from priceloom.llm.suffixes.merge import common_prefix_lengths


def find_duplicate_spans(
    suffixes: SuffixBatch, order: np.ndarray, lcp: np.ndarray, shape: WindowConfig
) -> np.ndarray:
    """Return (document, start, end) rows covering the windows that also occur in a document with a smaller id.

    ``order`` sorts the suffixes, and ``lcp`` holds their longest common prefix (LCP) lengths in that order. Two windows
    that start ``offset`` bytes before their anchors are equal if the suffixes share ``length - offset`` bytes and their
    left contexts share ``offset`` bytes. Both conditions define intervals in a sort order, so no pairwise comparison
    is needed.
    """
    rows = np.flatnonzero(
        _max_common_prefix_lengths(lcp) >= shape.length - suffixes.far[order]
    )
    suffixes = suffixes.take(order[rows])
    lcp = _subset_prefix_lengths(lcp, rows)
    left_order, left_lcp = _sort_by_left_context(suffixes, lcp, shape)
    min_offsets = np.maximum(
        suffixes.near, shape.length - _max_common_prefix_lengths(lcp)
    )
    max_offsets = suffixes.far.copy()
    max_offsets[left_order] = np.minimum(
        max_offsets[left_order], _max_common_prefix_lengths(left_lcp)
    )

    is_candidate = min_offsets <= max_offsets
    rows = np.flatnonzero(is_candidate)
    left_rows = np.flatnonzero(is_candidate[left_order])
    suffixes = suffixes.take(rows)
    min_offsets = min_offsets[rows]
    max_offsets = max_offsets[rows]
    lcp = _subset_prefix_lengths(lcp, rows)
    left_rank = np.argsort(left_order[left_rows])
    left_lcp = _subset_prefix_lengths(left_lcp, left_rows)

    near = np.full_like(min_offsets, shape.length)
    far = np.full_like(min_offsets, -1)
    for offset in range(shape.lead + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        window_ids = (
            np.cumsum(lcp < shape.length - offset)[rows] << 32
            | np.cumsum(left_lcp < offset)[left_rank[rows]]
        )
        by_window = np.argsort(window_ids, kind="stable")
        rows = rows[by_window]
        doc_ids = suffixes.docs[rows]
        duplicate_rows = rows[
            doc_ids > group_minimum(doc_ids, find_run_offsets(window_ids[by_window]))
        ]
        near[duplicate_rows], far[duplicate_rows] = (
            np.minimum(near[duplicate_rows], offset),
            offset,
        )
    # All windows of a suffix overlap, so its outermost duplicate windows define the span.
    return suffixes._replace(near=near, far=far).spans(shape)[far >= 0]


def _sort_by_left_context(
    suffixes: SuffixBatch, lcp: np.ndarray, shape: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by anchor, then by reversed left context. Return the order and the left-context LCP array."""
    anchor_ids = (
        np.cumsum(lcp < shape.anchor_bytes).astype(">u4").view(np.uint8).reshape(-1, 4)
    )
    keys = np.hstack([anchor_ids, suffixes.contexts[:, shape.length :][:, ::-1]])
    order = np.argsort(as_byte_strings(keys), kind="stable")
    return order, common_prefix_lengths(keys.take(order, 0)) - anchor_ids.shape[1]


def _max_common_prefix_lengths(lcp: np.ndarray) -> np.ndarray:
    """Return each string's maximum LCP length with any other string in a sorted list."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _subset_prefix_lengths(lcp: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the LCP array of a sorted list filtered to ``rows``."""
    return (
        np.minimum.reduceat(lcp[: rows[-1] + 1], np.append(0, rows[:-1] + 1))
        if len(rows)
        else lcp[:0]
    )
