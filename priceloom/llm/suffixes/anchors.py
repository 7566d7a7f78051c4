"""Minimizer-based selection of the suffixes to sort, without missing any duplicate window.

A *window* is any substring of ``length`` bytes in a document. Its *anchor* is the start position of its k-gram with
the minimum hash (a minimizer; Roberts et al., 2004). This depends only on the window's bytes, so identical windows
have the same anchor offset, and adjacent windows usually share an anchor. Only suffixes that start at an anchor are
sorted. Each includes enough left context to cover its windows, so every window is still compared in full.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from priceloom.llm.arrays import concat_ranges

# Process windows in chunks that fit in the CPU cache.
STEP_WINDOWS = 1 << 16


class WindowConfig(NamedTuple):
    length: int

    @property
    def anchor_bytes(self) -> int:
        return max(1, self.length // 4)

    @property
    def lead(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - self.anchor_bytes

    def used(self, skip: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each context covered by its windows, excluding the first ``skip`` bytes."""
        key_masks = np.tri(self.length + 1, self.length, -1, bool)
        lead_masks = np.ascontiguousarray(key_masks[:, : self.lead][:, ::-1])
        return np.hstack(
            [
                key_masks.take(self.length - near, 0) > key_masks.take(skip, 0),
                lead_masks.take(far, 0),
            ]
        )


class SuffixBatch(NamedTuple):
    """Suffixes as parallel arrays. Each represents the windows starting ``near`` to ``far`` bytes before its position.

    Each row of ``contexts`` holds the sort key (``length`` bytes starting at the position), followed by the left
    context (``lead`` bytes before the position). Bytes outside the suffix's windows are zeroed.
    """

    contexts: np.ndarray
    near: np.ndarray
    far: np.ndarray
    docs: np.ndarray
    positions: np.ndarray

    @classmethod
    def concatenate(cls, batches: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*batches)))

    def take(self, indices: np.ndarray) -> Self:
        return self._make(column.take(indices, 0) for column in self)

    def where(self, mask: np.ndarray) -> Self:
        return self if mask.all() else self.take(np.flatnonzero(mask))

    def spans(self, shape: WindowConfig) -> np.ndarray:
        """Return a (document, start, end) row for the byte range covered by each suffix's windows."""
        return np.column_stack(
            [
                self.docs,
                self.positions - self.far,
                self.positions - self.near + shape.length,
            ]
        )


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width byte strings that NumPy can sort and search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def extract_anchored_suffixes(
    data: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, shape: WindowConfig
) -> Iterator[SuffixBatch]:
    """Yield suffix batches that cover every window of the documents in ``data``, delimited by ``bounds``."""
    for chunk_start in range(0, len(data) - shape.length + 1, STEP_WINDOWS):
        chunk = data[chunk_start : chunk_start + STEP_WINDOWS + shape.length - 1]
        anchors = _find_anchors(chunk, shape)
        doc_offsets = bounds - chunk_start
        is_first = np.append(True, anchors[1:] != anchors[:-1])
        is_first[doc_offsets[(doc_offsets >= 0) & (doc_offsets < len(anchors))]] = True
        first = np.flatnonzero(is_first)
        doc_indices = np.searchsorted(doc_offsets, first, "right") - 1
        last = np.minimum(
            np.append(first[1:], len(anchors)) - 1,
            doc_offsets[doc_indices + 1] - shape.length,
        )
        first, last, doc_indices = (
            column[first <= last] for column in (first, last, doc_indices)
        )
        positions = anchors[first].astype(np.int64)
        near = (positions - last).astype(np.int16)
        far = (positions - first).astype(np.int16)
        raw_contexts = sliding_window_view(
            np.pad(chunk, shape.lead), shape.lead + shape.length
        )[positions]
        contexts = np.roll(raw_contexts, shape.length, 1) * shape.used(
            np.zeros_like(near), near, far
        )
        yield SuffixBatch(
            contexts,
            near,
            far,
            doc_ids[doc_indices],
            (positions - doc_offsets[doc_indices]).astype(np.int32),
        )


def expand_to_windows(suffixes: SuffixBatch, shape: WindowConfig) -> SuffixBatch:
    """Expand anchored suffixes into one suffix per window, positioned at the window's start."""
    counts = suffixes.far - suffixes.near + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    offsets = concat_ranges(suffixes.near, counts)
    windows = sliding_window_view(
        np.roll(suffixes.contexts, shape.lead, 1), shape.length, 1
    )
    contexts = np.pad(windows[rows, shape.lead - offsets], ((0, 0), (0, shape.lead)))
    zeros = np.zeros(len(rows), np.int16)
    return SuffixBatch(
        contexts,
        zeros,
        zeros,
        suffixes.docs[rows],
        (suffixes.positions[rows] - offsets).astype(np.int32),
    )


def _find_anchors(text: np.ndarray, shape: WindowConfig) -> np.ndarray:
    """Return the anchor position of every window in ``text``, breaking hash ties by the leftmost position."""
    hashes = text.astype(np.uint32)
    for shift in _doubling_shifts(shape.anchor_bytes):
        hashes = (hashes[:-shift] ^ (hashes[:-shift] >> 15)) * np.uint32(
            0x9E3779B1
        ) + hashes[shift:]
    minimizers = (hashes * np.uint32(0x85EBCA6B)).astype(np.int64) << 31 | np.arange(
        len(hashes)
    )
    for shift in _doubling_shifts(shape.lead + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    return minimizers & (2**31 - 1)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield shifts that build a rolling aggregate of ``width`` elements by combining an array with its shifted copy."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
