"""Byte-pair encoding (BPE): repeatedly merge the highest-scoring adjacent pair of symbols, leftmost first on ties.

Adjacent pairs that form a vocabulary piece are merge candidates. Long words track their candidates in a heap. Short
words, the vast majority, track them as rows of a rank matrix, so one vectorized step applies the next merge to all.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

from priceloom.llm.arrays import sizes_to_offsets

MAX_SHORT_WORD_LENGTH = 48
# An out-of-vocabulary character is encoded as OUT_OF_VOCAB_OFFSET plus its code point.
OUT_OF_VOCAB_OFFSET = 1 << 24
WORD_END = OUT_OF_VOCAB_OFFSET - 1
NO_MERGE_RANK = np.iinfo(np.int32).max


class BpeMerger:
    """Applies BPE merges using the vocabulary ``pieces``, which maps each piece's text to its ID and score."""

    def __init__(self, pieces: Mapping[str, tuple[int, float]]):
        symbol_ids = {
            char: OUT_OF_VOCAB_OFFSET + ord(char) for piece in pieces for char in piece
        }
        symbol_ids |= {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._letters = pd.Series(
            {
                ord(piece): symbol
                for piece, symbol in symbol_ids.items()
                if len(piece) == 1
            }
        )
        self._products = {
            symbol_ids[piece[:split]] << 32
            | symbol_ids[piece[split:]]: symbol_ids[piece]
            for piece in pieces
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        # Looking up an unmergeable pair returns index -1, which selects a sentinel symbol with rank NO_MERGE_RANK.
        self._pairs, self._pair_products = pd.Index(list(self._products)), np.int32(
            [*self._products.values(), -1]
        )
        ids, scores = map(np.array, zip(*pieces.values()))
        self._ranks = np.full(ids.max() + 2, NO_MERGE_RANK, np.int32)
        self._ranks[ids] = np.unique(-scores, return_inverse=True)[1]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbols of all words as a flat array, along with the word offsets."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        indices = self._letters.index.get_indexer(code_points)
        symbols = np.where(
            indices >= 0,
            self._letters.to_numpy(np.int32)[indices],
            OUT_OF_VOCAB_OFFSET + code_points,
        )
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = sizes_to_offsets(lengths)
        merged = np.full_like(symbols, WORD_END)
        for starts, rows in self._merge_short(symbols, offsets[:-1], lengths):
            merged[starts[:, None] + np.arange(rows.shape[1])] = rows
        for word_idx in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[span] = self._merge_long(symbols[span].tolist())
        return merged[merged != WORD_END], sizes_to_offsets(merged != WORD_END)[offsets]

    def _product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_products[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the start offsets and symbols of fully merged short words.

        Words are processed longest first. Each merge shortens the batch's words by one symbol, after which the
        unprocessed words of that length are added to the batch.
        """
        max_length = lengths.max(initial=0, where=lengths <= MAX_SHORT_WORD_LENGTH)
        row_starts, (rows, ranks) = starts[:0], np.zeros(
            (2, 0, max_length + 1), np.int32
        )
        for length in range(max_length, 0, -1):
            new_starts = starts[lengths == length]
            new_rows = np.full((len(new_starts), length + 1), WORD_END, np.int32)
            new_rows[:, :-1] = symbols[new_starts[:, None] + np.arange(length)]
            new_ranks = self._ranks[
                self._product(new_rows.ravel(), np.roll(new_rows.ravel(), -1))
            ].reshape(new_rows.shape)
            row_starts = np.append(row_starts, new_starts)
            rows = np.vstack([rows, new_rows])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(1)
            can_merge = ranks[np.arange(len(row_starts)), merge_pos] != NO_MERGE_RANK
            yield row_starts[~can_merge], rows[~can_merge, :-1]
            keep_mask = can_merge[:, None] & (
                np.arange(length + 1) != merge_pos[:, None] + 1
            )
            row_starts = row_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = self._product(
                rows[can_merge, merge_pos], rows[can_merge, merge_pos + 1]
            )
            rows = rows[keep_mask].reshape(-1, length)
            ranks = ranks[keep_mask].reshape(-1, length)
            row_idx = np.arange(len(row_starts))
            rows[row_idx, merge_pos] = merged_ids
            ranks[row_idx, merge_pos - 1] = self._ranks[
                self._product(rows[row_idx, merge_pos - 1], merged_ids)
            ]
            ranks[row_idx, merge_pos] = self._ranks[
                self._product(merged_ids, rows[row_idx, merge_pos + 1])
            ]

    def _merge_long(self, char_ids: list[int]) -> list[int]:
        """Merge one word using a heap, replacing consumed symbols with ``WORD_END`` and skipping stale heap entries."""
        symbols, heap = [*char_ids, WORD_END], []
        prev_pos = list(range(-1, len(char_ids)))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(left: int, right: int) -> None:
            if (
                merged_id := self._products.get(symbols[left] << 32 | symbols[right])
            ) is not None:
                heapq.heappush(heap, (self._ranks.item(merged_id), left, merged_id))

        for pos in range(len(char_ids)):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if self._products.get(symbols[left] << 32 | symbols[right]) == merged_id:
                (
                    symbols[left],
                    symbols[right],
                    next_pos[left],
                    prev_pos[next_pos[right]],
                ) = (merged_id, WORD_END, next_pos[right], left)
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols[:-1]
