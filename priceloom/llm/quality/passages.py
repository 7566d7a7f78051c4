"""Split texts into passages and extract a fixed-length feature vector for each."""

import numpy as np
import pyarrow as pa

from priceloom.llm.arrays import sizes_to_offsets, offsets_to_group_ids
from priceloom.llm.batches import flatten_text_bytes
from priceloom.llm.words import WordBatch

PASSAGE_WORDS = 64
# Each ASCII character has its own bin; other bytes are binned in groups of eight.
BYTE_BINS = np.concatenate([np.arange(128), 128 + np.arange(128) // 8]).astype(np.uint8)
LENGTH_BINS = 16
WORD_BINS = 64
# Three histograms, plus three repetition features and two length features.
NUM_FEATURES = int(BYTE_BINS[-1]) + 1 + LENGTH_BINS + WORD_BINS + 5


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``NUM_FEATURES`` values per passage, and each text's offsets into those rows.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words is one passage.
    """
    words = WordBatch(texts)
    word_counts = np.diff(words.bounds)
    doc_ids = offsets_to_group_ids(words.bounds)
    passages_per_text = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passages_per_text)
    passage_ids = (
        offsets[doc_ids]
        + (np.arange(len(doc_ids)) - words.bounds[doc_ids])
        * passages_per_text[doc_ids]
        // word_counts[doc_ids]
    )
    passage_sizes = np.bincount(passage_ids, minlength=offsets[-1])

    hashes = words.vocabulary_hashes()[words.ids]
    lengths = words.vocabulary_lengths()[words.ids]
    prev_word_ids = np.where(
        np.diff(doc_ids, prepend=-1) == 0, np.roll(words.ids, 1), len(words.vocabulary)
    )
    bigrams = prev_word_ids * len(words.vocabulary) + words.ids
    repeat_masks = [
        words.ids == prev_word_ids,
        _is_repeat(words.ids * offsets[-1] + passage_ids),
        _is_repeat(bigrams * len(texts) + doc_ids),
    ]
    columns = [
        _byte_histograms(texts, offsets, sizes_to_offsets(passage_sizes)),
        _sqrt_normalized_histograms(
            passage_ids, np.minimum(lengths, LENGTH_BINS) - 1, offsets[-1], LENGTH_BINS
        ),
        _sqrt_normalized_histograms(
            passage_ids, (hashes % WORD_BINS).astype(np.int64), offsets[-1], WORD_BINS
        ),
        *(
            np.bincount(passage_ids[mask], minlength=offsets[-1])
            / np.maximum(passage_sizes, 1)
            for mask in repeat_masks
        ),
        passage_sizes / PASSAGE_WORDS,
        np.repeat(np.log1p(word_counts), passages_per_text) / 8,
    ]
    return np.column_stack(columns).astype(np.float16), offsets


def _byte_histograms(
    texts: pa.Array, offsets: np.ndarray, passage_word_offsets: np.ndarray
) -> np.ndarray:
    data, text_byte_offsets = flatten_text_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_byte_offsets] = True
    passage_byte_offsets = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )[passage_word_offsets]
    passage_byte_offsets[offsets] = text_byte_offsets
    return _sqrt_normalized_histograms(
        offsets_to_group_ids(passage_byte_offsets),
        BYTE_BINS.take(data),
        offsets[-1],
        int(BYTE_BINS[-1]) + 1,
    )


def _sqrt_normalized_histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Return the square root of each row's relative bin frequencies, which gives rare bins more weight."""
    counts = (
        np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins)
        .reshape(n_rows, n_bins)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _is_repeat(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occurred earlier. Relies on dictionary indices being assigned in order of first occurrence."""
    dict_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(dict_indices), prepend=-1) == 0
