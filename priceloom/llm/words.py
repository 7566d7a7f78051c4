"""Word tokenization and shingling for batches of texts. Texts are split on ASCII whitespace and A-Z is lowercased."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from priceloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    splitmix64_hash,
)


class WordBatch:
    """Dictionary-encoded words of a batch. ``ids`` indexes into ``vocabulary``; ``bounds`` holds per-text offsets."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        flat_tokens = tokens.flatten().cast(pa.binary())
        is_word = pc.binary_length(flat_tokens).to_numpy() > 0
        encoded = flat_tokens.filter(is_word).dictionary_encode()
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        self.vocabulary = encoded.dictionary
        self.bounds = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary word. Unlike IDs, hashes are stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def vocabulary_lengths(self) -> np.ndarray:
        return pc.binary_length(self.vocabulary).to_numpy()


class Shingles:
    """All n-grams of ``width`` words in each text, including duplicates. A shorter text with any words has one shingle."""

    def __init__(self, words: WordBatch, width: int):
        self._words, self._width = words, width
        word_counts = np.diff(words.bounds)
        self.bounds = sizes_to_offsets(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )
        self.texts = offsets_to_group_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across batches."""
        word_hashes = np.append(self._words.vocabulary_hashes(), np.uint64(0))
        hashes = np.zeros(len(self.texts), np.uint64)
        for ids in self._word_columns():
            hashes = hashes * np.uint64(0x100000001B3) + word_hashes[ids]
        return splitmix64_hash(hashes)

    def codes(self) -> np.ndarray:
        """Encode each shingle as ``shingle_id * n_texts + text_id``. Shingle IDs are collision-free within the batch."""
        n_texts = len(self.bounds) - 1
        digits = [
            (ids, len(self._words.vocabulary) + 1) for ids in self._word_columns()
        ] + [(self.texts, n_texts)]
        codes = np.zeros(len(self.texts), np.int64)
        limit = 1
        for digit, base in digits:
            if limit * base >= 2**63:
                codes, limit = pa.array(
                    codes
                ).dictionary_encode().indices.to_numpy().astype(np.int64), len(codes)
            codes, limit = codes * base + digit, limit * base
        return codes

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (shingle ID, text ID) pairs, sorted by shingle ID. IDs are exact rather than hashes."""
        codes = np.sort(self.codes())
        return np.divmod(codes[np.diff(codes, prepend=-1) > 0], len(self.bounds) - 1)

    def _word_columns(self) -> Iterator[np.ndarray]:
        """Yield the word IDs of all shingles one position at a time, using a padding ID past the end of a text."""
        words = self._words
        starts = concat_ranges(words.bounds[:-1], np.diff(self.bounds))
        ends = words.bounds[1:][self.texts]
        for offset in range(self._width):
            yield np.where(
                starts + offset < ends,
                words.ids.take(starts + offset, mode="clip"),
                len(words.vocabulary),
            )
