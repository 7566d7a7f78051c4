"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Adjacent symbol pairs are merged in order of score. The sentencepiece library is only used to load the model file and
validate each Arrow batch. Merges never cross word boundaries, so a task encodes each distinct word once.
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from priceloom.llm.agenda import OUT_OF_VOCAB_OFFSET, BpeMerger
from priceloom.llm.arrays import sizes_to_offsets
from priceloom.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_list_array,
    record,
    flatten_text_bytes,
)
from priceloom.llm.tables import with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64
# Decoding maps each invalid UTF-8 byte to the replacement character.
STRAY_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class BpeModel:
    """A BPE model with byte fallback and no text normalization. Other model types raise ``ValueError``.

    ``path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. The model is serialized with the tasks,
    so executors do not need a copy of the file.
    """

    def __init__(self, path: str | None = None):
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._library = processor = SentencePieceProcessor(
            model_proto=model_path.read_bytes()
        )
        pieces, piece_bytes = {}, []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                piece = piece.replace(SPACE_MARK, " ")
                pieces[piece] = piece_id, processor.get_score(piece_id)
                piece_bytes.append(piece.encode())
        self._merger = BpeMerger(pieces)
        self._surfaces = pa.array(piece_bytes, pa.binary())
        self._words = {}
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        probe = " \N{LATIN SMALL LIGATURE FI}  A\t"
        if (
            processor.unk_id() in self._byte_ids
            or min(processor.bos_id(), processor.eos_id()) < 0
            or processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or any(" " in piece.lstrip(" ") for piece in pieces)
        ):
            raise ValueError(
                f"{model_path} is not a word-wise vocabulary with byte fallback and without normalization"
            )

    def encode(self, texts: pa.Array, check_every: int) -> pa.Array:
        """Encode each text as token ids, adding the BOS and EOS tokens.

        Every merged word is validated against sentencepiece, as is every ``check_every``-th full text from the first.
        """
        words, word_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        packed = self._packed_ids(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        data, byte_offsets = flatten_text_bytes(
            pa.array(packed, pa.binary()).take(dict_encoded.indices)
        )
        offsets = byte_offsets[word_offsets] // 4
        special_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        ids = np.insert(data.view(np.int32), np.repeat(offsets, 2)[1:-1], special_ids)
        encoded = to_list_array(ids, offsets + 2 * np.arange(len(offsets)))
        sampled_texts = (
            texts[::check_every].cast(pa.binary()).fill_null(b"").to_pylist()
        )
        expected = self._library.encode(
            sampled_texts, add_bos=True, add_eos=True, num_threads=1
        )
        _assert_equal(encoded[::check_every].to_pylist(), expected)
        return encoded

    def decode(self, id_lists: pa.Array, check_every: int) -> pa.Array:
        """Decode each list of token ids, validating every ``check_every``-th from the first against sentencepiece."""
        ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        data, byte_offsets = flatten_text_bytes(self._surfaces.take(ids))
        data = np.append(data, np.uint8(0))
        # A token with no text ends a run of byte pieces, so a multi-byte character cannot span it.
        empty_token_offsets = byte_offsets[:-1][np.diff(byte_offsets) == 0]
        data[empty_token_offsets[data[empty_token_offsets] >> 6 == 0b10]] = 0xFF
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        first_ids = np.append(ids, 0)[
            np.searchsorted(byte_offsets, starts, "right") - 1
        ]
        is_literal = np.isin(
            first_ids, [self._byte_ids[ord(" ")], self._library.unk_id()]
        )
        has_dummy_prefix = (data[starts] == ord(" ")) & ~is_literal
        texts = [
            _decode_utf8(data[start:end].tobytes())
            for start, end in zip(starts + has_dummy_prefix, ends)
        ]
        expected = [
            self._library.decode(sampled_ids or [])
            for sampled_ids in id_lists[::check_every].to_pylist()
        ]
        _assert_equal(texts[::check_every], expected)
        return pa.array(texts, pa.string())

    def _packed_ids(self, words: np.ndarray) -> list[bytes]:
        """Return each word's token ids as packed 32-bit integers, encoding only the cache misses."""
        packed = list(map(self._words.get, words))
        miss_indices = [idx for idx, ids in enumerate(packed) if ids is None]
        ids, offsets = self._checked_ids(
            [_decode_utf8(word) for word in words[miss_indices]]
        )
        newly_packed = to_binary_array(ids, 4 * offsets).to_numpy(zero_copy_only=False)
        if len(self._words) > MAX_CACHED_WORDS:
            self._words.clear()
        for idx, word, ids in zip(miss_indices, words[miss_indices], newly_packed):
            packed[idx] = ids
            if len(word) <= MAX_CACHED_WORD_BYTES:
                self._words[word] = ids
        return packed

    def _checked_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return validated token ids and per-word offsets. Out-of-vocabulary characters fall back to byte tokens."""
        symbols, offsets = self._merger.merge(words)
        oov_bytes = [
            chr(code_point).encode()
            for code_point in (
                symbols[symbols >= OUT_OF_VOCAB_OFFSET] - OUT_OF_VOCAB_OFFSET
            ).tolist()
        ]
        tokens_per_symbol = np.ones(len(symbols), np.int64)
        tokens_per_symbol[symbols >= OUT_OF_VOCAB_OFFSET] = list(map(len, oov_bytes))
        ids = np.repeat(symbols, tokens_per_symbol)
        offsets = sizes_to_offsets(tokens_per_symbol)[offsets]
        ids[ids >= OUT_OF_VOCAB_OFFSET] = np.take(
            self._byte_ids, np.frombuffer(b"".join(oov_bytes), np.uint8)
        )

        # sentencepiece adds the leading space back. A lone space becomes empty input, so it is handled separately.
        expected = self._library.encode([word[1:] for word in words], num_threads=1)
        expected = pa.array(
            [word_ids or [self._library[SPACE_MARK]] for word_ids in expected],
            pa.list_(pa.int32()),
        )
        if not to_list_array(ids, offsets).equals(expected):
            _assert_equal(to_list_array(ids, offsets).to_pylist(), expected.to_pylist())
        return ids, offsets


def tokenize(
    documents: DataFrame, model: BpeModel, packed: bool = False, check_every: int = 1000
) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids`` (including BOS and EOS), ``n_tokens`` and the ``decoded`` text.

    With ``packed``, ids are a binary value of little-endian 32-bit integers instead of an array. Every merged word is
    validated against sentencepiece, as are the encoding and decoding of the first text in each batch and every
    ``check_every``-th after it. A mismatch fails the job.

    A null or empty text gives only BOS and EOS and decodes to an empty string. Rows are processed independently, so
    duplicates are encoded again. Existing columns with the same names are replaced. Empty input gives an empty result.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts, check_every)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        output_ids = (
            to_binary_array(ids.values.to_numpy().astype("<u4"), 4 * offsets)
            if packed
            else ids
        )
        return record(
            ids=output_ids,
            n_tokens=np.diff(offsets),
            decoded=model.decode(ids, check_every),
        )

    result_type = (
        f"ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    )
    return with_struct_fields(
        documents, make_batch_udf(encode_and_decode, result_type)("text")
    )


def detokenize(ids: Column, model: BpeModel, check_every: int = 1000) -> Column:
    """Decode arrays of token ids. A null array gives an empty string, null ids are skipped and unknown ids raise."""
    return make_batch_udf(partial(model.decode, check_every=check_every), "string")(
        array_compact(ids)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and each text's offsets into them."""
    data, offsets = flatten_text_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + sizes_to_offsets(has_text)
    is_space = data == ord(" ")
    is_start = np.append(is_space & ~np.roll(is_space, 1), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(STRAY_BYTES)


def _assert_equal(actual: list, expected: list) -> None:
    if actual != expected:
        actual_item, expected_item = next(
            pair for pair in zip(actual, expected, strict=True) if pair[0] != pair[1]
        )
        raise RuntimeError(
            f"got {actual_item[:80]!r} where the sentencepiece library gives {expected_item[:80]!r}"
        )
