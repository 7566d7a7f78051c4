import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from priceloom.llm import agenda, pieces
from priceloom.llm.pieces import DEFAULT_MODEL, BpeModel, detokenize, tokenize
from tests.comparison import assert_rows
from tests.llm.corpus import generate_text

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
)
MODEL = BpeModel()
TEXTS = st.one_of(
    st.text(),
    st.text("ab ▁\r\n;=-", max_size=80),
    st.text("aeth", min_size=40),
    st.none(),
)
TOKEN_IDS = st.lists(
    st.one_of(
        st.integers(0, 31_999),
        st.sampled_from([0, 1, 2, 35, 229, 153, 132, 198, 259, 28_705]),
    )
)


def expected_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(texts):
    assert MODEL.encode(pa.array(texts, pa.string()), 1000).to_pylist() == list(
        map(expected_ids, texts)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(TOKEN_IDS, min_size=1, max_size=5))
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    decoded = MODEL.decode(pa.array(id_lists, pa.list_(pa.int32())), 1000)
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_handles_edge_case_texts_and_empty_input(frame):
    texts = [
        None,
        "",
        " ",
        " " * 77,
        "a  b\n",
        "<s>\0😀▁",
        "same",
        "same",
        generate_text(1, 100_000),
        "x" * 50_000,
        "語" * 9000,
    ]
    texts_df = frame([(text, 7) for text in texts], "text string, ids int")
    expected = [
        (text, ids, len(ids), REFERENCE_TOKENIZER.decode(ids))
        for text, ids in zip(texts, map(expected_ids, texts))
    ]
    assert_rows(tokenize(texts_df, MODEL, check_every=1), expected)
    expected_packed = [
        (struct.pack(f"<{len(ids)}I", *ids),) for _, ids, _, _ in expected
    ]
    assert_rows(tokenize(texts_df, MODEL, packed=True).select("ids"), expected_packed)
    assert tokenize(frame([], "text string"), MODEL).collect() == []


def test_null_ids_decode_to_empty_string(frame):
    ids_df = frame([(None,), ([],), ([1, None, 264],)], "ids array<int>")
    assert_rows(ids_df.select(detokenize(col("ids"), MODEL)), [("",), ("",), ("a",)])


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "MAX_CACHED_WORDS", 10)
    for text in (generate_text(1, 50), generate_text(1, 90), generate_text(2, 50)):
        assert MODEL.encode(pa.array([text]), 1).to_pylist() == [expected_ids(text)]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(
        agenda.BpeMerger,
        "merge",
        lambda merger, words: (np.int32([264, 264]), np.arange(3)),
    )
    with pytest.raises(RuntimeError, match="sentencepiece library"):
        BpeModel().encode(pa.array(["a", "b"]), 1000)
