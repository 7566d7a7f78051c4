"""MinHash signatures of text shingle sets."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from priceloom.llm.arrays import splitmix64_hash
from priceloom.llm.batches import (
    make_batch_udf,
    to_binary_array,
    record,
    flatten_text_bytes,
)
from priceloom.llm.words import Shingles, WordBatch

SIGNATURE_LENGTH = 128
SIGNATURE_DTYPE = np.dtype("<u2")


def minhash_sketch(text: Column, width: int) -> Column:
    """Return a struct with the exact distinct count ``n_shingles`` and a binary MinHash ``signature``.

    Two signatures match at any given position with probability equal to the Jaccard similarity of their sets.
    """
    return make_batch_udf(
        partial(_compute_minhash_batch, width), "n_shingles bigint, signature binary"
    )(text)


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return (
        flatten_text_bytes(signatures)[0]
        .view(SIGNATURE_DTYPE)
        .reshape(-1, SIGNATURE_LENGTH)
    )


def min_matching_hashes(similarity: float, max_miss_rate: float) -> int:
    """Return how many hashes must match for a false negative rate of at most ``max_miss_rate`` at this similarity."""
    binomial_pmf = [
        math.comb(SIGNATURE_LENGTH, n)
        * similarity**n
        * (1 - similarity) ** (SIGNATURE_LENGTH - n)
        for n in range(SIGNATURE_LENGTH)
    ]
    return int(np.searchsorted(np.cumsum(binomial_pmf), max_miss_rate, "right"))


def _compute_minhash_batch(width: int, texts: pa.Array) -> pa.Array:
    shingles = Shingles(WordBatch(texts), width)
    hashes = (shingles.hashes() >> 32).astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(shingles.bounds))
    signatures = np.zeros((len(texts), SIGNATURE_LENGTH), SIGNATURE_DTYPE)
    starts = shingles.bounds[non_empty_rows]
    for position, multiplier in enumerate(
        splitmix64_hash(np.arange(SIGNATURE_LENGTH)).astype(np.uint32) | 1
    ):
        signatures[non_empty_rows, position] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    return record(
        n_shingles=np.bincount(shingles.sets()[1], minlength=len(texts)),
        signature=to_binary_array(
            signatures, np.arange(len(texts) + 1) * signatures.strides[0]
        ),
    )
