import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from priceloom.llm.simhash import find_hamming_neighbours, hamming_similarity, simhash
from tests.comparison import assert_rows
from tests.llm.corpus import edited, reference_connected_components, generate_text

SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    votes = [0] * 64
    for word, count in Counter((text or "").encode().lower().split()).items():
        weight = round(4 + 4 * math.log(count)) * min(len(word), 8)
        for bit in range(64):
            votes[bit] += (
                weight if xxhash.xxh3_64_intdigest(word) >> bit & 1 else -weight
            )
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(frame):
    texts = [
        None,
        "",
        " ",
        "ab cd",
        "AB\tcd ",
        "one",
        "one",
        generate_text(1, 300_000),
        *(generate_text(n, 99) for n in range(20)),
    ]
    result_df = frame(zip(texts), "text string").select("text", simhash(col("text")))
    assert_rows(result_df, [(text, reference_simhash(text)) for text in texts])


def test_hamming_similarity_separates_near_duplicates_from_unrelated_texts(frame):
    rows = [
        (
            generate_text(seed, 200),
            edited(generate_text(seed, 200), seed, 10),
            generate_text(-seed - 50, 200),
        )
        for seed in range(40)
    ]
    fingerprints_df = frame(rows, "a string, b string, c string").select(
        *(simhash(col(name)).alias(name) for name in "abc")
    )
    min_duplicate_similarity, max_unrelated_similarity = fingerprints_df.agg(
        F.min(hamming_similarity(col("a"), col("b"))),
        F.max(hamming_similarity(col("a"), col("c"))),
    ).first()
    assert max_unrelated_similarity < 0.75 < min_duplicate_similarity


@pytest.mark.parametrize("radius", [0, 3])
def test_neighbours_match_brute_force_with_skewed_buckets(frame, radius):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(300)]
    hashes = centres * 3 + centres[:1] * 2500
    hashes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in hashes
    ]
    fingerprints = np.array(hashes, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    unique_indices = np.unique(fingerprints, return_index=True)[1]
    roots = reference_connected_components(
        range(len(hashes)),
        [
            (int(unique_indices[a]), b)
            for a, b in np.argwhere(adjacency[unique_indices]).tolist()
        ],
    )
    expected = [(n, int(adjacency[n].sum()) - 1, root) for n, root in roots.items()]
    assert_rows(
        find_hamming_neighbours(frame(enumerate(map(signed, hashes)), SCHEMA), radius),
        expected,
    )


def test_handles_nulls_duplicate_ids_and_empty_input(frame):
    rows = [
        (1, -1, 0),
        (1, -1, 0),
        (1, -999, 0),
        (2, -8, 0),
        (3, None, 0),
        (4, None, 0),
        (None, -1, 0),
    ]
    expected = [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4), (None, 0, None)]
    assert_rows(find_hamming_neighbours(frame(rows, f"{SCHEMA}, n_near int")), expected)
    assert find_hamming_neighbours(frame([], SCHEMA)).collect() == []
