import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceloom.llm.arrays import sizes_to_offsets
from priceloom.llm.suffixes import dedup, merge, splitters
from priceloom.llm.suffixes.anchors import WindowConfig, as_byte_strings
from priceloom.llm.suffixes.dedup import remove_duplicate_substrings
from priceloom.llm.suffixes.runs import decode, front_encode, build_sorted_runs
from tests.comparison import assert_rows
from tests.llm.corpus import edited, generate_text

SCHEMA = "doc_id bigint, text string"


def brute_force_deduplicate(documents, length):
    seen = set()
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
        seen.update(windows)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduplicated


def make_overlapping_documents():
    rng = random.Random(1)
    passage = generate_text(0, 60)
    texts = [generate_text(seed, rng.randint(1, 200)) for seed in range(1, 60)]
    texts += [edited(rng.choice(texts), seed, 1) for seed in range(40)] + rng.choices(
        texts, k=20
    )
    texts += [
        generate_text(seed, 9) + passage[rng.randint(0, 40) : rng.randint(80, 120)]
        for seed in range(100, 400)
    ]
    texts += ["".join(rng.choices("a\0", [20, 1], k=300)) for _ in range(20)] + [
        "ab" * 90,
        "ba" * 30,
        "",
        None,
    ]
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


def to_record_batches(documents):
    return [pa.record_batch(list(map(list, zip(*documents))), ["doc_id", "text"])]


@pytest.mark.parametrize(
    ("length", "task_suffixes"), [(50, 200_000), (50, 150), (7, 2000), (1, 5000)]
)
def test_deduplication_matches_brute_force(frame, length, task_suffixes):
    documents = make_overlapping_documents()
    result = remove_duplicate_substrings(
        frame(documents, SCHEMA).repartition(5), length, task_suffixes
    )
    assert_rows(result, brute_force_deduplicate(documents, length))


def test_deduplication_matches_brute_force_with_capped_range_count(frame, monkeypatch):
    monkeypatch.setattr(splitters, "MAX_RANGES", 3)
    documents = make_overlapping_documents()
    assert_rows(
        remove_duplicate_substrings(frame(documents, SCHEMA), 50, 300),
        brute_force_deduplicate(documents, 50),
    )


def test_default_minimum_duplicate_length_is_50_bytes(frame):
    text = "".join(map(chr, range(48, 120)))
    documents = [
        (1, text),
        (2, f"!{text[:50]}!"),
        (3, f"#{text[5:54]}#"),
        (4, text[:25]),
        (5, text[25:60]),
    ]
    result = remove_duplicate_substrings(frame(documents, SCHEMA)).select(
        "doc_id", "removed"
    )
    assert_rows(result, [(1, []), (2, [(1, 51)]), (3, []), (4, []), (5, [])])


def test_long_text_is_fully_deduplicated(frame):
    text = generate_text(1, 60_000)
    documents = [(1, text), (2, edited(text, 1, 30)), (3, text[-70:])]
    assert_rows(
        remove_duplicate_substrings(frame(documents, SCHEMA), 50, 5000),
        brute_force_deduplicate(documents, 50),
    )


def test_handles_nulls_duplicate_ids_and_empty_input(frame):
    text = "z" * 60
    rows = [
        (None, text, 1),
        (2, text, 2),
        (2, text, 2),
        (2, "a", 3),
        (3, text, None),
        (4, None, 5),
    ]
    expected = [
        (None, 60, [], b"z" * 60),
        (2, 60, [], b"z" * 60),
        (3, 60, [(0, 60)], b""),
        (4, 0, [], b""),
    ]
    assert_rows(
        remove_duplicate_substrings(frame(rows, f"{SCHEMA}, spans int")), expected
    )
    assert remove_duplicate_substrings(frame([], SCHEMA)).count() == 0


def test_passage_shared_by_all_documents_does_not_skew_buckets(frame):
    documents = [
        (
            seed,
            f"{generate_text(seed, 3)} {generate_text(0, 12)} {generate_text(-seed, 3)}",
        )
        for seed in range(1, 6000)
    ]
    partitioner = splitters.build_partitioner(
        frame(documents, SCHEMA), WindowConfig(50), 1000
    )
    bucket_sizes = np.zeros(len(partitioner.keys))
    for buckets, headers, tails, _ in dedup._emit_shuffle_runs(
        partitioner, 1000, to_record_batches(documents)
    ):
        for bucket, header, tail in zip(buckets, headers, tails):
            if header:
                bucket_sizes[bucket] += len(
                    decode([header], [tail], WindowConfig(50))[1]
                )
    assert len(partitioner.hot_anchors) and bucket_sizes.max() < 2 * 1000


def test_front_coding_round_trip():
    config = WindowConfig(50)
    ((run, _),) = build_sorted_runs(
        splitters.iter_suffixes(
            to_record_batches(make_overlapping_documents()), config
        ),
        config,
        10**6,
    )
    bounds = np.array([0, 1, 700, len(run.docs)])
    decoded, _, decoded_bounds = decode(*front_encode(run, bounds, config), config)
    assert all(map(np.array_equal, [*decoded, decoded_bounds], [*run, bounds]))


def make_random_runs(seed, sizes, width):
    rng = np.random.default_rng(seed)
    runs = [(rng.random((size, width)) < 0.1) * np.uint8(255) for size in sizes]
    runs = [run[np.argsort(as_byte_strings(run))] for run in runs]
    return (
        np.vstack(runs),
        np.concatenate([merge.common_prefix_lengths(run) for run in runs]),
        sizes_to_offsets(sizes),
    )


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 99),
    st.lists(st.integers(1, 60), min_size=1, max_size=300),
    st.integers(1, 30),
)
def test_loser_tree_merge_is_stable_and_returns_common_prefix_lengths(
    seed, sizes, width
):
    keys, lcp, bounds = make_random_runs(seed, sizes, width)
    order, merged_lcp = merge.merge_runs(keys, lcp, bounds)
    assert np.array_equal(order, np.argsort(as_byte_strings(keys), kind="stable"))
    assert np.array_equal(merged_lcp, merge.common_prefix_lengths(keys[order]))


def test_loser_tree_merge_does_not_recompare_known_prefixes(monkeypatch):
    keys, lcp, bounds = make_random_runs(0, [200] * 16, 400)
    compare = merge._MergeKeys.compare
    matched_byte_counts = []

    def counting_compare(merge_keys, left, right, known_lcp):
        lengths, is_smaller = compare(merge_keys, left, right, known_lcp)
        matched_byte_counts.append((lengths - known_lcp).sum())
        return lengths, is_smaller

    monkeypatch.setattr(merge._MergeKeys, "compare", counting_compare)
    monkeypatch.setattr(merge, "LANE_STRINGS", 10**6)
    _, merged_lcp = merge.merge_runs(keys, lcp, bounds)
    assert sum(matched_byte_counts) == merged_lcp.sum() - lcp.sum()
