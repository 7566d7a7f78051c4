import re
from itertools import combinations

import pytest

from priceloom.llm.chosen_path import confirmation, trees
from priceloom.llm.chosen_path.dedup import drop_near_duplicates, find_near_duplicates
from priceloom.llm.chosen_path.signatures import SIGNATURE_LENGTH, min_matching_hashes
from priceloom.llm.chosen_path.trees import required_tree_count
from tests.comparison import assert_rows
from tests.llm.corpus import edited, reference_connected_components, generate_text

SCHEMA = "doc_id bigint, text string"


def shingle_set(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width):
    shingle_sets = [shingle_set(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    return [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_numbered_tokens(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(frame, width):
    texts = [generate_text(seed, 20 + 3 * seed) for seed in range(100)]
    texts += [edited(text, seed, seed % 9) for seed, text in enumerate(texts * 2)]
    texts += [
        make_numbered_tokens("chain", start, start + 100) for start in range(0, 300, 8)
    ]
    threshold_texts = [
        make_numbered_tokens(f"t{n}x", 0, size + width - 1)
        for n in range(40)
        for size in (50, 40 - n % 2)
    ]
    texts += threshold_texts
    texts += [
        "One",
        " oNE\t",
        "one one",
        "Ärger",
        "ärger",
        "a\xa0b",
        "a b",
        "a\x0bb",
        "",
        " ",
        None,
        None,
    ]
    texts += [
        generate_text(-1, 40_000),
        edited(generate_text(-1, 40_000), 1, 300),
        generate_text(-1, 20_000),
    ]
    assert_rows(
        find_near_duplicates(frame(list(enumerate(texts)), SCHEMA), width),
        brute_force_clusters(texts, width),
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of texts sent for comparison in each ``map_groups`` call."""
    row_counts = []
    original_map_groups = confirmation.map_groups

    def spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(confirmation, "map_groups", spy)
    return row_counts


def test_long_revision_chain_is_compared_per_leaf(frame, monkeypatch, tile_rows):
    monkeypatch.setattr(confirmation, "BLOCK_BYTES", 4 * confirmation.MIN_WEIGHT)
    texts = [
        make_numbered_tokens("w", start, start + 100)
        for start in range(0, 3000, 6)
        if start != 1500
    ]
    assert_rows(
        find_near_duplicates(frame(list(enumerate(texts)), SCHEMA), 2),
        brute_force_clusters(texts, 2),
    )
    assert sum(tile_rows) < 50 * len(texts)


def test_large_clusters_are_complete_without_all_pairs_comparison(
    frame, monkeypatch, tile_rows
):
    monkeypatch.setattr(confirmation, "BLOCK_BYTES", 25 * confirmation.MIN_WEIGHT)
    # Two large clusters that are too similar for signatures to distinguish, and an outlier linked to only one member.
    texts = [
        edited(
            make_numbered_tokens("w", seed // 400 * 30, seed // 400 * 30 + 200), seed, 1
        )
        for seed in range(800)
    ]
    texts += [make_numbered_tokens("w", -20, 180), make_numbered_tokens("w", -40, 160)]
    expected = brute_force_clusters(texts, 2)
    assert_rows(
        find_near_duplicates(frame(list(enumerate(texts)), SCHEMA), 2), expected
    )
    assert {root for _, _, root, _ in expected} == {0, 400}
    assert sum(tile_rows) < 4 * len(texts)


def spy_row_counts(monkeypatch, module, func_name, arg_index):
    """Patch a function to record the row count of the DataFrame at ``arg_index`` on every call."""
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(*args):
        row_counts.append(args[arg_index].count())
        return original_func(*args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_large_cluster_passes_skip_unrelated_documents_and_edge_case_rows(
    frame, monkeypatch, as_if_large
):
    monkeypatch.setattr(confirmation, "BLOCK_BYTES", 25 * confirmation.MIN_WEIGHT)
    signature_counts = spy_row_counts(
        monkeypatch, trees, "_with_distance_from_first", 1
    )
    pivot_text_counts = spy_row_counts(monkeypatch, confirmation, "_pivot_distances", 2)
    large_cluster = [
        edited(make_numbered_tokens("w", 0, 200), seed, 1) for seed in range(100)
    ]
    paired_texts = [
        edited(generate_text(seed // 2, 60), seed, 1) for seed in range(800)
    ]
    texts = [*large_cluster, *paired_texts, large_cluster[0], "", None]
    rows = [
        *enumerate(texts),
        (1, large_cluster[1]),
        (2, None),
        (None, large_cluster[3]),
    ]
    assert_rows(
        find_near_duplicates(frame(rows, SCHEMA), 2),
        [*brute_force_clusters(texts, 2), (None, 199, None, True)],
    )
    assert max(signature_counts) < len(paired_texts)
    assert max(pivot_text_counts) == len(large_cluster)


def test_handles_nulls_duplicate_ids_and_empty_input(frame):
    text = generate_text(1, 30)
    rows = [
        (None, text, 1),
        (2, text, 2),
        (2, text, 2),
        (2, "a", 3),
        (3, text, None),
        (4, None, 5),
        (5, None, 6),
    ]
    documents_df = frame(rows, f"{SCHEMA}, kept int")
    assert_rows(
        drop_near_duplicates(documents_df),
        [(None, text, 1), (2, text, 2), (4, None, 5), (5, None, 6)],
    )
    assert find_near_duplicates(frame([], SCHEMA)).count() == 0


def test_higher_recall_requires_more_trees_and_fewer_matching_hashes():
    assert required_tree_count(0.8, 0.1) < required_tree_count(0.8, 0.001)
    assert (
        min_matching_hashes(0.8, 0.001)
        < min_matching_hashes(0.8, 0.1)
        < 0.8 * SIGNATURE_LENGTH
    )
    assert (required_tree_count(1.0, 0.001), min_matching_hashes(1.0, 0.001)) == (
        1,
        SIGNATURE_LENGTH,
    )
