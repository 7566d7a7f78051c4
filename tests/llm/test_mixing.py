import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from priceloom.llm.mixing import (
    compute_capped_targets,
    assign_cyclic_weights,
    plan_source_mix,
    resample_documents,
    allocate_shard_quotas,
    word_count,
)
from priceloom.plans.facts import summarize_plan
from tests.comparison import assert_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def test_word_count_splits_on_ascii_whitespace_only(frame):
    cases = [
        (None, 0),
        ("", 0),
        (" \n", 0),
        (" a\x0bb\rc ", 3),
        ("a\xa0b", 1),
        ("w " * 10**6, 10**6),
    ]
    assert_rows(
        frame(cases, "text string, n long").select("text", word_count(col("text"))),
        cases,
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(frame):
    sources_df = frame(zip([None, "b", "B", "😀", "\uffee", "b"]), "source string")
    assert_rows(
        assign_cyclic_weights(sources_df, [5, 2, 1]),
        [("B", 5), ("b", 2), ("\uffee", 1), ("😀", 5), (None, 2)],
    )


def test_excess_from_capped_sources_is_redistributed(frame):
    rows = [
        ("a", 100, 5.0),
        ("b", 200, 2.0),
        ("c", 700, 1.0),
        (None, 0, 5.0),
        ("d", 0, 0.0),
    ]
    sources_df = frame(rows, "source string, source_size long, weight double")
    expected = [("a", 200.0), ("b", 400.0), ("c", 900.0), (None, 0.0), ("d", 0.0)]
    assert_rows(
        compute_capped_targets(sources_df, 1.5, 2).select("source", "target"), expected
    )
    assert_rows(
        compute_capped_targets(sources_df, 9, 2).select("target"),
        [(2.0 * size,) for _, size, _ in rows],
    )


@pytest.mark.parametrize(
    "targets", [[530, 240, 230], [70, 70, 70, 70, 35], [n**2.5 for n in range(1, 30)]]
)
def test_quotas_match_sequential_block_allocation(frame, targets):
    num_blocks = int(sum(targets) / 10 + 0.5)
    allocated = [0] * len(targets)
    quotas = Counter()
    for shard in range(7):
        for _ in range(num_blocks * shard // 7, num_blocks * (shard + 1) // 7):
            next_source = max(
                range(len(targets)),
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            quotas[next_source, shard] += 1
    result_df = allocate_shard_quotas(
        frame(enumerate(targets), "source int, target double"), shards=7, block_words=10
    )
    assert_rows(
        result_df.select("source", "shard", "quota"),
        [(*key, quota) for key, quota in quotas.items()],
    )


def test_source_mix_meets_targets_in_every_shard(frame):
    rng = random.Random(0)
    sources = rng.choices(["a", "b", "hot", "hot", None], k=3000)
    documents_df = frame(
        [(n, source, rng.randint(0, 900)) for n, source in enumerate(sources)], SCHEMA
    )
    weights_df = assign_cyclic_weights(documents_df, [5, 2, 1])
    mix_df = plan_source_mix(
        documents_df, weights_df, 1.5, 2, shards=4, block_words=100
    )
    rows = mix_df.collect()
    shard_word_counts = Counter()
    word_offsets = Counter()
    for row in rows:
        assert row.taken <= 2 * row.size and (
            row.taken >= row.size or row.target < row.source_size + 100
        )
        for piece in row.pieces:
            shard_word_counts[row.source, row.target, piece.shard] += piece.words
            assert piece.first_word == word_offsets[row.doc_id, piece.epoch]
            word_offsets[row.doc_id, piece.epoch] += piece.words
    assert len(shard_word_counts) == 16 and all(
        abs(total - target / 4) <= 200
        for (_, target, _), total in shard_word_counts.items()
    )
    assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 4
    assert not summarize_plan(mix_df).uses_python
    assert collect_sorted_rows(mix_df) == collect_sorted_rows(
        plan_source_mix(
            documents_df.repartition(5), weights_df, 1.5, 2, shards=4, block_words=100
        )
    )
    assert collect_sorted_rows(mix_df) != collect_sorted_rows(
        plan_source_mix(
            documents_df, weights_df, 1.5, 2, shards=4, block_words=100, seed=1
        )
    )


def test_handles_nulls_duplicates_and_empty_input(frame):
    rows = [
        (1, "a", 4, 9),
        (1, "a", 4, 9),
        (None, None, 2, 9),
        (2, "a", None, 9),
        (3, "unweighted", 10, 9),
    ]
    weights_df = frame(
        [("a", 1.0), ("a", 1.0), (None, 1.0), ("absent", 1.0), ("unweighted", None)],
        WEIGHT_SCHEMA,
    )
    mix_df = plan_source_mix(
        frame(rows, f"{SCHEMA}, taken int"), weights_df, budget=1, max_epochs=2
    )
    expected = [
        (1, 8, 16.0, 8),
        (1, 8, 16.0, 8),
        (None, 2, 4.0, 4),
        (2, 8, 16.0, 0),
        (3, 10, 0.0, 0),
    ]
    assert_rows(mix_df.select("doc_id", "source_size", "target", "taken"), expected)
    assert plan_source_mix(frame([], SCHEMA), weights_df).collect() == []


def test_resampling_repeats_or_drops_whole_documents(frame):
    rows = [(1, "a", "x y", 1), (2, "a", None, 2), (3, "b", "x y", 3)]
    documents_df = frame(rows, "doc_id long, source string, text string, size int")
    assert_rows(
        resample_documents(documents_df, frame([("a", 1.0)], WEIGHT_SCHEMA), 1, 2),
        rows[:1] * 2,
    )


def test_resampling_breaks_id_and_size_ties_independently_of_row_order(frame):
    rows = [
        (doc_id, source, f"text {n}", {"n": n})
        for doc_id, source in [(None, "a"), (1, "b")]
        for n in range(40)
    ]
    weights_df = frame([("a", 1.0), ("b", 1.0)], WEIGHT_SCHEMA)
    schema = "doc_id long, source string, text string, content map<string, int>"
    forward, backward = (
        sorted(
            resample_documents(frame(ordered_rows, schema), weights_df, 0.5, 1)
            .select("source", "text")
            .collect()
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward and Counter(source for source, _ in forward) == {
        "a": 20,
        "b": 20,
    }
