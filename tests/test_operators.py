"""Test the generic operators against reference implementations on skewed data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
)

from priceloom.operators.batches import split_into_batches
from priceloom.operators.diff import diff_tables
from priceloom.operators.hierarchy import find_nearest_ancestor
from priceloom.operators.history import asof_join, build_scd2_history
from priceloom.operators.quantiles import Distribution
from priceloom.operators.series import Series
from priceloom.operators.slicing import with_sorted_position
from priceloom.operators.trailing import rolling_sums
from tests.comparison import assert_rows, collect_sorted_rows


def day(offset: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


@pytest.fixture
def skewed(frame):
    """Return skewed rows: 50% share a hot key, 25% have a null key, many times tie and most values are null."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 1000 + [None] * 500 + [f"k{rng.randrange(100)}" for _ in range(500)]
    )
    rows = [
        (key, rng.choice([0, rng.randrange(50)]), n, n if rng.random() < 0.01 else None)
        for n, key in enumerate(keys)
    ]
    return frame(rows, "key string, time int, id int, value int")


@pytest.mark.parametrize(
    ("keys", "descending"), [(["key"], False), (["key"], True), ([], False)]
)
def test_sliced_series_matches_window_functions(skewed, as_if_large, keys, descending):
    value = col("value")
    series = (
        Series.of(skewed, keys, ["time", "id"], descending)
        .with_previous(before=value)
        .with_next(after=col("id"))
        .with_position("position")
        .with_running_sum(total=value)
        .with_running_max(peak=value)
        .with_last_known(known=value)
        .with_trailing_mean("mean", col("id"), 150)
    )
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, ["time", "id"])
    )
    functions = [
        lag(value),
        lead("id"),
        row_number(),
        F.sum(value),
        F.max(value),
        last(value, True),
    ]
    expected = skewed.select(
        "*",
        *(f.over(window) for f in functions),
        avg("id").over(window.rowsBetween(-149, 0)),
    )
    assert series.is_sliced
    assert_rows(series.rows, collect_sorted_rows(expected))


def test_slice_sizes_are_balanced(skewed, as_if_large):
    series = Series.of(skewed, ["key"], ["time", "id"])
    max_slice_size = (
        series.sliced_rows.groupBy(*series.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 2000 / 16


def test_filter_on_sorted_position_keeps_plan_small(spark, capsys):
    df = spark.range(10).withColumn("cuts", sequence(lit(0), "id"))
    result = with_sorted_position(
        df, "place", df.cuts, df.id / 2, longest=1_000_000
    ).where("place > 4")
    result.explain("formatted")
    assert capsys.readouterr().out.count("CASE WHEN") < 50
    assert_rows(result.select("id", "place"), [(8, 5), (9, 5)])


def test_rolling_sums_match_range_window(skewed, at_any_size):
    sums = rolling_sums(skewed, ["key"], "time", 7, {"total": col("id")})
    window = Window.partitionBy("key").orderBy("time").rangeBetween(-7, 0)
    expected = skewed.select("key", "time", F.sum("id").over(window).alias("total"))
    assert_rows(
        sums.groupBy(*expected.columns).sum("weight"),
        collect_sorted_rows(expected.groupBy(*expected.columns).count()),
    )


def test_scd2_history_merges_same_timestamp_changes_and_skips_no_ops(
    frame, at_any_size
):
    changes = frame(
        [
            ("a", day(0), 1, None, None),
            ("a", day(1), 2, "red", None),
            ("a", day(1), 3, "blue", 1),
            ("a", day(1), 4, None, None),
            ("a", day(2), 5, "blue", None),
            ("a", day(3), 6, None, 2),
        ],
        "key string, time timestamp_ntz, id int, color string, size int",
    )
    assert_rows(
        build_scd2_history(changes, ["key"], "time", "id", ["color", "size"]),
        [
            ("a", day(0), day(1), None, None),
            ("a", day(1), day(3), "blue", 1),
            ("a", day(3), None, "blue", 2),
        ],
    )


def test_asof_join_returns_one_row_per_event(frame, at_any_size):
    rng = random.Random(2)
    history = [
        (key, day(n), rng.choice([None, n]))
        for key in ("hot", "cold", None)
        for n in rng.sample(range(5, 90), 33)
    ]
    events = [
        (rng.choice(["hot", "hot", "cold", "unknown", None]), day(rng.randrange(100)))
        for _ in range(600)
    ]
    expected = []
    for key, time in events:
        candidates = [
            (start, value)
            for history_key, start, value in history
            if key and history_key == key and start <= time
        ]
        expected.append((key, time, max(candidates)[1] if candidates else None))
    joined = asof_join(
        frame([*events, ("hot", None)], "key string, time timestamp_ntz"),
        frame(history, "key string, valid_from timestamp_ntz, value int"),
        ["key"],
        "time",
        ["value"],
    )
    assert_rows(joined, [*expected, ("hot", None, None)])


def test_quantiles_and_ranks_are_exact(frame):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**9) for _ in range(500)],
        "narrow": [10**9 + rng.randrange(20) for _ in range(301)],
        "single": [0],
        None: [1, 2],
    }
    rows = [
        (key, Decimal(cents) / 100)
        for key, values in groups.items()
        for cents in values
    ]
    prices = Distribution(
        frame([*rows, ("wide", None), ("empty", None)], "key string, x decimal(12,2)"),
        ["key"],
        "x",
    )
    fractions = {"low": 0, "p33": 0.33, "median": 0.5, "high": 1}
    assert_rows(
        prices.quantiles(fractions).select(
            "key", "n", *(col(name).cast("double") for name in fractions)
        ),
        [
            (key, len(values), *np.quantile(values, list(fractions.values())) / 100)
            for key, values in groups.items()
        ],
    )
    ranked = [
        (key, rank, Decimal(cents) / 100)
        for key, values in groups.items()
        for rank, cents in enumerate(sorted(values))
    ]
    assert_rows(
        prices.at_ranks(frame([row[:2] for row in ranked], "key string, rank bigint")),
        ranked,
    )


def test_quantiles_are_exact_for_distinct_values_in_one_bucket(frame, as_if_large):
    values = [1 + n / 2**40 for n in range(1001)]
    distribution = Distribution(
        frame([(value,) for value in values], "x double"), [], "x"
    )
    assert distribution.quantiles({"p10": 0.1, "median": 0.5}).collect() == [
        (1001, values[100], values[500])
    ]
    result = distribution.at_ranks(frame([(7,), (7,), (1000,)], "rank bigint"))
    assert collect_sorted_rows(result) == [(n, values[n]) for n in (7, 7, 1000)]


def test_nearest_rank_rounds_half_up(frame):
    distribution = Distribution(
        frame([(1.0, 1), (2.0, 1)], "x double, times int"), [], "x", weight="times"
    )
    assert_rows(distribution.quantiles({"median": 0.5}, interpolate=False), [(2, 2.0)])


def test_nearest_ancestor_handles_deep_trees_cycles_and_orphans(frame):
    chain = [(0, None), *((n, n - 1) for n in range(1, 300))]
    nodes = frame(
        [*chain, (-1, -2), (-2, -1), (-3, -1), (-4, -99)], "id int, parent int"
    )
    assert_rows(
        find_nearest_ancestor(nodes, "id", "parent", col("parent").isNull()),
        [(n, 0) for n in range(300)],
    )


def test_diff_distinguishes_missing_rows_from_null_values(frame):
    source = frame(
        [(1, None, None), (2, None, None), (3, 1, "x")], "id int, b int, a string"
    )
    replica = frame(
        [(1, None, None), (3, None, "y"), (4, None, None)], "id int, b int, a string"
    )
    differences = diff_tables(source, replica, ["id"]).drop("source", "replica")
    assert_rows(
        differences, [(2, "missing", None), (3, "changed", "a,b"), (4, "extra", None)]
    )


def test_batches_contain_every_row_exactly_once(frame):
    batches = split_into_batches(
        frame([(n,) for n in range(-3, 8)], "id bigint"), "id", 4
    )
    assert [row for batch in batches for row in collect_sorted_rows(batch)] == [
        (n,) for n in range(-3, 8)
    ]
