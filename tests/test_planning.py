"""Test crawl planning against iterative reference implementations and simulated sites."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from priceloom.crawl import planning, queries
from tests.comparison import assert_rows

START = datetime(2025, 8, 1)
SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, product_id bigint, source_id bigint, captured_at timestamp_ntz, price decimal(12,2),"
    " currency string, in_stock boolean"
)


def allocate_shares_by_bisection(
    weighted_demands: list[tuple[int, int]], budget: float
) -> list[float]:
    """Compute weighted max-min fair shares for (weight, demand) pairs by bisecting on the share per unit weight."""
    low = 0.0
    high = float(max(demand for _, demand in weighted_demands))
    for _ in range(100):
        mid = (low + high) / 2
        shares = [
            min(float(demand), weight * mid) for weight, demand in weighted_demands
        ]
        low, high = (mid, high) if sum(shares) < budget else (low, mid)
    return shares


def test_fair_shares_with_insufficient_surplus_and_zero_budgets(frame, at_any_size):
    rng = random.Random(9)
    expected = []
    for group, size, budget in [
        ("scarce", 300, 9000.0),
        ("ample", 5, 1e6),
        ("empty", 5, 0.0),
        (None, 20, 100.0),
    ]:
        weighted_demands = [
            (rng.choice([1, 2, 4]), rng.choice([0, 8, rng.randrange(400)]))
            for _ in range(size)
        ]
        shares = allocate_shares_by_bisection(weighted_demands, budget)
        expected += [
            (group, n, *pair, budget, shares[n])
            for n, pair in enumerate(weighted_demands)
        ]
    demands = frame(
        [row[:-1] for row in expected],
        "day string, id int, weight int, demand int, budget double",
    )
    assert_rows(planning.allocate_fair_shares(demands, "day", "id"), expected)


def test_daily_budget_allocation_matches_bisection(spark, awkward_dir):
    for _, day in (
        queries.crawl_budget_fair_share(spark, awkward_dir)
        .toPandas()
        .groupby("crawl_day")
    ):
        weighted_demands = list(zip(day.weight, day.demand, strict=True))
        assert list(day.allocation) == pytest.approx(
            allocate_shares_by_bisection(weighted_demands, 0.8 * day.demand.sum())
        )


def test_daily_scrapes_recover_change_rates_above_one_per_day(frame):
    rng = np.random.default_rng(10)
    true_rates = [0.2, 1.0, 2.0]
    scrapes = [
        (day, product, 1, START + timedelta(days=day), Decimal(int(price)), "USD", True)
        for product, rate in enumerate(true_rates)
        for day, price in enumerate(rng.poisson(rate, 30_000).cumsum())
    ]
    rates = (
        planning.estimate_change_rates(frame(scrapes, SNAPSHOT_SCHEMA))
        .orderBy("product_id")
        .collect()
    )
    assert [row.changes_per_day for row in rates] == pytest.approx(true_rates, rel=0.05)


def test_offer_with_single_snapshot_gets_slowest_refresh_tier(frame):
    snapshots = frame([(1, 1, 1, START, None, "USD", True)], SNAPSHOT_SCHEMA)
    schedule = planning.build_refresh_schedule(snapshots, queries.REFRESH_TIERS)
    assert_rows(
        schedule.select("refresh_tier", "next_due_at"),
        [("cold", START + timedelta(days=1))],
    )


def test_back_to_back_requests_are_not_counted_as_concurrent(frame):
    timings = [(0, 500), (100, 400), (500, 100), (500, None), (1000, 0)]
    fetches = [
        (1, START + timedelta(milliseconds=offset), latency, "/a", latency and 200, "é")
        for offset, latency in timings
    ]
    schema = "source_id bigint, fetched_at timestamp_ntz, latency_ms int, url string, http_status int, body string"
    assert_rows(
        planning.compute_load_profile(frame(fetches, schema)),
        [(date(2025, 8, 1), 1, 5, 2, 5.0, 10, 4, 2)],
    )
