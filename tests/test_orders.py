"""Test order reports against hand-computed results, covering ties and boundary conditions."""

from datetime import datetime, timedelta

import pytest

from priceloom.orders import queries
from priceloom.orders.quality import run_model_tests
from priceloom.sources.schemas import TABLE_SCHEMAS
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import literal_rows
from tests.comparison import assert_rows

NOW = datetime(2025, 6, 1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
TABLES = {
    "orders": [
        (1, 1, "O", 10.0, NOW),
        (2, 1, "F", 20.0, NOW),
        (3, 1, None, 30.0, NOW - 7 * DAY),
        (4, 1, "O", 40.0, NOW - 7 * DAY - TICK),
        (5, 1, "O", 50.0, NOW - 90 * DAY),
        (6, 1, "f", 60.0, NOW - 365 * DAY),
        (7, 1, "P", 70.0, NOW - 365 * DAY - TICK),
        (8, 1, "F", None, None),
        (9, None, "O", 90.0, NOW),
    ],
    "lineitem": [
        (1, 1, 2, 2, 1.0, 4.0, "R"),
        (1, 9, 2, 1, 1.0, 6.0, "R"),
        (2, 1, 1, 1, 1.0, 10.0, "N"),
        (8, 9, 2, 1, 1.0, 5.0, "R"),
    ],
    "customer": [(1, "Ada", 1), (2, "Ben", 1)],
    "nation": [(1, "PERU")],
    "part": [(1, "kettle", "kitchen")],
    "supplier": [(1, "North"), (2, "South")],
}
ORDER_SCHEMA = "order_id bigint, customer_id bigint, status string"
ORDER_LINE_SCHEMA = (
    "order_id bigint, line_number int, product_id bigint, quantity double"
)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    shop_dir = tmp_path_factory.mktemp("shop")
    for name, rows in TABLES.items():
        literal_rows(spark, rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{shop_dir}/{name}.parquet"
        )
    return spark, str(shop_dir)


def test_order_history_filters_and_sorts_each_tab(shop):
    tabs = {"last_year": [2, 1, 3, 4, 5, 6], "fulfilled": [2, 7, 8]}
    expected = [
        (1, tab, position, order)
        for tab, orders in tabs.items()
        for position, order in enumerate(orders, 1)
    ]
    assert_rows(
        queries.customer_order_history(*shop).select(
            "customer_id", "tab", "position", "order_id"
        ),
        expected,
    )


def test_country_feed_is_newest_first_with_inclusive_7_day_lookback(shop):
    expected = [(1, 2, NOW, 20.0), (2, 1, NOW, 10.0), (3, 3, NOW - 7 * DAY, 30.0)]
    assert_rows(
        queries.country_order_feed(*shop), [("PERU", *row, "Ada") for row in expected]
    )


def test_stuck_orders_are_sorted_oldest_first(shop):
    stuck_orders = queries.stuck_orders_by_country(*shop).select(
        "position", "order_id", "stuck_count", "avg_amount"
    )
    assert_rows(stuck_orders, [(1, 4, 2, 25.0), (2, 1, 2, 25.0)])


def test_recent_spend_includes_90_day_boundary(shop):
    assert_rows(
        queries.customer_spend_summary(*shop),
        [(1, 8, 280, 5, 150, NOW), (2, 0, 0, 0, 0, None)],
    )


def test_nested_order_lines_are_sorted_by_line_number_and_match_flat_output(shop):
    nested = (
        queries.customer_order_dashboard(*shop)
        .where("order_id IN (1, 3)")
        .select("position", "order_lines")
    )
    assert_rows(nested, [(2, [(None, 1.0, 6.0), ("kettle", 1.0, 4.0)]), (3, [])])
    lines = queries.customer_order_lines(*shop).where("order_id IN (1, 3)")
    flat = lines.select("position", "product_title", "line_price")
    assert_rows(flat, [(2, None, 6.0), (2, "kettle", 4.0), (3, None, None)])


def test_totals_are_reconciled(shop):
    statuses = (
        queries.order_total_reconciliation(*shop)
        .where("order_id IN (1, 2, 3, 8)")
        .select("order_id", "status")
    )
    assert_rows(
        statuses, [(1, "ok"), (2, "mismatch"), (3, "no_lines"), (8, "no_total")]
    )


def test_seller_and_return_rankings_break_ties_by_id(shop):
    top_sellers = (
        queries.seller_revenue_leaderboard(*shop)
        .where("rank = 1")
        .select("period", "seller_id", "revenue")
    )
    assert_rows(top_sellers, [("6_hours", 1, 10), ("30_days", 1, 10), ("all", 2, 15)])
    assert_rows(
        queries.returns_audit(*shop), [(1, 1, 1, 4, 2, 10), (2, 9, 1, 6, 2, 10)]
    )


@pytest.fixture
def parents(frame):
    return frame([(1,)], "customer_id bigint"), frame([(1,)], "product_id bigint")


def test_row_counts_row_checks_and_hot_key_detection_share_one_scan(
    frame, parents, metered, root
):
    orders, orders_read = metered(frame([(n, 1, "O") for n in range(10)], ORDER_SCHEMA))
    lines, lines_read = metered(
        frame([(n % 10, n, 1, 2.0) for n in range(30)], ORDER_LINE_SCHEMA)
    )
    assert_rows(
        run_model_tests(orders, lines, *parents, root).select("passed"), [(True,)] * 9
    )
    assert (orders_read.value, lines_read.value) == (4 * 10, 4 * 30)


def test_each_model_test_stores_only_its_own_violations(
    spark, frame, parents, root, at_any_size
):
    # Synthetic rows with deliberate data quality violations.
    orders = [
        (1, 1, "O"),
        (2, None, "o"),
        (2, None, "o"),
        (3, 9, None),
        (None, 1, ""),
        (None, None, "F"),
    ]
    lines = [
        (1, 1, 1, 1.0),
        (1, 1, None, 0.0),
        (1, None, 9, float("nan")),
        (1, None, 1, None),
    ]
    lines += [
        (7, 1, None, 1.0),
        (7, 1, None, 1.0),
        (None, 1, 1, -1.0),
        (None, 1, 1, 1.0),
    ]
    violations = {
        "order_customer_not_null": (orders, [1, 2, 5]),
        "order_key_unique": (orders, [1, 2]),
        "order_customer_exists": (orders, [3]),
        "order_status_accepted": (orders, [1, 2, 4]),
        "line_product_not_null": (lines, [1, 4, 5]),
        "line_key_unique": (lines, [0, 1, 4, 5]),
        "line_order_exists": (lines, [4, 5]),
        "line_product_exists": (lines, [2]),
        "line_quantity_positive": (lines, [1, 2, 3, 6]),
    }
    results = run_model_tests(
        frame(orders, ORDER_SCHEMA), frame(lines, ORDER_LINE_SCHEMA), *parents, root
    )
    assert_rows(
        results,
        [
            (name, len(rows), len(indices), False)
            for name, (rows, indices) in violations.items()
        ],
    )
    for name, (rows, indices) in violations.items():
        assert_rows(
            StoredTable(spark, f"{root}/{name}").read(),
            [rows[index] for index in indices],
        )


def test_empty_tables_pass_every_model_test(frame, parents, root):
    results = run_model_tests(
        frame([], ORDER_SCHEMA), frame([], ORDER_LINE_SCHEMA), *parents, root
    )
    assert_rows(results.drop("test_name"), [(0, 0, True)] * 9)
