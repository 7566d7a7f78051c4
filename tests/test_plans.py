"""Test the physical plan properties that job performance at scale depends on."""

from datetime import datetime

import pytest

from priceloom.catalog import paging
from priceloom.cli import discover_queries
from priceloom.plans.facts import summarize_plan
from priceloom.sources.tables import read_table

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("product_review_summary", 0),
        ("catalog_document_filters", 0),
        ("page_field_extraction", 0),
        ("listing_price_text_parse", 0),
        ("price_drop_detection", 1),
        ("out_of_stock_streaks", 1),
        ("category_region_price_cube", 2),
        ("rolling_price_volatility", 1),
        ("dump_top_offers_per_source", 2),
        ("sliding_log_admission", 1),
        ("url_seen_filter", 1),
        ("rate_limit_and_quota_admission", 1),
    ],
)
def test_queries_avoid_python_udfs_cross_joins_and_extra_shuffles(
    spark, data_dir, name, shuffles
):
    plan = summarize_plan(QUERIES[name](spark, data_dir))
    assert (plan.shuffles, plan.uses_python, plan.pairs_all_rows) == (
        shuffles,
        False,
        False,
    )


def test_currency_conversion_uses_broadcast_joins(spark, data_dir):
    plan = summarize_plan(QUERIES["usd_revenue_by_month_and_tier"](spark, data_dir))
    assert (plan.operators["BroadcastHashJoin"], plan.operators["SortMergeJoin"]) == (
        3,
        0,
    )
    assert "product_id" not in plan.read_schemas[0]


def test_report_month_filter_is_pushed_down(spark, data_dir):
    plan = summarize_plan(QUERIES["top_products_per_category"](spark, data_dir))
    assert "GreaterThanOrEqual(captured_at,2025-06-01" in plan.pushed_filters[0]
    assert plan.operators["WindowGroupLimit"] == 2


def test_cursor_filter_is_pushed_down(spark, data_dir):
    page = paging.get_page(
        read_table(spark, data_dir, "products"),
        10,
        paging.Cursor(datetime(2024, 6, 1), 5),
        category_id=3,
    )
    (pushed_filters,) = summarize_plan(page).pushed_filters
    assert (
        "LessThan(created_at" in pushed_filters
        and "EqualTo(category_id,3)" in pushed_filters
    )


def test_each_dump_line_is_parsed_once(spark, data_dir, capsys):
    QUERIES["dump_latest_price_change"](spark, data_dir).explain("formatted")
    assert capsys.readouterr().out.count("parseJson") == 1
