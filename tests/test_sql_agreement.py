"""Test that each query matches its DuckDB reference SQL, where one is defined."""

import importlib

import pytest

from priceloom.cli import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()


def get_query_sql(name: str) -> str | None:
    module = importlib.import_module(
        QUERIES[name].__module__.replace(".queries", ".sql")
    )
    return getattr(module, f"{name.upper()}_SQL", None)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_query_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "rolling_price_volatility",
        "change_only_price_history",
        "price_scaling_features",
        "out_of_stock_streaks",
        "price_by_country_and_tier_asof",
        "client_price_drops",
        "catalog_cursor_pages",
        "late_event_report",
    ],
)
def test_query_matches_sql_when_hot_keys_are_sliced(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_query_sql(name), awkward_dir
    )
