"""Operational reports on orders. "Recent" is relative to the latest order, so historical extracts work too."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from priceloom.functions.money import TOTAL, total, sum_or_zero
from priceloom.functions.rules import first_failed_rule, is_finite
from priceloom.operators.joins import join_null_safe, union_all
from priceloom.operators.ranking import top_n_overall, top_n_per_group
from priceloom.orders.marts import with_line_totals
from priceloom.sources.scratch import stage

OPEN = "O"
FULFILLED = ("F", "P")
RETURNED = "R"


def is_recent(orders: DataFrame, lookback: timedelta) -> Column:
    """Return a predicate that is true when ``created_at`` is within ``lookback`` of the latest order."""
    return col("created_at") >= orders.agg(F.max("created_at") - lookback).scalar()


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's stored total with the sum of its lines and report the result in ``status``."""
    difference = (col("amount") - col("line_total")).cast(TOTAL)
    rules = {
        "no_lines": col("line_count") > 0,
        "no_total": col("amount").isNotNull(),
        "mismatch": difference == 0,
    }
    return with_line_totals(orders, lines).select(
        "order_id",
        col("amount").alias("stored_total"),
        "line_count",
        col("line_total").alias("computed_total"),
        difference.alias("difference"),
        coalesce(first_failed_rule(rules), lit("ok")).alias("status"),
    )


def get_latest_orders(orders: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` orders per ``key``, ranked in ``position``.

    Null dates sort last, and ties are broken by descending order ID.
    """
    return top_n_per_group(
        orders,
        [key],
        [desc_nulls_last("created_at"), desc("order_id")],
        limit,
        "position",
    )


def build_order_history_tabs(
    orders: DataFrame, tabs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Return each customer's latest orders per tab. ``tabs`` maps a tab name to its filter condition and row limit."""
    customer_orders = orders.dropna(subset="customer_id")
    tab_dfs = (
        get_latest_orders(
            customer_orders.where(condition), "customer_id", limit
        ).withColumn("tab", lit(name))
        for name, (condition, limit) in tabs.items()
    )
    return union_all(tab_dfs).select(
        "customer_id",
        "tab",
        "position",
        "order_id",
        "status",
        "total_amount",
        "created_at",
    )


def build_country_feeds(
    orders: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    lookback: timedelta,
    limit: int,
) -> DataFrame:
    """Return the latest ``limit`` orders of any status per country within ``lookback``, with the customer name."""
    recent_orders = (
        orders.where(is_recent(orders, lookback))
        .join(customers, "customer_id")
        .join(countries, "country_id")
    )
    feeds = get_latest_orders(recent_orders, "country", limit)
    return feeds.select(
        "country", "position", "order_id", "created_at", "total_amount", "customer_name"
    )


def build_support_lines(
    orders: DataFrame, lines: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return a flat version of ``build_support_view`` with one row per order line.

    This keeps row size bounded for large orders. An order without lines still produces one row.
    """
    latest_orders = get_latest_orders(
        orders.dropna(subset="customer_id"), "customer_id", limit
    )
    enriched_lines = latest_orders.join(lines, "order_id", "left").join(
        products, "product_id", "left"
    )
    line_cols = ["line_number", "product_title", "quantity", "line_price"]
    return enriched_lines.select("customer_id", "position", "order_id", *line_cols)


def build_support_view(
    orders: DataFrame, lines: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's latest ``limit`` orders with nested lines, in a single query for all customers."""
    latest_orders = get_latest_orders(
        orders.dropna(subset="customer_id"), "customer_id", limit
    )
    sort_cols = ["line_number", "product_id", "quantity", "line_price"]
    nulls_last_keys = [
        sort_key for name in sort_cols for sort_key in (isnull(name), col(name))
    ]
    sortable_line = struct(
        *nulls_last_keys,
        struct("product_title", "quantity", "line_price").alias("line"),
    )
    nested_lines = (
        lines.join(products, "product_id", "left")
        .join(latest_orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list(sortable_line))["line"].alias("order_lines"))
    )
    return latest_orders.join(nested_lines, "order_id", "left").select(
        "customer_id",
        "position",
        "order_id",
        "status",
        "total_amount",
        "created_at",
        coalesce("order_lines", array()).alias("order_lines"),
    )


def spend_per_customer(
    customers: DataFrame, orders: DataFrame, recent_days: int
) -> DataFrame:
    """Compute order count and spend for every customer, over all time and over the last ``recent_days`` days."""
    recent_flag = col("is_recent")
    metrics = {
        "order_count": count("*"),
        "total_spend": total("amount"),
        f"orders_{recent_days}d": count_if(recent_flag),
        f"spend_{recent_days}d": total(when(recent_flag, col("amount"))),
    }
    spend = (
        orders.withColumn("is_recent", is_recent(orders, timedelta(days=recent_days)))
        .groupBy("customer_id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max(when(recent_flag, col("created_at"))).alias("last_order_at"),
        )
    )
    return (
        customers.select("customer_id")
        .join(spend, "customer_id", "left")
        .fillna(dict.fromkeys(metrics, 0))
    )


def build_open_order_queues(
    orders: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    lookback: timedelta,
    limit: int,
) -> DataFrame:
    """Return the oldest ``limit`` open orders per country within ``lookback``, with metrics for the full queue."""
    open_orders = orders.where((col("status") == OPEN) & is_recent(orders, lookback))
    enriched_orders = stage(
        open_orders.join(customers, "customer_id").join(countries, "country_id")
    )
    amount = col("total_amount")
    queue_stats = enriched_orders.groupBy("country").agg(
        count("*").alias("stuck_count"),
        avg(when(is_finite(amount), amount)).alias("avg_amount"),
    )
    oldest_orders = top_n_per_group(
        enriched_orders, ["country"], ["created_at", "order_id"], limit, "position"
    )
    oldest_orders = oldest_orders.select(
        "country", "position", "order_id", "created_at", "total_amount", "customer_name"
    )
    return join_null_safe(oldest_orders, queue_stats, ["country"])


def build_seller_leaderboards(
    sellers: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    periods: Mapping[str, timedelta | None],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` sellers by revenue for each named period.

    A period of ``None`` means all time. All periods share a single join of lines to orders.
    """
    period_flags = [
        (is_recent(orders, lookback) if lookback else lit(True)).alias(name)
        for name, lookback in periods.items()
    ]
    revenues = (
        lines.join(orders.select("order_id", *period_flags), "order_id")
        .groupBy("seller_id")
        .agg(
            *(
                total(when(col(name), col("line_amount"))).alias(name)
                for name in periods
            )
        )
        .join(sellers, "seller_id")
        .unpivot(["seller_id", "seller_name"], list(periods), "period", "revenue")
        .dropna(subset="revenue")
    )
    ranked = top_n_per_group(
        revenues, ["period"], [desc("revenue"), "seller_id"], limit
    )
    return ranked.select("period", "rank", "seller_id", "seller_name", "revenue")


def top_returned_products(
    orders: DataFrame, lines: DataFrame, lookback: timedelta, limit: int
) -> DataFrame:
    """Rank the ``limit`` most returned products in recent orders, with totals across all returns in those orders."""
    returns_per_product = stage(
        lines.where(col("return_flag") == RETURNED)
        .join(orders.where(is_recent(orders, lookback)), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(
            count("*").alias("return_count"),
            sum_or_zero("line_amount").alias("refund_amount"),
        )
    )
    top_products = top_n_overall(
        returns_per_product.dropna(subset="product_id"),
        [desc("return_count"), "product_id"],
        limit,
    )
    return top_products.withColumns(
        {
            "all_returns": returns_per_product.agg(F.sum("return_count")).scalar(),
            "all_refunds": returns_per_product.agg(total("refund_amount")).scalar(),
        }
    )
