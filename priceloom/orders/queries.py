"""Entry points that run the order jobs with default parameters on the tables in a data directory."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.functions.times import moment
from priceloom.orders import reports
from priceloom.orders.marts import OrderFacts, daily_gmv_by_family
from priceloom.orders.quality import run_model_tests
from priceloom.orders.staging import Staging
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable

logger = logging.getLogger(__name__)

FIRST_LOAD_UNTIL = date(2000, 1, 1)
LEADERBOARD_PERIODS = {
    "6_hours": timedelta(hours=6),
    "30_days": timedelta(days=30),
    "all": None,
}


def order_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the mart of daily GMV by product family."""
    staging = Staging(spark, data_dir)
    mart = StoredTable(spark, new_output_dir(spark, "order-mart"))
    return mart.replace(
        daily_gmv_by_family(staging.orders, staging.lines, staging.products)
    )


def order_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after an initial load, an incremental load and a rerun with no new data."""
    staging = Staging(spark, data_dir)
    facts = OrderFacts(spark, new_output_dir(spark, "order-facts"))
    initial_orders = staging.orders.where(col("created_at") < moment(FIRST_LOAD_UNTIL))
    for run, orders in enumerate(
        [initial_orders, staging.orders, staging.orders], start=1
    ):
        inserted_count = facts.load(orders, staging.lines, run)
        logger.info("run %d added %d orders", run, inserted_count)
    return facts.table.read()


def order_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests on orders and order lines, and return the result of each."""
    staging = Staging(spark, data_dir)
    violations_dir = new_output_dir(spark, "order-tests")
    return run_model_tests(
        staging.orders,
        staging.lines,
        staging.customers,
        staging.products,
        violations_dir,
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's stored total against its lines."""
    staging = Staging(spark, data_dir)
    return reports.reconcile_totals(staging.orders, staging.lines)


def customer_order_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest 30 orders, with nested lines and product titles."""
    staging = Staging(spark, data_dir)
    return reports.build_support_view(
        staging.orders, staging.lines, staging.products, limit=30
    )


def customer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line for each customer's latest 30 orders."""
    staging = Staging(spark, data_dir)
    return reports.build_support_lines(
        staging.orders, staging.lines, staging.products, limit=30
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest 25 orders from the past year and latest 50 shipped or delivered orders."""
    orders = Staging(spark, data_dir).orders
    in_last_year = reports.is_recent(orders, timedelta(days=365))
    is_fulfilled = col("status").isin(*reports.FULFILLED)
    return reports.build_order_history_tabs(
        orders, {"last_year": (in_last_year, 25), "fulfilled": (is_fulfilled, 50)}
    )


def country_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest 100 orders from the past week, with customer names."""
    staging = Staging(spark, data_dir)
    return reports.build_country_feeds(
        staging.orders,
        staging.customers,
        staging.countries,
        timedelta(days=7),
        limit=100,
    )


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count and spend, for all time and for the last 90 days."""
    staging = Staging(spark, data_dir)
    return reports.spend_per_customer(staging.customers, staging.orders, recent_days=90)


def stuck_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 200 oldest open orders from the last 30 days."""
    staging = Staging(spark, data_dir)
    return reports.build_open_order_queues(
        staging.orders,
        staging.customers,
        staging.countries,
        timedelta(days=30),
        limit=200,
    )


def seller_revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers by revenue over six hours, 30 days and all time."""
    staging = Staging(spark, data_dir)
    return reports.build_seller_leaderboards(
        staging.sellers, staging.lines, staging.orders, LEADERBOARD_PERIODS, limit=20
    )


def returns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 most returned products and the total refunds for orders from the last 30 days."""
    staging = Staging(spark, data_dir)
    return reports.top_returned_products(
        staging.orders, staging.lines, timedelta(days=30), limit=50
    )
