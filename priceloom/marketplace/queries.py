"""Marketplace jobs that run with default parameters on the tables in a data directory."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from priceloom.marketplace import clients, reports
from priceloom.marketplace.delivery import ClientFeeds, compute_monthly_availability
from priceloom.marketplace.events import listing_history, product_history, shop_history
from priceloom.marketplace.warehouse import StarSchema, load_relational
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table, read_tables

REPORT_YEAR = 2025


def shop_log_relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log into normalized tables and return the stored price observations."""
    return load_relational(
        _events(spark, data_dir), new_output_dir(spark, "marketplace")
    )["observations"]


def shop_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each shop's name, country and tier."""
    table = StoredTable(spark, new_output_dir(spark, "shop-history"))
    return table.replace(shop_history(_events(spark, data_dir)))


def product_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's title, brand and category."""
    table = StoredTable(spark, new_output_dir(spark, "product-history"))
    return table.replace(product_history(_events(spark, data_dir)))


def listing_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternating active and inactive intervals of each listing."""
    return listing_history(_events(spark, data_dir))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the fact table joined to its dimensions."""
    star_schema = StarSchema(spark, new_output_dir(spark, "star"))
    star_schema.rebuild(_events(spark, data_dir))
    return star_schema.observations()


def active_and_lost_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's active listing count and the listings delisted in the report year and never relisted."""
    return reports.listing_status_by_shop(_events(spark, data_dir), lost_in=REPORT_YEAR)


def lost_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that were delisted in the report year and never relisted."""
    return reports.lost_listings(_events(spark, data_dir), REPORT_YEAR)


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest USD price for each product and shop."""
    return reports.get_latest_prices(_events(spark, data_dir))


def daily_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily USD price range for the first 60 days of the report year, including empty days."""
    return reports.daily_price_stats(
        _events(spark, data_dir), date(REPORT_YEAR, 1, 1), days=60
    )


def price_by_country_and_tier_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean USD prices for the first half of the report year by point-in-time shop country and tier."""
    date_range = date(REPORT_YEAR, 1, 1), date(REPORT_YEAR, 7, 1)
    return reports.prices_by_country_and_tier(_events(spark, data_dir), *date_range)


def monthly_category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly mean price at month-end close with the mean including late-arriving data."""
    return reports.monthly_restatement(_events(spark, data_dir), REPORT_YEAR)


def top_brands_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by observation count for each quarter of the report year."""
    return reports.quarterly_top_brands(_events(spark, data_dir), REPORT_YEAR, limit=5)


def point_in_time_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare product brands in April and July 2024, and names of shops renamed before that September, then and now."""
    events = _events(spark, data_dir)
    products = reports.compare_brands_at_dates(
        events, date(2024, 4, 1), date(2024, 7, 1)
    )
    shops = reports.shops_renamed_before(events, date(2024, 9, 1))
    return products.select(lit("product").alias("entity"), "*").union(
        shops.select(lit("shop"), "*")
    )


def gold_tier_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings each shop discovered while in the gold tier, with a grand total row."""
    counts = reports.count_discoveries_in_tier(_events(spark, data_dir), "gold")
    return counts.withColumnRenamed("listings", "gold_discovered_listings")


def late_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of observations ingested more than a day after their event time, by month and currency."""
    return reports.late_arrival_rates(_events(spark, data_dir), timedelta(hours=24))


def client_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price drops of 20% or more on each client's tracked products."""
    return clients.count_tracked_price_drops(
        _events(spark, data_dir), at_most=Decimal("0.8")
    )


def client_delivery_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness SLA compliance for tracked product prices by client and month."""
    return clients.compute_delivery_sla(
        *read_tables(spark, data_dir, "shop_events", "delivery_terms")
    )


def client_feed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each client's daily feed in batches of the contracted size and return the batch manifest."""
    feeds = ClientFeeds(spark, new_output_dir(spark, "client-feeds"))
    feeds.deliver(
        _events(spark, data_dir), read_table(spark, data_dir, "delivery_terms")
    )
    return feeds.manifest()


def client_monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed availability against its target and the penalty owed for each client and month with an outage."""
    return compute_monthly_availability(
        *read_tables(spark, data_dir, "delivery_outages", "delivery_terms")
    )


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")
