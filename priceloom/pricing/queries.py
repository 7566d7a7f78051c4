"""Entry points that run the pricing jobs with standard parameters on the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.operators.batches import split_into_batches
from priceloom.pricing import keys, movements, reports
from priceloom.pricing.snapshots import filter_valid_snapshots
from priceloom.pricing.storage import PriceHistory, SnapshotStore
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table, read_tables

REPORT_MONTH = (date(2025, 6, 1), date(2025, 7, 1))


def monthly_pricing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median USD price, its month-over-month change, coverage and in-stock share per month and root category."""
    tables = read_tables(
        spark, data_dir, "price_snapshots", "products", "categories", "exchange_rates"
    )
    return reports.monthly_pricing(*tables)


def category_tier_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price range and coverage per root category and source tier, for USD sources in the report month."""
    return reports.price_spread(
        _read_report_month(spark, data_dir),
        *read_tables(spark, data_dir, "products", "categories"),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced products per level-2 category, for USD sources in the report month."""
    products, categories = read_tables(spark, data_dir, "products", "categories")
    return reports.top_products_by_price(
        _read_report_month(spark, data_dir), products, categories, level=2, limit=3
    )


def usd_revenue_by_month_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all scraped prices to USD at the daily rate and sum them per month and source tier."""
    return reports.usd_totals(
        *read_tables(
            spark, data_dir, "price_snapshots", "scrape_sources", "exchange_rates"
        )
    )


def weekly_tier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scrape volume, coverage and mean USD price per week and source tier."""
    return reports.weekly_trend(
        *read_tables(spark, data_dir, "price_snapshots", "scrape_sources")
    )


def latest_snapshot_by_tier_and_currency(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Summarize current prices and stock from the latest snapshot of each product-source pair."""
    return reports.summarize_current_prices(
        *read_tables(spark, data_dir, "price_snapshots", "scrape_sources")
    )


def last_known_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null price of each product across all sources."""
    return reports.get_latest_prices(read_table(spark, data_dir, "price_snapshots"))


def category_region_price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics by category, region and tier, with all subtotals."""
    return reports.build_price_cube(
        *read_tables(spark, data_dir, "price_snapshots", "scrape_sources")
    )


def price_drop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price drops of more than 70% between consecutive snapshots, which suggest a sale or a scraping error."""
    return movements.detect_price_drops(
        read_table(spark, data_dir, "price_snapshots"), above_pct=70
    )


def largest_price_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's largest increase between consecutive USD prices."""
    return movements.find_largest_jumps(
        read_table(spark, data_dir, "price_snapshots").where(col("currency") == "USD")
    )


def daily_category_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten offers with the largest percentage price change per day and category."""
    return movements.rank_daily_movers(
        read_table(spark, data_dir, "price_snapshots"), limit=10
    )


def out_of_stock_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 longest streaks of out-of-stock snapshots."""
    return movements.find_longest_stockouts(
        read_table(spark, data_dir, "price_snapshots"), limit=25
    )


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day rolling price volatility for each product-source pair."""
    return movements.rolling_volatility(
        read_table(spark, data_dir, "price_snapshots"), timedelta(days=30)
    )


def price_scaling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize and min-max scale valid prices within their category, and add a 30-snapshot rolling mean."""
    return movements.compute_scaling_features(
        filter_valid_snapshots(read_table(spark, data_dir, "price_snapshots")),
        trailing_rows=30,
    )


def change_only_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored price history, dropping consecutive duplicate snapshots."""
    history = PriceHistory(spark, new_output_dir(spark, "price-history"))
    return history.rebuild(read_table(spark, data_dir, "price_snapshots"))


def snapshot_replace_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into a store in three batches and return the latest version of each scrape."""
    store = SnapshotStore(spark, new_output_dir(spark, "snapshot-store"))
    for index, batch in enumerate(
        split_into_batches(
            read_table(spark, data_dir, "price_snapshots"), "snapshot_id", 3
        )
    ):
        store.merge(batch, f"batch-{index}")
    store.write_report()
    return store.table.read()


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most frequent values of each candidate key, to help choose join and partition columns."""
    return keys.most_frequent_key_values(
        read_table(spark, data_dir, "price_snapshots"), limit=10
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and product-source pairs per week and overall, from stored sketches."""
    sketch_table = StoredTable(spark, new_output_dir(spark, "coverage-sketches"))
    sketches = sketch_table.replace(
        keys.build_weekly_sketches(read_table(spark, data_dir, "price_snapshots"))
    )
    return keys.estimate_coverage(sketches)


def _read_report_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_usd_snapshots(
        *read_tables(spark, data_dir, "price_snapshots", "scrape_sources"),
        *REPORT_MONTH,
    )
