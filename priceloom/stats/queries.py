"""Statistical queries that run with standard parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.pricing.snapshots import filter_valid_snapshots
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.tables import read_table
from priceloom.stats import comparisons, describe, intervals
from priceloom.stats.triage import triage_prices

CONFIDENCE = 0.95
SAMPLE_SIZES = (50, 100, 200, 400, 800)
STRATIFIERS = ("category", "currency", "source_id", "in_stock")


def price_eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the scraped prices."""
    return describe.summarize_snapshots(_read_snapshots(spark, data_dir))


def price_chart_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram, box plot statistics, daily medians and row counts for the price dashboard."""
    return describe.compute_chart_stats(_read_snapshots(spark, data_dir))


def price_normality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test raw and log-transformed prices for normality."""
    return describe.run_normality_test(_read_snapshots(spark, data_dir))


def price_parse_error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine parsing errors and return each snapshot's verdict, with a suggested price where available."""
    classified = triage_prices(
        _read_snapshots(spark, data_dir), new_output_dir(spark, "price-triage")
    )
    return classified.select(
        "snapshot_id", "verdict", "group_median", "suggested_price"
    )


def mean_price_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean valid price per category with a 95% confidence interval."""
    return intervals.compute_mean_intervals(
        filter_valid_snapshots(_read_snapshots(spark, data_dir)), CONFIDENCE
    )


def bootstrap_median_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median valid price per category with a 95% confidence interval from 2000 bootstrap resamples."""
    return intervals.bootstrap_medians(
        filter_valid_snapshots(_read_snapshots(spark, data_dir)), 2000, CONFIDENCE
    )


def confidence_width_by_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how the 95% confidence interval for a category's mean price narrows as the sample size grows."""
    valid = filter_valid_snapshots(_read_snapshots(spark, data_dir))
    return intervals.simulate_interval_widths(
        valid, SAMPLE_SIZES, repeats=100, confidence=CONFIDENCE, max_multiple=10
    )


def scrape_strategy_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether crawler variant B has a higher price extraction rate than variant A."""
    attempts = comparisons.get_extraction_attempts(
        read_table(spark, data_dir, "page_fetches")
    )
    return comparisons.two_proportion_test(attempts, "A", "B")


def discount_sales_confounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate discounts with sales within strata and identify the column that confounds the pooled correlation."""
    return comparisons.stratified_correlation(
        _read_snapshots(spark, data_dir), "discount_pct", "units_sold", STRATIFIERS
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_snapshots")
