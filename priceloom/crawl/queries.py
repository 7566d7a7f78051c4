"""Entry points that run the crawl jobs with default parameters on the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.crawl import listings, planning, quality
from priceloom.crawl.changes import FingerprintIndex
from priceloom.crawl.extraction import FIELD_SELECTORS, with_page_fields
from priceloom.crawl.fetches import (
    PRODUCT_DAY_KEY,
    compute_catalog_coverage,
    compute_fetch_metrics,
    filter_successful_fetches,
    find_unknown_products,
)
from priceloom.crawl.frontier import evaluate_url_bloom_filter
from priceloom.crawl.policies import (
    RateAndQuotaLimiter,
    TtlDedupFilter,
    SlidingLogLimiter,
    replay_fetches,
)
from priceloom.operators.batches import collect_distinct_dates
from priceloom.sources.formats import JSON_LINES
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table

COMPLETENESS_THRESHOLDS = {"price": 0.9, "title": 0.9}
REFRESH_TIERS = (
    planning.RefreshTier("hot", timedelta(minutes=15), above=0.95),
    planning.RefreshTier("warm", timedelta(hours=4), above=0.6),
    planning.RefreshTier("cold", timedelta(days=1)),
)
# When demand exceeds the budget, a major source is entitled to four times as many requests as a long-tail source.
SOURCE_TIER_WEIGHTS = {1: 4, 2: 2, 3: 1}


def page_field_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product fields from every successfully fetched HTML page."""
    pages = with_page_fields(
        filter_successful_fetches(_read_fetch_bodies(spark, data_dir), "html")
    )
    return pages.select("fetch_id", "product_id", *FIELD_SELECTORS)


def crawl_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store each day's product records, and return them with their quarantine reason, if any."""
    run = quality.CrawlRun(spark, new_output_dir(spark, "crawl"))
    run.process(_read_fetch_bodies(spark, data_dir), _list_crawl_days(spark, data_dir))
    return run.records().select(
        *PRODUCT_DAY_KEY,
        "title",
        "price",
        "currency",
        "review_count",
        "reason",
        "rendered",
        "rating",
        "carrier"
    )


def product_record_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split API records into clean and quarantined, and return their failure reasons, price and shipping terms."""
    results = quality.validate_api_records(
        _read_fetch_bodies(spark, data_dir), new_output_dir(spark, "record-gate")
    )
    return results.select(
        "fetch_id",
        "is_clean",
        "reasons",
        "price",
        "shipping_free",
        "shipping_eta_days",
        "shipping_carrier",
    )


def product_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as new, removed, changed or unchanged since the previous crawl."""
    days = _list_crawl_days(spark, data_dir)
    fingerprints = FingerprintIndex(spark, new_output_dir(spark, "fingerprints"))
    fingerprints.index(_read_fetch_bodies(spark, data_dir), days)
    return fingerprints.changes(days)


def field_completeness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily field completeness, with an alert when price or title completeness falls below 90%."""
    return quality.compute_field_completeness(
        _read_fetch_bodies(spark, data_dir), COMPLETENESS_THRESHOLDS
    )


def page_layout_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily extraction completeness per page layout and field, with an alert below 90%."""
    return quality.compute_layout_completeness(
        _read_fetch_bodies(spark, data_dir), threshold=0.9
    )


def render_budget_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily cost of three rendering policies and flag those that reach 98% completeness."""
    return quality.compare_render_policies(
        _read_fetch_bodies(spark, data_dir), target=0.98
    )


def crawl_fetch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page counts, error counts and a latency histogram per day and page kind."""
    return compute_fetch_metrics(_read_fetches(spark, data_dir))


def crawl_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily catalog coverage and count crawled product IDs missing from the catalog."""
    return compute_catalog_coverage(
        _read_fetches(spark, data_dir), read_table(spark, data_dir, "products")
    )


def crawl_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crawled product IDs missing from the catalog."""
    return find_unknown_products(
        _read_fetches(spark, data_dir), read_table(spark, data_dir, "products")
    )


def recrawl_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the next fetch per product and source, with shorter intervals for higher change rates."""
    return planning.build_refresh_schedule(
        read_table(spark, data_dir, "price_snapshots"), REFRESH_TIERS
    )


def crawl_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's daily requests, retry amplification, bytes and peak load to size workers and proxies."""
    return planning.compute_load_profile(_read_fetches(spark, data_dir))


def crawl_budget_fair_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each source its tier-weighted fair share of 80% of the daily request volume."""
    sources = read_table(spark, data_dir, "scrape_sources")
    return planning.allocate_source_budgets(
        _read_fetches(spark, data_dir), sources, 0.8, SOURCE_TIER_WEIGHTS
    )


def rate_limit_and_quota_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a per-source burst limit of 10 requests per 2 seconds and a quota of 15 per 20 seconds."""
    policy = RateAndQuotaLimiter(10, timedelta(seconds=2), 15, timedelta(seconds=20))
    return replay_fetches(_read_fetches(spark, data_dir), "source_id", policy)


def sliding_log_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a per-source rate limit of three requests in any one-second sliding window."""
    return replay_fetches(
        _read_fetches(spark, data_dir),
        "source_id",
        SlidingLogLimiter(3, timedelta(seconds=1)),
    )


def url_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first fetch of each URL, and the duplicates that a filter with a 24-hour TTL would detect."""
    return replay_fetches(
        _read_fetches(spark, data_dir), "url", TtlDedupFilter(timedelta(hours=24))
    ).drop("url")


def bloom_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a Bloom filter with a 1% false positive rate against exact URL deduplication for each fetch."""
    return evaluate_url_bloom_filter(
        _read_fetches(spark, data_dir),
        new_output_dir(spark, "url-filter"),
        error_rate=0.01,
    )


def listing_category_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing entries by category and source tier."""
    return listings.summarize_category_tiers(
        _read_fetches(spark, data_dir), read_table(spark, data_dir, "scrape_sources")
    )


def listing_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing page and write the result as JSON Lines."""
    table = StoredTable(
        spark, new_output_dir(spark, "page-summaries"), file_format=JSON_LINES
    )
    return table.replace(listings.page_summaries(_read_fetches(spark, data_dir)))


def listing_price_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's displayed list price into an exact amount, a currency and a canonical string."""
    parsed = listings.with_parsed_price(
        listings.entries(_read_fetch_bodies(spark, data_dir))
    )
    return parsed.select("fetch_id", "position", "amount", "currency", "canonical")


def listing_record_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing entry's normalized fields or its rejection reason."""
    records = listings.normalize_listings(
        listings.entries(_read_fetches(spark, data_dir))
    )
    return records.select(
        "fetch_id", "position", "reason", "sku", "title", "url", "in_stock", "quantity"
    )


def listing_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert listing entries one crawl day at a time and return the resulting serving catalog."""
    fetches = _read_fetches(spark, data_dir)
    catalog = listings.ServingCatalog(spark, new_output_dir(spark, "serving-catalog"))
    for days in [[day] for day in _list_crawl_days(spark, data_dir)] or [[]]:
        catalog.load(fetches, days)
    return catalog.read()


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def _read_fetch_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def _list_crawl_days(spark: SparkSession, data_dir: str) -> list[date]:
    return collect_distinct_dates(_read_fetches(spark, data_dir), col("fetched_at"))
