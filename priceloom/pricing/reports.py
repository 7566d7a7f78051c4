"""Periodic reports on price levels and scrape coverage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    raise_error,
    when,
)

from priceloom.catalog.tree import resolve_category_groups, resolve_category_roots
from priceloom.functions.money import (
    AMOUNT_TYPE,
    ratio,
    rounded_mean,
    rounded_ratio,
    share,
    total,
)
from priceloom.functions.times import month_start, week_start, in_time_range
from priceloom.operators.quantiles import Distribution
from priceloom.operators.ranking import latest_per_key, top_n_per_group
from priceloom.pricing.currency import with_usd_price
from priceloom.pricing.snapshots import CAPTURE_ORDER, PRODUCT_SOURCE_KEY
from priceloom.sources.scratch import stage


def monthly_pricing(
    snapshots: DataFrame, products: DataFrame, categories: DataFrame, rates: DataFrame
) -> DataFrame:
    """Report coverage, in-stock share, exact median USD price and its percentage change per month and root category.

    Snapshots are scanned once and pre-aggregated by product and price before the catalog join. The report fails
    if currency conversion changes the row count, for example because of a duplicate exchange rate.
    """
    group_cols = ["month", "root_name"]
    month = month_start(col("captured_at")).alias("month")
    product_roots = products.select("product_id", "category_id").join(
        resolve_category_roots(categories), "category_id"
    )
    price_counts = stage(
        with_usd_price(snapshots, rates)
        .groupBy(month, "product_id", "price_usd")
        .agg(count("*").alias("snapshots"), count_if("in_stock").alias("in_stock"))
        .join(product_roots, "product_id", "left")
    )
    row_counts_match = (
        price_counts.agg(F.sum("snapshots")).scalar()
        == snapshots.agg(count("*")).scalar()
    )
    categorized = price_counts.where(col("category_id").isNotNull())
    coverage = categorized.groupBy(*group_cols).agg(
        count_distinct("product_id").alias("distinct_products"),
        F.sum("snapshots").alias("snapshot_count"),
        share(F.sum("in_stock"), F.sum("snapshots")).alias("in_stock_share"),
    )
    row_count_error = raise_error(lit("currency conversion lost or doubled snapshots"))
    median = col("median").cast(AMOUNT_TYPE)
    prev_median = lag(median).over(Window.partitionBy("root_name").orderBy("month"))
    medians = Distribution(
        categorized, group_cols, "price_usd", weight="snapshots"
    ).quantiles({"median": 0.5})
    return coverage.join(medians, group_cols, "left").select(
        *group_cols,
        "distinct_products",
        when(row_counts_match, col("snapshot_count"))
        .otherwise(row_count_error)
        .alias("snapshot_count"),
        median.alias("median_price_usd"),
        rounded_ratio((median - prev_median) * 100, prev_median, 18, 2).alias(
            "mom_median_change_pct"
        ),
        "in_stock_share",
    )


def filter_usd_snapshots(
    snapshots: DataFrame, sources: DataFrame, start: date, end: date
) -> DataFrame:
    """Return snapshots of USD sources captured from ``start`` up to ``end``, with the source's ``tier``."""
    usd_sources = sources.where(col("currency") == "USD").select("source_id", "tier")
    return snapshots.where(in_time_range(col("captured_at"), start, end)).join(
        usd_sources, "source_id"
    )


def price_spread(
    tiered_snapshots: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute coverage and price range per root category and source tier."""
    pair_stats = tiered_snapshots.groupBy(*PRODUCT_SOURCE_KEY, "tier").agg(
        count("*").alias("snapshots"),
        count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return (
        pair_stats.join(products.select("product_id", "category_id"), "product_id")
        .join(resolve_category_roots(categories), "category_id")
        .groupBy(col("root_name").alias("root_category"), "tier")
        .agg(
            count_distinct("product_id").alias("distinct_products"),
            count_distinct("source_id").alias("distinct_sources"),
            F.sum("snapshots").alias("snapshot_count"),
            F.min("min_price").alias("min_price"),
            rounded_ratio(F.sum("price_sum"), F.sum("prices"), 12, 2).alias(
                "avg_price"
            ),
            F.max("max_price").alias("max_price"),
        )
    )


def top_products_by_price(
    snapshots: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    level: int,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` products by maximum scraped price under each category at ``level``."""
    max_prices = (
        snapshots.dropna(subset="price")
        .groupBy("product_id")
        .agg(F.max("price").alias("max_price"))
    )
    categorized = max_prices.join(
        products.select("product_id", "category_id", "title"), "product_id"
    ).join(resolve_category_groups(categories, level), "category_id")
    return top_n_per_group(
        categorized, ["group_id"], [desc("max_price"), "product_id"], limit
    ).select(
        col("group_id").alias("category_id"),
        col("group_name").alias("category_name"),
        "rank",
        "product_id",
        col("title").alias("product_name"),
        "max_price",
    )


def usd_totals(snapshots: DataFrame, sources: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum prices in USD per month and source tier, and count the snapshots that could not be converted."""
    return (
        with_usd_price(snapshots, rates)
        .join(sources.select("source_id", "tier"), "source_id", "left")
        .groupBy(month_start(col("captured_at")).alias("month"), "tier")
        .agg(
            count("*").alias("snapshot_count"),
            count_if(col("price_usd").isNull()).alias("unconverted_count"),
            total("price_usd").alias("usd_revenue"),
        )
    )


def weekly_trend(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute scrape volume, exact coverage and the mean of prices quoted in USD, per ISO week and source tier."""
    usd_price = when(col("currency") == "USD", col("price"))
    pair_stats = snapshots.groupBy(
        week_start(col("captured_at")).alias("week_start"), *PRODUCT_SOURCE_KEY
    ).agg(
        count("*").alias("snapshots"),
        F.sum(usd_price).alias("usd_sum"),
        count(usd_price).alias("usd_prices"),
    )
    return (
        pair_stats.join(sources.select("source_id", "tier"), "source_id")
        .groupBy("week_start", "tier")
        .agg(
            F.sum("snapshots").alias("snapshot_count"),
            count_distinct("product_id").alias("distinct_products"),
            count("*").alias("distinct_product_source_pairs"),
            rounded_ratio(F.sum("usd_sum"), F.sum("usd_prices"), 12, 2).alias(
                "avg_price_usd"
            ),
        )
    )


def summarize_current_prices(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute mean price and in-stock share per source tier and currency.

    Only the latest snapshot of each product-source pair is used.
    """
    latest = latest_per_key(
        snapshots.select(*PRODUCT_SOURCE_KEY, *CAPTURE_ORDER, "price", "in_stock"),
        PRODUCT_SOURCE_KEY,
        CAPTURE_ORDER,
    )
    return (
        latest.join(sources, "source_id")
        .groupBy("tier", "currency")
        .agg(
            count("*").alias("pair_count"),
            rounded_mean("price", 12, 2).alias("avg_latest_price"),
            share(count_if("in_stock"), count("*")).alias("in_stock_share"),
        )
    )


def get_latest_prices(snapshots: DataFrame) -> DataFrame:
    """Return each product's latest snapshot with a non-null price."""
    priced = snapshots.where(col("price").isNotNull()).select(
        *PRODUCT_SOURCE_KEY, *CAPTURE_ORDER, "price", "currency"
    )
    return latest_per_key(priced, ["product_id"], CAPTURE_ORDER).drop("snapshot_id")


def build_price_cube(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Build a cube of counts and mean prices by category, region and tier, with the grouping ID in ``total_level``.

    Snapshots are pre-aggregated to one row per category and source before the cube expands each row eightfold.
    """
    in_stock_price = when(col("in_stock"), col("price"))
    source_stats = snapshots.groupBy("category", "source_id").agg(
        count("*").alias("snapshots"),
        count_if("in_stock").alias("stocked"),
        F.sum("price").alias("price_sum"),
        count("price").alias("prices"),
        F.sum(in_stock_price).alias("stocked_sum"),
        count(in_stock_price).alias("stocked_prices"),
    )
    cube = (
        source_stats.join(
            sources.select("source_id", "region", "tier"), "source_id", "left"
        )
        .cube("category", "region", "tier")
        .agg(
            F.sum("snapshots").alias("snapshot_count"),
            F.sum("stocked").alias("in_stock_count"),
            total("price_sum").alias("price_sum"),
            ratio(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
            ratio(F.sum("stocked_sum"), F.sum("stocked_prices")).alias(
                "in_stock_avg_price"
            ),
            grouping_id().cast("int").alias("total_level"),
        )
    )
    return cube.select("total_level", *cube.columns[:-1])
