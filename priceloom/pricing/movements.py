"""Analyses of price and stock changes between consecutive snapshots."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    try_multiply,
    try_subtract,
    when,
)

from priceloom.functions.money import ratio, rounded_ratio, to_integer_cents
from priceloom.functions.times import epoch_micros, timedelta_to_micros
from priceloom.operators.joins import join_aggregate
from priceloom.operators.ranking import latest_per_key, top_n_overall, top_n_per_group
from priceloom.operators.series import Series
from priceloom.operators.trailing import rolling_sums
from priceloom.pricing.snapshots import CAPTURE_ORDER, PRODUCT_SOURCE_KEY


def detect_price_drops(snapshots: DataFrame, above_pct: int) -> DataFrame:
    """Return snapshots priced more than ``above_pct`` percent below the product-source pair's previous price."""
    priced = snapshots.dropna(subset="price").select(
        *PRODUCT_SOURCE_KEY, *CAPTURE_ORDER, "price"
    )
    lagged = (
        Series.of(priced, PRODUCT_SOURCE_KEY, CAPTURE_ORDER)
        .with_previous(prev_price=col("price"))
        .rows
    )
    prev_price = col("prev_price")
    scaled_drop = (prev_price - col("price")) * 100
    return lagged.where(
        (prev_price > 0) & (scaled_drop > prev_price * above_pct)
    ).select(
        "snapshot_id",
        *PRODUCT_SOURCE_KEY,
        "captured_at",
        prev_price,
        "price",
        rounded_ratio(scaled_drop, prev_price, 18, 2).alias("drop_pct"),
    )


def find_largest_jumps(snapshots: DataFrame) -> DataFrame:
    """Find each product's largest increase between consecutive prices across sources, keeping the earliest on ties."""
    priced = snapshots.dropna(subset="price").select(
        "product_id", *CAPTURE_ORDER, "price"
    )
    lagged = (
        Series.of(priced, ["product_id"], CAPTURE_ORDER)
        .with_previous(prev_price=col("price"))
        .rows
    )
    increase = col("price") - col("prev_price")
    return (
        lagged.dropna(subset="prev_price")
        .groupBy("product_id")
        .agg(
            min_by("captured_at", struct(-increase, "captured_at")).alias("jump_ts"),
            F.max(increase).alias("jump_amount"),
        )
    )


def rank_daily_movers(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` offers per day and category by absolute percentage change in closing price.

    An offer is keyed by product, source and currency. Its closing price is the last positive price of the day and
    is compared with the previous closing price, regardless of the gap. The window has at most one row per offer
    and day, which bounds partition size even for hot keys.
    """
    offer_key = [*PRODUCT_SOURCE_KEY, "currency"]
    priced = snapshots.where(col("price") > 0).select(
        *offer_key,
        to_date("captured_at").alias("day"),
        *CAPTURE_ORDER,
        "category",
        "price",
    )
    price = col("price")
    prev_price = col("prev_price")
    price_changes = (
        latest_per_key(priced, [*offer_key, "day"], CAPTURE_ORDER)
        .withColumn(
            "prev_price", lag(price).over(Window.partitionBy(*offer_key).orderBy("day"))
        )
        .where(price != prev_price)
        .withColumn(
            "change_pct", rounded_ratio((price - prev_price) * 100, prev_price, 18, 2)
        )
    )
    top_movers = top_n_per_group(
        price_changes,
        ["day", "category"],
        [F.abs("change_pct").desc(), *offer_key],
        limit,
    )
    return top_movers.select(
        "day", "category", "rank", *offer_key, "prev_price", "price", "change_pct"
    )


def find_longest_stockouts(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` longest streaks of consecutive out-of-stock snapshots among all product-source pairs."""
    series = Series.of(
        snapshots.select(*PRODUCT_SOURCE_KEY, *CAPTURE_ORDER, "in_stock"),
        PRODUCT_SOURCE_KEY,
        CAPTURE_ORDER,
    )
    # Gaps and islands: the running count of in-stock snapshots is constant within a streak and differs between streaks.
    streaks = (
        series.with_running_sum(restocks=col("in_stock").cast("int"))
        .rows.where(~col("in_stock"))
        .groupBy(*PRODUCT_SOURCE_KEY, "restocks")
        .agg(
            count("*").alias("streak_snapshots"),
            F.min("captured_at").alias("streak_start"),
            F.max("captured_at").alias("streak_end"),
        )
        .drop("restocks")
    )
    return top_n_overall(
        streaks,
        [desc("streak_snapshots"), *PRODUCT_SOURCE_KEY, "streak_start", "streak_end"],
        limit,
    )


def collapse_unchanged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate consecutive snapshots with the same price, currency and stock status.

    The first snapshot of each run is kept, with the run length in ``snapshots_covered``.
    """
    tracked_cols = ["price", "currency", "in_stock"]
    has_changed = ~col("before").eqNullSafe(struct(*tracked_cols))
    runs = (
        Series.of(
            snapshots.select(*PRODUCT_SOURCE_KEY, *CAPTURE_ORDER, *tracked_cols),
            PRODUCT_SOURCE_KEY,
            CAPTURE_ORDER,
        )
        .with_previous(before=struct(*tracked_cols))
        .with_last_known(kept_id=when(has_changed, col("snapshot_id")))
        .rows.groupBy(*PRODUCT_SOURCE_KEY, "kept_id", *tracked_cols)
        .agg(
            F.min("captured_at").alias("captured_at"),
            count("*").alias("snapshots_covered"),
        )
    )
    return runs.select(
        col("kept_id").alias("snapshot_id"),
        *PRODUCT_SOURCE_KEY,
        "captured_at",
        *tracked_cols,
        "snapshots_covered",
    )


def rolling_volatility(snapshots: DataFrame, lookback: timedelta) -> DataFrame:
    """Summarize the rolling mean and standard deviation of prices for each product-source pair.

    Both are computed over the ``lookback`` window ending at each snapshot, then averaged across snapshots.
    """
    price_points = snapshots.select(
        *PRODUCT_SOURCE_KEY,
        epoch_micros(col("captured_at")).alias("at"),
        to_integer_cents(col("price")).alias("cents"),
    )
    cents = coalesce("cents", lit(0)).cast("decimal(12,0)")
    moments = {
        "n": isnotnull("cents").cast("int"),
        "sum": cents,
        "squares": cents * cents,
    }
    rolling_stats = rolling_sums(
        price_points, PRODUCT_SOURCE_KEY, "at", timedelta_to_micros(lookback), moments
    ).select(
        *PRODUCT_SOURCE_KEY,
        "weight",
        (ratio(col("sum"), col("n")) / 100).alias("mean"),
        (_sample_stddev(col("n"), col("sum"), col("squares")) / 100).alias("deviation"),
    )
    return rolling_stats.groupBy(*PRODUCT_SOURCE_KEY).agg(
        F.sum("weight").alias("snapshot_count"),
        _weighted_mean(col("mean"), col("weight")).alias("avg_rolling_mean"),
        _weighted_mean(col("deviation"), col("weight")).alias("avg_rolling_stddev"),
        F.max("deviation").alias("max_rolling_stddev"),
    )


def compute_scaling_features(snapshots: DataFrame, trailing_rows: int) -> DataFrame:
    """Scale each non-null price within its category (z-score and min-max) and add the product's rolling mean."""
    price = col("price")
    priced = snapshots.dropna(subset="price").select(
        "product_id", *CAPTURE_ORDER, "category", price.cast("double")
    )
    category_stats = priced.groupBy("category").agg(
        avg(price).alias("mean"),
        stddev_pop(price).alias("deviation"),
        F.min(price).alias("low"),
        (F.max(price) - F.min(price)).alias("width"),
    )
    series = Series.of(priced, ["product_id"], CAPTURE_ORDER).with_trailing_mean(
        "rolling_mean", price, trailing_rows
    )
    has_variance = col("width") > 0
    return join_aggregate(series.rows, category_stats, ["category"]).select(
        "snapshot_id",
        "category",
        when(has_variance, (price - col("mean")) / col("deviation")).alias("zscore"),
        when(has_variance, (price - col("low")) / col("width"))
        .otherwise(0.0)
        .alias("minmax"),
        "rolling_mean",
    )


def _sample_stddev(n: Column, sum_values: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from exact sums, so identical values give exactly 0.

    Falls back to doubles only when the 38-digit decimal precision overflows.
    """
    exact = try_subtract(
        try_multiply(n, sum_squares), try_multiply(sum_values, sum_values)
    ).cast("double")
    approximate = F.abs(n * sum_squares.cast("double") - F.pow(sum_values, 2))
    return when(n > 1, sqrt(coalesce(exact, approximate) / n / (n - 1)))


def _weighted_mean(value: Column, weight: Column) -> Column:
    return ratio(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
