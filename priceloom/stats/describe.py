"""Descriptive statistics and normality tests for scraped prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    cbrt,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    floor,
    inline,
    kurtosis,
    lit,
    log10,
    log1p,
    min_by,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from priceloom.functions.distributions import flush_to_zero
from priceloom.functions.money import ratio
from priceloom.functions.rules import is_true
from priceloom.operators.joins import union_all
from priceloom.operators.quantiles import Distribution
from priceloom.pricing.snapshots import filter_valid_snapshots
from priceloom.sources.scratch import stage

BOX_PLOT_QUANTILES = {"min": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1}
BINS_PER_DECADE = 4
MIN_PRICES_FOR_NORMALITY = 20
# Log prices count as more normal only if their absolute skewness is below this fraction of the raw value.
SKEWNESS_SHRINK = 0.2


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row with row and distinct counts, mean and median valid price, null price rate and busiest day."""
    group_counts = stage(
        snapshots.groupBy(
            to_date("captured_at").alias("day"), "source_id", "category"
        ).agg(
            count("*").alias("snapshots"),
            count_if(col("price").isNull()).alias("unpriced"),
        )
    )
    daily_counts = group_counts.groupBy("day").agg(
        F.sum("snapshots").alias("snapshots")
    )
    prices = Distribution(filter_valid_snapshots(snapshots), [], "price")
    valid_count = coalesce(F.sum("occurrences"), lit(0))
    metrics = {
        "n_obs": group_counts.agg(coalesce(F.sum("snapshots"), lit(0))),
        "n_products": snapshots.agg(count_distinct("product_id")),
        "n_sources": group_counts.agg(count_distinct("source_id")),
        "n_categories": group_counts.agg(count_distinct("category")),
        "n_valid": prices.counts.agg(valid_count),
        "valid_price_median": prices.quantiles({"median": 0.5}).select(
            col("median").cast("double")
        ),
        "valid_price_mean": prices.counts.agg(
            ratio(F.sum(col("price") * col("occurrences")), valid_count)
        ),
        "null_price_rate": group_counts.agg(
            ratio(F.sum("unpriced"), F.sum("snapshots"))
        ),
        "busiest_day": daily_counts.agg(
            min_by("day", struct(-col("snapshots"), "day"))
        ),
    }
    return snapshots.sparkSession.range(1).select(
        *(metric.scalar().alias(name) for name, metric in metrics.items())
    )


def compute_chart_stats(snapshots: DataFrame) -> DataFrame:
    """Compute the price dashboard metrics in long format: ``panel``, ``label``, ``stat`` and ``value``."""

    def explode_panels(df: DataFrame, *cols: str, **labels: Column) -> DataFrame:
        panels = (
            struct(lit(panel).alias("panel"), v.cast("string").alias("label"))
            for panel, v in labels.items()
        )
        return df.select(inline(array(*panels)), *cols)

    def count_by_label(df: DataFrame, count_expr: Column) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            lit("count").alias("stat"), count_expr.cast("double").alias("value")
        )

    group_cols = ["panel", "label"]
    valid = explode_panels(
        filter_valid_snapshots(snapshots),
        "price",
        box=col("category"),
        daily=to_date("captured_at"),
    )
    prices = Distribution(valid, group_cols, "price")
    quantiles = (
        prices.quantiles(BOX_PLOT_QUANTILES)
        .unpivot(
            group_cols,
            [col(stat).cast("double").alias(stat) for stat in BOX_PLOT_QUANTILES],
            "stat",
            "value",
        )
        .where((col("panel") == "box") | (col("stat") == "median"))
    )
    price_bin = floor(BINS_PER_DECADE * log10("price"))
    bins = explode_panels(
        prices.counts.where(col("panel") == "box"), "occurrences", histogram=price_bin
    )
    volumes = explode_panels(
        snapshots, source=col("source_id"), category=col("category")
    )
    return union_all(
        [
            count_by_label(bins, F.sum("occurrences")),
            quantiles,
            count_by_label(volumes, count("*")),
        ]
    )


def run_normality_test(snapshots: DataFrame) -> DataFrame:
    """Run the D'Agostino-Pearson test on raw and log-transformed valid prices in a single pass."""
    price = col("price").cast("double")
    is_testable = (count("*") >= MIN_PRICES_FOR_NORMALITY) & (
        F.min(price) < F.max(price)
    )
    scales = {"raw": price, "log": F.log(price)}
    moments_df = filter_valid_snapshots(snapshots).agg(
        count("*").alias("n"),
        *(
            when(
                is_testable,
                struct(F.skewness(v).alias("skewness"), kurtosis(v).alias("excess")),
            ).alias(scale)
            for scale, v in scales.items()
        ),
    )

    def build_test_result(scale: str) -> Column:
        n, stats = col("n").cast("double"), col(scale)
        k2 = when(
            stats.isNotNull(),
            _skewness_z(stats["skewness"], n) ** 2
            + _kurtosis_z(stats["excess"], n) ** 2,
        )
        return struct(
            lit(scale).alias("price_scale"),
            "n",
            stats["skewness"].alias("skewness"),
            stats["excess"].alias("excess_kurtosis"),
            k2.alias("k2"),
            flush_to_zero(exp(-k2 / 2)).alias("p_value"),
        )

    raw, log = col("raw"), col("log")
    is_better = (F.abs(log["skewness"]) < SKEWNESS_SHRINK * F.abs(raw["skewness"])) & (
        log["p_value"] >= raw["p_value"]
    )
    results = moments_df.select(
        *(build_test_result(scale).alias(scale) for scale in scales)
    )
    return results.select(
        inline(array(raw, log)), is_true(is_better).alias("log_is_more_normal")
    )


def _skewness_z(skewness: Column, n: Column) -> Column:
    """Compute the skewness z-score (D'Agostino, 1970), rearranged to avoid catastrophic cancellation for large n."""
    y = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess / (sqrt(4 + 2 * excess) + 2)
    return asinh(y * sqrt(w2_minus_1 / 2)) / sqrt(log1p(w2_minus_1) / 2)


def _kurtosis_z(excess_kurtosis: Column, n: Column) -> Column:
    """Compute the kurtosis z-score (Anscombe and Glynn, 1983)."""
    x = (excess_kurtosis + 6 / (n + 1)) / sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / skew**2))
    return (
        1 - 2 / (9 * a) - cbrt(try_divide(1 - 2 / a, 1 + x * sqrt(2 / (a - 4))))
    ) / sqrt(2 / (9 * a))
