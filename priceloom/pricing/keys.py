"""Key profiling for snapshots: skew in candidate keys, and mergeable distinct-count sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from priceloom.functions.money import total
from priceloom.functions.times import month_key, week_start
from priceloom.operators.ranking import top_n_per_group
from priceloom.sources.scratch import stage

CANDIDATE_KEYS = ["product_id", "source_id", "category", "month"]
# Partitioning by a key whose cardinality reaches this multiple of the month count would create too many small files.
TOO_MANY_PARTITIONS_FACTOR = 20
# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def most_frequent_key_values(snapshots: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent values of each candidate key with exact totals, in a single scan."""
    key_name = coalesce(*(when(grouping(key) == 0, key) for key in CANDIDATE_KEYS))
    value_stats = stage(
        snapshots.withColumn("month", month_key(col("captured_at")))
        .groupingSets([[key] for key in CANDIDATE_KEYS], *CANDIDATE_KEYS)
        .agg(
            key_name.alias("key_name"),
            count("*").alias("row_count"),
            total("price").alias("price_sum"),
            F.max("price").alias("max_price"),
        )
    )
    key_stats = value_stats.groupBy("key_name").agg(
        count("*").alias("distinct_values"), F.sum("row_count").alias("rows")
    )
    month_count = value_stats.where(col("key_name") == "month").agg(count("*")).scalar()
    row_share = col("row_count") / col("rows")
    top_values = top_n_per_group(
        value_stats, ["key_name"], [desc("row_count"), *CANDIDATE_KEYS], limit
    )
    return top_values.join(key_stats, "key_name").select(
        "key_name",
        "rank",
        coalesce(*(col(key).cast("string") for key in CANDIDATE_KEYS)).alias(
            "key_value"
        ),
        "row_count",
        row_share.alias("row_share"),
        "price_sum",
        "max_price",
        "distinct_values",
        (row_share * col("distinct_values")).alias("skew_ratio"),
        (col("distinct_values") >= month_count * TOO_MANY_PARTITIONS_FACTOR).alias(
            "too_many_partitions"
        ),
    )


def build_weekly_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of products and product-source pairs for each ISO week."""
    return snapshots.groupBy(week_start(col("captured_at")).alias("week_start")).agg(
        count("*").alias("snapshot_count"),
        hll_sketch_agg("product_id", SKETCH_PRECISION).alias("products"),
        hll_sketch_agg(xxhash64("product_id", "source_id"), SKETCH_PRECISION).alias(
            "pairs"
        ),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and overall distinct counts from sketches alone. The overall row has a null ``week_start``."""
    overall = sketches.agg(
        coalesce(F.sum("snapshot_count"), lit(0)).alias("snapshot_count"),
        hll_union_agg("products").alias("products"),
        hll_union_agg("pairs").alias("pairs"),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "week_start",
        "snapshot_count",
        hll_sketch_estimate("products").alias("approx_products"),
        hll_sketch_estimate("pairs").alias("approx_pairs"),
    )
