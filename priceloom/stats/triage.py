"""Detect and quarantine price parsing errors without discarding true outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from priceloom.functions.money import AMOUNT_TYPE, PRICE_TYPE
from priceloom.operators.joins import join_aggregate, union_all
from priceloom.operators.quantiles import Distribution
from priceloom.sources.stored import replace_tables

PEER_GROUP = ["category", "currency"]
# Above this multiple of the median, price / 100 is closer to the median (by ratio) than the price itself.
SUSPICIOUS_MULTIPLE = 10


def classify_prices(snapshots: DataFrame) -> DataFrame:
    """Classify prices as ``impossible``, ``missing_decimal`` (an integer far above the group median) or ``kept``."""
    price, median = col("price"), col("median")
    medians = Distribution(snapshots.where(price > 0), PEER_GROUP, "price").quantiles(
        {"median": 0.5}
    )
    # The median is a multiple of half a cent, so the threshold is exact in cents.
    thresholds = medians.select(
        *PEER_GROUP,
        median.cast("double").alias("group_median"),
        (median * SUSPICIOUS_MULTIPLE).cast(AMOUNT_TYPE).alias("limit"),
    )
    is_missing_decimal = (price > col("limit")) & (price % 1 == 0)
    verdict = (
        when(price.isNull() | (price <= 0), "impossible")
        .when(is_missing_decimal, "missing_decimal")
        .otherwise("kept")
    )
    return join_aggregate(snapshots, thresholds, PEER_GROUP).select(
        *snapshots.columns,
        verdict.alias("verdict"),
        "group_median",
        when(is_missing_decimal, price / 100).cast(PRICE_TYPE).alias("suggested_price"),
    )


def triage_prices(snapshots: DataFrame, root: str) -> DataFrame:
    """Write each snapshot to the ``kept`` or ``quarantined`` table under ``root`` and return the union of both."""
    classified = classify_prices(snapshots)
    is_kept = col("verdict") == "kept"
    tables = replace_tables(
        root,
        {"kept": classified.where(is_kept), "quarantined": classified.where(~is_kept)},
    )
    return union_all(tables.values())
