"""Key columns, sort order and validity filter shared by all price snapshot jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Each price series is keyed by product and source.
PRODUCT_SOURCE_KEY = ["product_id", "source_id"]
# Ties on the capture timestamp are broken by arrival order.
CAPTURE_ORDER = ["captured_at", "snapshot_id"]


def is_valid() -> Column:
    """Return a predicate that is true when a snapshot's price is positive and in USD, and therefore comparable."""
    return (col("currency") == "USD") & (col("price") > 0)


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(is_valid())
