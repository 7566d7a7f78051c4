"""Price history storage: the latest version of each snapshot, and a change-only history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from priceloom.pricing.movements import collapse_unchanged_snapshots
from priceloom.pricing.snapshots import CAPTURE_ORDER, PRODUCT_SOURCE_KEY
from priceloom.sources.layout import range_partition_and_sort
from priceloom.sources.stored import MergeOnReadTable, StoredTable

NATURAL_KEY = [*PRODUCT_SOURCE_KEY, "captured_at"]


class SnapshotStore:
    """Snapshots keyed by product, source and capture time. A re-scrape with a higher id replaces the stored row."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeOnReadTable(spark, f"{root}/snapshots", _keep_latest_version)
        self.report = StoredTable(spark, f"{root}/report")

    def merge(self, snapshots: DataFrame, batch_name: str) -> None:
        """Upsert a batch of snapshots. Batches may arrive in any order; an already merged batch name is skipped."""
        versions = snapshots.select(
            *NATURAL_KEY,
            col("snapshot_id").alias("version"),
            "price",
            "in_stock",
            lit(1).alias("versions_seen"),
        )
        self.table.merge(versions, batch_name)

    def write_report(self) -> DataFrame:
        """Write and return the counts of merged input rows and distinct keys."""
        counts = self.table.read().agg(
            F.sum("versions_seen").alias("raw_rows"), count("*").alias("keys")
        )
        return self.report.replace(counts.fillna(0))


class PriceHistory:
    """Change-only price history, sorted so that a single-product lookup reads few row groups."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, f"{root}/history")
        self.report = StoredTable(spark, f"{root}/report")

    def rebuild(self, snapshots: DataFrame) -> DataFrame:
        """Overwrite the history, record row counts before and after collapsing, and return the stored history."""
        history = self.table.replace(
            range_partition_and_sort(
                collapse_unchanged_snapshots(snapshots), "product_id", *CAPTURE_ORDER
            )
        )
        row_counts = history.agg(
            F.sum("snapshots_covered").alias("rows_before"),
            count("*").alias("rows_after"),
        )
        self.report.replace(row_counts.fillna(0))
        return history

    def of_product(self, product_id: int) -> DataFrame:
        return (
            self.table.read()
            .where(col("product_id") == product_id)
            .orderBy(*CAPTURE_ORDER)
        )


def _keep_latest_version(rows: DataFrame) -> DataFrame:
    latest = max_by(struct("version", "price", "in_stock"), "version")
    merged = rows.groupBy(*NATURAL_KEY).agg(
        latest.alias("newest"), F.sum("versions_seen").alias("versions_seen")
    )
    return merged.select(*NATURAL_KEY, "newest.*", "versions_seen")
