"""Maintenance of a snapshot lake partitioned by capture month: loads, history, compaction, publishing and retention."""

import math
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    dayofmonth,
    lit,
    pmod,
)

from priceloom.functions.money import total
from priceloom.functions.times import moment, month_key, subtract_months
from priceloom.sources.formats import MAX_ROWS_PER_FILE, PARQUET
from priceloom.sources.layout import rebalance_by_partition, summarize_data_files
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_DAYS_PER_MONTH = 31


def with_month_partition(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.withColumn("month", month_key(col("captured_at")))


def filter_by_capture_date(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows captured between ``start`` and ``end`` inclusive, pruning month partitions if present."""
    if "month" in df.columns:
        df = df.where(col("month").between(f"{start:%Y-%m}", f"{end:%Y-%m}"))
    return df.where(col("captured_at").between(moment(start), moment(end)))


class SnapshotLake:
    """A snapshot table whose writes are staged and swapped in, so an interrupted job cannot lose or duplicate rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = StoredTable(spark, root, "month")

    def append(self, snapshots_df: DataFrame, batch: str | None = None) -> None:
        """Append snapshots, skipping the write if ``batch`` has already been loaded."""
        self.table.append(
            rebalance_by_partition(with_month_partition(snapshots_df), "month"), batch
        )

    def append_by_day(self, snapshots_df: DataFrame) -> None:
        """Append snapshots with separate files per capture date, reproducing the layout of daily writes.

        Each day of the month gets a dedicated set of tasks, sized by its row count.
        """
        day = dayofmonth("captured_at")
        rows_per_day = dict(snapshots_df.groupBy(day).count().collect())
        task_counts = [
            math.ceil(rows_per_day.get(n, 0) / MAX_ROWS_PER_FILE)
            for n in range(MAX_DAYS_PER_MONTH + 1)
        ]
        partition_id = lit([0, *accumulate(task_counts)])[day] + pmod(
            F.hash("snapshot_id"), lit(task_counts)[day]
        )
        self.table.append(
            with_month_partition(snapshots_df).repartitionById(
                max(sum(task_counts), 1), partition_id
            )
        )

    def files(self) -> DataFrame:
        """Return the current file count (``files``) and total size (``bytes``) of each month partition."""
        return summarize_data_files(
            self.spark, [self.table.root] if self.table.exists() else [], "month"
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact the month partitions whose file count can be at least halved, and return those months."""
        target_file_counts = {
            stats.month: target_count
            for stats in self.files().collect()
            if 2 * (target_count := math.ceil(stats.bytes / target_file_bytes))
            <= stats.files
        }
        if target_file_counts:
            file_count_map = create_map(
                *(lit(value) for entry in target_file_counts.items() for value in entry)
            )
            file_bucket = pmod(F.hash("snapshot_id"), file_count_map[col("month")])
            df = self.table.read(target_file_counts)
            self.table.replace_partitions(
                df.repartition(sum(target_file_counts.values()), "month", file_bucket),
                target_file_counts,
                rebalance=False,
            )
        return sorted(target_file_counts)

    def publish(self, target_dir: str) -> DataFrame:
        """Copy the current rows to a new plain Parquet directory, preserving partitioning without a shuffle.

        Returns monthly totals, file counts and sizes, computed from the copy.
        """
        stored_df = self.table.read()
        PARQUET.write(stored_df, target_dir, "month")
        return (
            PARQUET.read(self.spark, target_dir, stored_df.schema)
            .groupBy("month")
            .agg(
                count("*").alias("row_count"),
                count_distinct("snapshot_id").alias("distinct_snapshots"),
                total("price").alias("price_sum"),
            )
            .join(summarize_data_files(self.spark, [target_dir], "month"), "month")
        )

    def newest(self) -> datetime | None:
        """Return the latest capture timestamp, reading only the latest month partition."""
        latest_month_df = self.table.read(self.table.partitions()[-1:])
        return latest_month_df.agg(F.max("captured_at")).first()[0]

    def expire(self, now: datetime, keep_months: int) -> None:
        """Delete rows older than ``keep_months``. Only the partition containing the cutoff is read or rewritten."""
        cutoff = subtract_months(now, keep_months)
        affected_months = [
            month for month in self.table.partitions() if month <= f"{cutoff:%Y-%m}"
        ]
        affected_df = self.table.read(affected_months)
        if not affected_df.where(col("captured_at") < moment(cutoff)).isEmpty():
            self.table.replace_partitions(
                filter_by_capture_date(affected_df, cutoff, datetime.max),
                affected_months,
            )


def expire_with_report(
    lake: SnapshotLake, now: datetime, keep_months: int, recent: timedelta
) -> DataFrame:
    """Expire old snapshots and return a per-month retention report.

    The report contains row counts before and after expiry, the oldest retained timestamp, and the number of rows
    captured within ``recent`` of ``now``.
    """
    before_df = stage(
        lake.table.read().groupBy("month").agg(count("*").alias("rows_before"))
    )
    lake.expire(now, keep_months)
    lake_df = lake.table.read()
    after_df = lake_df.groupBy("month").agg(
        count("*").alias("rows_after"), F.min("captured_at").alias("oldest_kept")
    )
    recent_df = (
        filter_by_capture_date(lake_df, now - recent, now)
        .groupBy("month")
        .agg(count("*").alias("recent_rows"))
    )
    return (
        before_df.join(after_df, "month", "left")
        .join(recent_df, "month", "left")
        .fillna(0)
    )
