"""Benchmarks that compare file formats and sort orders on the same data."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from priceloom.functions.money import round_to_cents, total
from priceloom.lake.upkeep import filter_by_capture_date, with_month_partition
from priceloom.operators.joins import union_all
from priceloom.session import run_concurrently
from priceloom.sources.formats import CSV, JSON_LINES, parquet
from priceloom.sources.layout import (
    list_data_files,
    count_matching_row_groups,
    range_partition_and_sort,
)
from priceloom.sources.scratch import stage

FORMAT_VARIANTS = {
    "jsonl": JSON_LINES,
    "csv": CSV,
    "parquet_none": parquet("none"),
    "parquet_snappy": parquet("snappy"),
    "parquet_gzip": parquet("gzip"),
    "parquet_zstd3": parquet("zstd", level=3),
    "parquet_zstd19": parquet("zstd", level=19),
}
SOURCE_ORDER = ("source_id", "captured_at", "snapshot_id")


def compare_formats(records_df: DataFrame, root: str) -> DataFrame:
    """Write dump records in each format variant under a new ``root`` and return sizes and read-back checksums."""
    spark = records_df.sparkSession
    records_df = stage(records_df)

    def write_and_measure(variant: str) -> DataFrame:
        path = f"{root}/{variant}"
        FORMAT_VARIANTS[variant].write(records_df, path)
        size_bytes = list_data_files(spark, [path]).agg(F.sum("length")).scalar()
        return (
            FORMAT_VARIANTS[variant]
            .read(spark, path, records_df.schema)
            .agg(
                lit(variant).alias("variant"),
                count("*").alias("row_count"),
                count_if(col("price").isNull()).alias("null_prices"),
                count_if(col("in_stock").isNull()).alias("null_in_stock"),
                total(round_to_cents(col("price"))).alias("price_sum"),
                F.sum(length("title")).alias("title_chars"),
            )
            .withColumn("size_bytes", size_bytes)
        )

    metric_dfs = run_concurrently(
        spark, [partial(write_and_measure, variant) for variant in FORMAT_VARIANTS]
    )
    return union_all(metric_dfs).fillna({"title_chars": 0, "size_bytes": 0})


def compare_layouts(
    snapshots_df: DataFrame,
    root: str,
    row_group_rows: int,
    source_id: int,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Write unsorted, sorted and month-partitioned layouts and compare data skipping for one source and time range."""
    spark = snapshots_df.sparkSession
    file_format = parquet(row_group_rows=row_group_rows)
    filter_ranges = {"source_id": (source_id, source_id), "captured_at": (start, end)}
    layouts = [
        ("unsorted", snapshots_df, None),
        ("sorted", range_partition_and_sort(snapshots_df, *SOURCE_ORDER), None),
        (
            "by_month",
            range_partition_and_sort(
                with_month_partition(snapshots_df), "month", *SOURCE_ORDER
            ),
            "month",
        ),
    ]

    def write_and_measure(
        layout: str, df: DataFrame, partition_by: str | None
    ) -> DataFrame:
        file_format.write(df, f"{root}/{layout}", partition_by)
        stored_df = file_format.read(spark, f"{root}/{layout}", df.schema)
        matched_df = filter_by_capture_date(stored_df, start, end).where(
            col("source_id") == source_id
        )
        metric_dfs = [
            stored_df.agg(count("*").alias("total_rows")),
            matched_df.agg(
                count("*").alias("probe_rows"), total("price").alias("probe_price_sum")
            ),
            count_matching_row_groups(
                list_data_files(spark, [f"{root}/{layout}"]), filter_ranges
            ),
        ]
        return union_all(metric_dfs).select(lit(layout).alias("layout"), "*")

    metrics_df = union_all(
        run_concurrently(
            spark, [partial(write_and_measure, *layout) for layout in layouts]
        )
    )
    return metrics_df.groupBy("layout").agg(
        *(F.max(name).alias(name) for name in metrics_df.columns[1:])
    )
