"""Entry points that run the lake jobs with default parameters on the tables in a data directory."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth

from priceloom.functions.times import moment
from priceloom.lake import dumps, ingest, trials
from priceloom.lake.commits import VersionedLake, summarize_snapshot_history
from priceloom.lake.product_exports import convert_exports
from priceloom.lake.upkeep import SnapshotLake, expire_with_report, with_month_partition
from priceloom.session import run_concurrently
from priceloom.sources.formats import CSV
from priceloom.sources.lines import unpack_lines
from priceloom.sources.scratch import new_output_dir, create_scratch_dir, stage
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table

# Inclusive day-of-month range for each append.
WEEKLY_APPENDS = ((1, 7), (8, 14), (15, 21), (22, 28), (29, 31))
PROBED_SOURCE = 4
PROBED_PERIOD = (datetime(2025, 9, 1), datetime.combine(date(2025, 10, 31), time.max))
# Maximize row group size, up to about a million rows, while leaving small tables enough row groups for data skipping.
MIN_ROW_GROUPS = 32
ROW_GROUP_ROWS = (1024, 1024 * 1024)


def dump_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dumps to a typed Parquet dataset, quarantining malformed lines."""
    return ingest.convert_dumps(
        spark,
        unpack_lines(_read_dump_lines(spark, data_dir)),
        new_output_dir(spark, "dump"),
    )


def silver_lake_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated, enriched silver lake and return its main columns as stored."""
    # Partition paths do not distinguish an empty month from a null one, but captured_at does.
    month = coalesce("month", "captured_at").alias("month")
    offer_columns = [
        "product_id",
        "source_id",
        "category_id",
        "captured_at",
        "title",
        "price",
        "currency",
        "in_stock",
    ]
    return _build_silver_lake(spark, data_dir).select(
        month, *offer_columns, "http_status", "region", "tier", "vertical"
    )


def lake_month_delta_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes by region from November to December 2025 using the silver lake."""
    return ingest.compute_month_delta_by_region(
        _build_silver_lake(spark, data_dir), "2025-11", "2025-12"
    )


def bronze_silver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze and silver zones from the dumps and return the silver zone's monthly totals."""
    zones = ingest.MedallionZones(spark, new_output_dir(spark, "zones"))
    zones.build(unpack_lines(_read_dump_lines(spark, data_dir)))
    return zones.monthly_totals()


def dump_top_offers_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced successfully scraped offers for each source."""
    return dumps.rank_top_offers(_read_dump_lines(spark, data_dir), limit=3)


def dump_latest_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest scraped prices for each product and their difference."""
    return dumps.get_latest_price_changes(_read_dump_lines(spark, data_dir))


def dump_price_buckets_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price bucket and weight of each successful scrape. Also write per-bucket totals."""
    root = new_output_dir(spark, "buckets")
    offers_df = StoredTable(spark, f"{root}/offers").replace(
        dumps.extract_price_buckets_and_weights(_read_dump_lines(spark, data_dir))
    )
    StoredTable(spark, f"{root}/report").replace(
        dumps.aggregate_by_price_bucket(offers_df)
    )
    return offers_df


def csv_products_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the product exports to Parquet and return a typed row or a rejection reason for each line."""
    lines_df = read_table(spark, data_dir, "landing_lines").where(
        col("file_name").endswith(".csv")
    )
    return convert_exports(lines_df, new_output_dir(spark, "product-exports"))


def lake_format_and_codec_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dump sizes in JSON Lines, CSV and five Parquet codecs, with checksums to verify equal content."""
    return trials.compare_formats(
        dumps.records(_read_dump_lines(spark, data_dir)),
        new_output_dir(spark, "formats"),
    )


def lake_sorted_layout_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of row groups scanned across three layouts for a query on one source and two months."""
    snapshots_df = read_table(spark, data_dir, "price_snapshots")
    min_rows, max_rows = ROW_GROUP_ROWS
    row_group_rows = min(
        max_rows, max(min_rows, snapshots_df.count() // MIN_ROW_GROUPS)
    )
    root = new_output_dir(spark, "layouts")
    return trials.compare_layouts(
        snapshots_df, root, row_group_rows, PROBED_SOURCE, *PROBED_PERIOD
    )


def lake_versioned_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a versioned lake, append the latest month week by week, add a column, and summarize each version."""
    snapshots_df = with_month_partition(read_table(spark, data_dir, "price_snapshots"))
    max_captured_at = (
        snapshots_df.agg(F.max("captured_at")).first()[0] or datetime.now()
    )
    in_latest_month = col("captured_at") >= moment(
        max_captured_at.date().replace(day=1)
    )
    lake = VersionedLake(spark, new_output_dir(spark, "versioned-lake"), "month")
    lake.commit(snapshots_df.where(~in_latest_month))
    for day_range in WEEKLY_APPENDS:
        lake.commit(
            snapshots_df.where(
                in_latest_month & dayofmonth("captured_at").between(*day_range)
            )
        )
    lake.add_column("price_bucket", "string")
    return summarize_snapshot_history(lake, "price_bucket")


def lake_compact_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and publish a lake of daily files, returning monthly totals and file counts before and after."""
    root = new_output_dir(spark, "compaction")
    lake = SnapshotLake(spark, f"{root}/lake")
    lake.append_by_day(read_table(spark, data_dir, "price_snapshots"))
    before_df = stage(lake.files().select("month", col("files").alias("files_before")))
    lake.compact()
    report_df = StoredTable(spark, f"{root}/report").replace(
        lake.publish(f"{root}/copy").join(before_df, "month")
    )
    return report_df.withColumn("files_after", col("files")).drop("files", "bytes")


def lake_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire snapshots older than 15 months and return a per-month retention report."""
    lake = SnapshotLake(spark, new_output_dir(spark, "retention"))
    lake.append(read_table(spark, data_dir, "price_snapshots"))
    return expire_with_report(
        lake, lake.newest() or datetime.now(), keep_months=15, recent=timedelta(days=14)
    )


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_dump")


def _build_silver_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    def export_csv(table_name: str) -> str:
        path = f"{create_scratch_dir(spark, 'csv')}/{table_name}"
        CSV.write(read_table(spark, data_dir, table_name), path)
        return path

    export_dumps = partial(unpack_lines, _read_dump_lines(spark, data_dir))
    input_paths = run_concurrently(
        spark,
        [
            export_dumps,
            partial(export_csv, "scrape_sources"),
            partial(export_csv, "categories"),
        ],
    )
    return ingest.build_silver_lake(
        spark, *input_paths, new_output_dir(spark, "silver")
    )
