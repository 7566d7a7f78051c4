"""Jobs that convert a directory of JSON Lines dumps to Parquet. Rerunning a job overwrites its outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
)

from priceloom.functions.money import round_to_cents, total
from priceloom.functions.times import parse_iso_instant, month_key
from priceloom.lake import dumps
from priceloom.operators.parsing import evaluate_once
from priceloom.sources.formats import CSV, parquet
from priceloom.sources.layout import list_data_files, range_partition_and_sort
from priceloom.sources.lines import read_lines
from priceloom.sources.schemas import TABLE_SCHEMAS
from priceloom.sources.stored import StoredTable

# Each multiple of this input size adds a hash bucket, and so one deduplication task and output file per month.
DUMP_BYTES_PER_BUCKET = 4 << 30


def convert_dumps(spark: SparkSession, dump_dir: str, root: str) -> DataFrame:
    """Parse the dumps in a single pass, write them partitioned by outcome, and return the typed records.

    Records are written to ``root/lines/outcome=record``, raw malformed lines to the ``outcome=broken`` partition,
    and row counts to ``root/report``.
    """
    classified_df = _parse_captured_at(
        dumps.classify_lines(read_lines(spark, dump_dir))
    )
    stored_df = StoredTable(spark, f"{root}/lines", "outcome").replace(classified_df)
    is_record = col("outcome") == "record"
    counts_df = stored_df.agg(count("*"), count_if(is_record), count_if(~is_record))
    StoredTable(spark, f"{root}/report").replace(
        counts_df.toDF("lines_read", "rows_written", "lines_broken")
    )
    return stored_df.where(is_record).select(*dumps.RECORD_FIELDS)


def build_silver_lake(
    spark: SparkSession, dump_dir: str, sources_csv: str, categories_csv: str, root: str
) -> DataFrame:
    """Write deduplicated records with a known source and category to ``root/lake``, partitioned by month.

    Records are enriched with the source's region and tier and the category's vertical. Failed scrapes are retained
    because they indicate source reliability. Monthly and total row counts are written to ``root/report``.
    """
    sources_df = CSV.read(spark, sources_csv, TABLE_SCHEMAS["scrape_sources"]).select(
        "source_id", "region", "tier"
    )
    categories_df = CSV.read(spark, categories_csv, TABLE_SCHEMAS["categories"]).select(
        "category_id", "vertical"
    )
    lines_df = read_lines(spark, dump_dir)
    enriched_df = (
        dumps.records(lines_df)
        .join(sources_df, "source_id")
        .join(categories_df, "category_id")
        .select(
            substring("captured_at", 1, 7).alias("month"),
            *dumps.RECORD_FIELDS,
            "region",
            "tier",
            "vertical",
        )
    )
    # Duplicates share a month and bucket, so a single shuffle both co-locates them and sets the output file layout.
    num_buckets = (
        1
        + (list_data_files(spark, [dump_dir]).agg(F.sum("length")).first()[0] or 0)
        // DUMP_BYTES_PER_BUCKET
    )
    bucketed_df = evaluate_once(
        enriched_df, bucket=pmod(F.hash(*dumps.RECORD_FIELDS), lit(num_buckets))
    )
    deduplicated_df = (
        bucketed_df.repartition("month", "bucket").distinct().drop("bucket")
    )
    lake_df = StoredTable(spark, f"{root}/lake", "month").replace(deduplicated_df)
    report_df = lake_df.rollup("month").agg(
        (grouping("month") == 1).alias("is_total"), count("*").alias("rows")
    )
    StoredTable(spark, f"{root}/report").replace(report_df)
    return lake_df


def compute_month_delta_by_region(
    lake_df: DataFrame, from_month: str, to_month: str
) -> DataFrame:
    """Compute the change in mean price per product and source between two months, aggregated by region.

    Reads only those two partitions of the silver lake and uses conditional aggregation to avoid a self-join.
    """
    from_avg, to_avg = (
        avg(when(col("month") == month, col("price")))
        for month in (from_month, to_month)
    )
    return (
        lake_df.where(
            col("month").isin(from_month, to_month)
            & (col("http_status") == dumps.HTTP_OK)
        )
        .where(col("product_id").isNotNull())
        .groupBy("product_id", "source_id", "region")
        .agg((to_avg - from_avg).alias("delta"))
        .where(col("delta").isNotNull())
        .groupBy("region")
        .agg(
            F.sum("delta").alias("sum_delta"),
            avg("delta").alias("avg_delta"),
            count("*").alias("n"),
        )
    )


class MedallionZones:
    """A bronze zone that retains every raw line, and a typed, sorted silver zone that can be rebuilt from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.bronze = StoredTable(spark, f"{root}/bronze", file_format=parquet("zstd"))
        self.silver = StoredTable(spark, f"{root}/silver", "month", parquet("zstd"))
        self.manifest = StoredTable(spark, f"{root}/manifest")

    def build(self, dump_dir: str) -> None:
        self.bronze.replace(
            read_lines(self.spark, dump_dir).withColumn(
                "line_id", monotonically_increasing_id()
            )
        )
        self.rebuild_silver()

    def rebuild_silver(self) -> None:
        bronze_df = self.bronze.read()
        typed_df = _parse_captured_at(dumps.records(bronze_df, "line_id")).withColumn(
            "month", month_key(col("captured_at"))
        )
        sorted_df = range_partition_and_sort(
            typed_df, "month", "source_id", "captured_at", "line_id"
        )
        self.silver.replace(sorted_df.drop("line_id"))
        manifest_dfs = [
            list_data_files(self.spark, [zone.root])
            .agg(count("*").alias("files"))
            .select(
                lit(name).alias("zone"),
                bronze_df.agg(count("*")).scalar().alias("rows_in"),
                zone.read().agg(count("*")).scalar().alias("rows_out"),
                "files",
            )
            for name, zone in (("bronze", self.bronze), ("silver", self.silver))
        ]
        self.manifest.replace(manifest_dfs[0].union(manifest_dfs[1]))

    def monthly_totals(self) -> DataFrame:
        return (
            self.silver.read()
            .groupBy("month")
            .agg(
                count("*").alias("row_count"),
                count("price").alias("priced_rows"),
                total(round_to_cents(col("price"))).alias("price_sum"),
                count_distinct("_metadata.file_path").alias("file_count"),
            )
        )


def _parse_captured_at(df: DataFrame) -> DataFrame:
    return df.withColumn("captured_at", parse_iso_instant(col("captured_at")))
