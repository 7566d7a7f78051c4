"""Read and write text files as DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from priceloom.operators.joins import join_aggregate
from priceloom.operators.series import Series
from priceloom.sources.files import Folder
from priceloom.sources.scratch import create_scratch_dir, stage

LINE_SEPARATOR = "\n"


def read_lines(
    spark: SparkSession, location: str, partitions: str | None = None
) -> DataFrame:
    """Read each ``line`` verbatim from a directory or glob, with its ``file_name``. Empty lines are preserved.

    ``partitions`` is the DDL schema of the partition columns in subdirectory names, such as ``dt date``.
    """
    schema = StructType.fromDDL(
        f"line string, {partitions}" if partitions else "line string"
    )
    if partitions and not Folder(spark, location).names():
        # With no partition directories, Spark treats partition columns as data columns, which the text source rejects.
        lines = spark.read.text(location).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    else:
        lines = spark.read.schema(schema).text(location, lineSep=LINE_SEPARATOR)
    return lines.withColumn("file_name", col("_metadata.file_path"))


def with_line_numbers(
    lines: DataFrame, within: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add a zero-based ``line_no`` per ``within`` group to the output of ``read_lines``, ordering files by name.

    Lines are numbered within each input split, then offset by the line counts of the preceding splits. This avoids
    sorting a large file or reading it in a single task.
    """
    position_cols = {
        "_split": col("_metadata.file_block_start"),
        "_serial": monotonically_increasing_id(),
    }
    lines = stage(lines.withColumns(position_cols))
    split_keys = ["file_name", "_split"]
    per_split = lines.groupBy(*dict.fromkeys([*within, *split_keys]))
    split_counts = stage(
        per_split.agg(count("*").alias("_lines"), F.max("_serial").alias("_last"))
    )
    offsets = (
        Series.of(split_counts, within, split_keys)
        .with_running_sum(_end=col("_lines"))
        .rows.select(*split_keys, (col("_end") - 1 - col("_last")).alias("_shift"))
    )
    numbered = join_aggregate(lines, offsets, split_keys).withColumn(
        "line_no", col("_serial") + col("_shift")
    )
    return numbered.drop("_split", "_serial", "_shift")


def unpack_lines(lines: DataFrame, folder_by: str | None = None) -> str:
    """Write ``lines`` as text files in a scratch directory and return its path."""
    location = f"{create_scratch_dir(lines.sparkSession, 'lines')}/files"
    columns = [folder_by, "line"] if folder_by else ["line"]
    lines.select(*columns).write.save(
        location, "text", partitionBy=folder_by, lineSep=LINE_SEPARATOR
    )
    return location
