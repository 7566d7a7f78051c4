"""Helpers to control the file layout of a write and inspect the resulting file metadata."""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract

from priceloom.sources.files import arrow_location


def rebalance_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one file, large ones are split at the advisory size."""
    return df.hint("rebalance", partition_col)


def range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition into disjoint sorted ranges. End ``sort_cols`` with a unique column to split skewed keys."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def list_data_files(spark: SparkSession, dirs: Sequence[str]) -> DataFrame:
    """List the ``path``, percent-encoded ``uri`` and ``length`` of each data file under ``dirs`` without opening it."""
    files = spark.read.load(list(dirs), "binaryFile", recursiveFileLookup=True)
    return files.select("path", col("_metadata.file_path").alias("uri"), "length")


def summarize_data_files(
    spark: SparkSession, dirs: Sequence[str], partition_col: str
) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition value, parsed from paths under ``dirs``."""
    value = regexp_extract("path", f".*/{re.escape(partition_col)}=([^/]*)/", 1).alias(
        partition_col
    )
    return (
        list_data_files(spark, dirs)
        .groupBy(value)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def count_matching_row_groups(
    files: DataFrame, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Count all Parquet ``row_groups`` and the ``matching_row_groups`` that min/max statistics cannot prune.

    ``files`` is the output of ``list_data_files``. ``ranges`` maps each filter column to its inclusive bounds.
    File footers are read on the executors.
    """

    def check_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fs, path in map(arrow_location, batch["uri"].to_pylist()):
                footer = pq.read_metadata(path, filesystem=fs)
                matches = [
                    _may_match(footer.row_group(i), ranges)
                    for i in range(footer.num_row_groups)
                ]
                yield pa.record_batch([pa.array(matches, pa.bool_())], ["may_match"])

    return files.mapInArrow(check_row_groups, "may_match boolean").agg(
        count("*").alias("row_groups"),
        count_if("may_match").alias("matching_row_groups"),
    )


def _may_match(
    row_group: pq.RowGroupMetaData, ranges: Mapping[str, tuple[object, object]]
) -> bool:
    for column in map(row_group.column, range(row_group.num_columns)):
        if (
            column.path_in_schema in ranges
            and column.is_stats_set
            and column.statistics.has_min_max
        ):
            low, high = ranges[column.path_in_schema]
            if column.statistics.max < low or column.statistics.min > high:
                return False
    return True
