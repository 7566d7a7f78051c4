"""Entry points that run the text processing jobs with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.logs.access import build_traffic_report
from priceloom.logs.scans import (
    find_secrets,
    count_matches_by_extension,
    find_secrets_in_history,
)
from priceloom.sources.lines import read_lines, unpack_lines
from priceloom.sources.tables import read_table

# Matches the legacy field name "price" where it has not yet been migrated to "price_usd".
LEGACY_FIELD_PATTERN = "price(?!_usd)"


def access_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, errors, ranked paths and response-time percentiles across all access logs."""
    logs = read_table(spark, data_dir, "landing_lines").where(
        col("file_name").endswith(".log")
    )
    return build_traffic_report(read_lines(spark, unpack_lines(logs)))


def text_file_pattern_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing files and occurrences of the legacy price field name by file extension."""
    return count_matches_by_extension(
        read_table(spark, data_dir, "landing_lines"), LEGACY_FIELD_PATTERN
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for leaked credentials."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def secret_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every version of each repository file for credentials, including those that were later removed."""
    return find_secrets_in_history(read_table(spark, data_dir, "file_versions"))
