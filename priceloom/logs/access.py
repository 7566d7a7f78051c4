"""Parse web access logs and build a traffic report in a single pass over the lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    grouping,
    lit,
    regexp_extract,
    split,
    split_part,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from priceloom.functions.money import ratio
from priceloom.functions.text import matches
from priceloom.operators.joins import union_all
from priceloom.operators.parsing import evaluate_once
from priceloom.operators.quantiles import Distribution
from priceloom.operators.series import Series
from priceloom.sources.scratch import stage

# IP - - [TIME] "METHOD PATH HTTP/1.1" STATUS BYTES "-" "AGENT" MILLISECONDS
LOG_LINE_PATTERN = r'\d++(?:\.\d++){3} - - \[[^\]"]++\] "[^ "]++ [^ "]++ HTTP/1\.1" \d{3} \d++ "-" "[^"]*+" \d++(?:\.\d++)?'
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_GROUPING_SETS = [["ip"], ["path"], ["ms"], ["method", "status"]]


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into request fields. All fields are null for malformed lines."""
    line = col("line")
    split_lines = evaluate_once(
        lines.select(line),
        piece=when(matches(line, LOG_LINE_PATTERN), split(line, '"')),
    )
    prefix, request, response, user_agent, duration = (
        col("piece")[i] for i in (0, 1, 2, 5, 6)
    )
    requested_at = try_to_timestamp(
        regexp_extract(prefix, r"\[(.*)\]", 1), lit("dd/MMM/yyyy:HH:mm:ss Z")
    )
    return split_lines.select(
        substring_index(prefix, " ", 1).alias("ip"),
        requested_at.alias("requested_at"),
        substring_index(request, " ", 1).alias("method"),
        split_part(request, lit(" "), lit(2)).alias("path"),
        substring(response, 2, 3).alias("status"),
        split_part(response, lit(" "), lit(3)).try_cast("bigint").alias("bytes"),
        user_agent.alias("agent"),
        duration.cast("double").alias("ms"),
    )


def build_traffic_report(lines: DataFrame) -> DataFrame:
    """Return totals, response times and counts by status, method and path as (``metric``, ``label``, ``value``) rows."""
    # Each row populates only the columns of its own grouping set; the other grouping columns are null.
    counts = stage(
        parse_requests(lines)
        .groupingSets(
            _GROUPING_SETS,
            *(name for grouping_set in _GROUPING_SETS for name in grouping_set)
        )
        .agg((grouping("status") == 0).alias("is_by_status"), count("*").alias("lines"))
    )
    status = col("status")

    def count_by_label(metric: str, label: Column) -> DataFrame:
        grouped = counts.where(label.isNotNull()).groupBy(
            lit(metric).alias("metric"), label.alias("label")
        )
        return grouped.agg(F.sum("lines").cast("double").alias("value"))

    return union_all(
        [
            _compute_summary_metrics(counts),
            count_by_label("status_class", concat(substring(status, 1, 1), lit("xx"))),
            count_by_label("status_5xx", when(status.startswith("5"), status)),
            count_by_label("method", col("method")),
            _rank_paths(counts),
        ]
    )


def _compute_summary_metrics(counts: DataFrame) -> DataFrame:
    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")))

    valid_line_count = count_lines_where(col("status").isNotNull())
    totals = counts.agg(
        count_lines_where(col("is_by_status")).alias("total_lines"),
        count_lines_where(col("is_by_status") & col("status").isNull()).alias(
            "malformed_lines"
        ),
        count("ip").alias("unique_ips"),
        ratio(count_lines_where(col("status").startswith("5")), valid_line_count).alias(
            "error_rate_5xx"
        ),
        ratio(F.sum(col("ms") * col("lines")), valid_line_count).alias("mean_ms"),
        F.max("ms").alias("max_ms"),
    )
    percentiles = (
        Distribution(counts, [], "ms", weight="lines")
        .quantiles(PERCENTILES, interpolate=False)
        .drop("n")
    )
    metrics = union_all([totals, percentiles])
    merged = metrics.agg(
        *(coalesce(F.max(name), lit(0.0)).alias(name) for name in metrics.columns)
    )
    return merged.unpivot([], None, "metric", "value").select(
        "metric", lit("").alias("label"), "value"
    )


def _rank_paths(counts: DataFrame) -> DataFrame:
    paths = counts.where(col("path").isNotNull()).select(
        "path", "lines", (-col("lines")).alias("quietness")
    )
    return (
        Series.of(paths, [], ["quietness", "path"])
        .with_position("path_rank")
        .rows.select(
            lit("path").alias("metric"),
            col("path").alias("label"),
            col("lines").cast("double").alias("value"),
            "path_rank",
        )
    )
