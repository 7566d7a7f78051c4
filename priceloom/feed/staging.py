"""Load raw lines into staging: either all parseable lines or only those that pass the ``triage`` checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, when

from priceloom.feed.store import FeedStore, list_feed_days, require_lines_for_days
from priceloom.feed.validation import parse_lines, triage
from priceloom.functions.json_records import is_json_object
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

STAGING_COLUMNS = ["dt", "line_no", "payload"]
QUARANTINE_COLUMNS = ["dt", "line_no", "stage", "reason", "payload"]
MAX_QUARANTINE_PERCENT = 3


class RawStaging:
    """Stages every line that is a JSON object, including duplicates, and writes one audit row per day loaded."""

    def __init__(self, store: FeedStore):
        self.store = store
        self.audit = StoredTable(store.spark, f"{store.root}/staging_audit")

    def load(self, lines: DataFrame, days: Sequence[date]) -> None:
        with self.store.audited_run("raw_staging", days):
            lines = require_lines_for_days(lines, days)
            records = lines.where(is_json_object(col("line"))).withColumnRenamed(
                "line", "payload"
            )
            self.store.replace_days(days, staging=records.select(*STAGING_COLUMNS))
            staged_counts_df = (
                self.store.read("staging", days)
                .groupBy("dt")
                .agg(F.count("*").alias("row_count"))
            )
            counts_df = (
                lines.groupBy("dt")
                .agg(F.count("*").alias("total_lines"))
                .join(staged_counts_df, "dt", "left")
                .fillna(0)
            )
            self.audit.append(
                counts_df.withColumns(
                    {"status": lit("success"), "loaded_at": current_timestamp()}
                )
            )

    def repair(self, lines: DataFrame) -> list[date]:
        """Backfill and return the input days missing from staging, skipping those whose last load staged no rows."""
        empty_days = (
            list_feed_days(self._loads().where(col("row_count") == 0))
            if self.audit.exists()
            else []
        )
        missing_days = [
            day
            for day in self.store.missing_days("staging", list_feed_days(lines))
            if day not in empty_days
        ]
        if missing_days:
            self.load(lines, missing_days)
        return missing_days

    def summary(self) -> DataFrame:
        """Return daily counts of input lines, currently staged rows, skipped lines and successful loads."""
        staged_by_day = self.store.read("staging").groupBy("dt")
        staged_stats_df = staged_by_day.agg(
            F.count("*").alias("staged_rows"), F.max("line_no").alias("max_line_no")
        )
        skipped_lines = (col("total_lines") - col("staged_rows")).alias("skipped_lines")
        summary_df = (
            self._loads().join(staged_stats_df, "dt", "left").fillna({"staged_rows": 0})
        )
        return summary_df.select(
            "dt",
            "total_lines",
            "staged_rows",
            skipped_lines,
            "max_line_no",
            "successful_loads",
        )

    def _loads(self) -> DataFrame:
        latest_counts = (
            max_by(name, "loaded_at").alias(name)
            for name in ("total_lines", "row_count")
        )
        return (
            self.audit.read()
            .groupBy("dt")
            .agg(*latest_counts, F.count("*").alias("successful_loads"))
        )


def stage_or_quarantine(
    store: FeedStore, lines: DataFrame, days: Sequence[date]
) -> None:
    """Route each line to ``staging`` or ``quarantine``, and alert on days that exceed the quarantine threshold."""
    with store.audited_run("triage", days):
        checked_df = stage(triage(parse_lines(require_lines_for_days(lines, days))))
        store.replace_days(
            days,
            staging=checked_df.where(col("reason").isNull()).select(*STAGING_COLUMNS),
            quarantine=checked_df.where(col("reason").isNotNull()).select(
                *QUARANTINE_COLUMNS
            ),
            quarantine_alerts=quarantine_alerts(
                checked_df.groupBy("dt", "stage").count()
            ),
        )


def quarantine_alerts(counts_df: DataFrame) -> DataFrame:
    """Return the days above ``MAX_QUARANTINE_PERCENT``, given a line ``count`` per day and quarantine ``stage``."""
    count = col("count")
    daily_df = counts_df.groupBy("dt").agg(
        F.sum(when(col("stage") == "ingest", count).otherwise(0)).alias("malformed"),
        F.sum(when(col("stage") != "ingest", count).otherwise(0)).alias("invalid"),
        F.sum(count).alias("total"),
    )
    rejected_count = col("malformed") + col("invalid")
    return daily_df.where(
        rejected_count * 100 > col("total") * MAX_QUARANTINE_PERCENT
    ).withColumn("rate", rejected_count / col("total"))


def read_staging_outcomes(store: FeedStore) -> DataFrame:
    """Return each stored line's quarantine stage and reason, if any, and whether its day triggered an alert."""
    routed_df = store.read("quarantine").unionByName(
        store.read("staging"), allowMissingColumns=True
    )
    return routed_df.join(store.read("quarantine_alerts"), "dt", "left").select(
        "dt", "line_no", "stage", "reason", col("rate").isNotNull().alias("day_alert")
    )
