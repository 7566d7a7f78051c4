"""Access to the feed's raw files and stored tables, plus the audit logging shared by all runs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.functions.times import on_days
from priceloom.operators.batches import collect_distinct_dates
from priceloom.session import run_concurrently
from priceloom.sources.files import Folder
from priceloom.sources.lines import with_line_numbers, read_lines
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import literal_rows

RUN_SCHEMA = (
    "job string, days array<date>, status string, error string, finished_at timestamp"
)
# These tables retain nearly every row of an input already partitioned by day, so they are written without a shuffle.
PASS_THROUGH_TABLES = ("staging", "accepted", "lake")


class MissingDayError(LookupError):
    """Raised when a requested day has no input."""


class RawFeed:
    """The raw feed: JSON Lines files in one partition directory per day, e.g. ``dt=2025-06-01``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def days(self) -> list[date]:
        names = Folder(self.spark, self.root).names()
        return [
            date.fromisoformat(name.removeprefix("dt="))
            for name in names
            if name.startswith("dt=")
        ]

    def lines(self, days: Sequence[date]) -> DataFrame:
        """Read the lines for ``days``, numbered across each day's files in filename order. Missing days are skipped."""
        return with_line_numbers(
            read_lines(self.spark, self.root, partitions="dt date").where(
                is_in_days(days)
            ),
            ["dt"],
        )


class FeedStore:
    """Feed tables under one root directory. All except ``runs`` and ``failure_alerts`` are partitioned by ``dt``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.runs = StoredTable(spark, f"{root}/runs")
        self.failure_alerts = StoredTable(spark, f"{root}/failure_alerts")
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        return self._tables.setdefault(
            name, StoredTable(self.spark, f"{self.root}/{name}", "dt")
        )

    def read(self, name: str, days: Sequence[date] | None = None) -> DataFrame:
        return self.table(name).read(days)

    def replace_days(self, days: Sequence[date], **tables: DataFrame) -> None:
        """Overwrite the partitions for ``days`` in the given tables concurrently."""
        write_tasks = [
            partial(
                self.table(name).replace_partitions,
                df,
                days,
                rebalance=name not in PASS_THROUGH_TABLES,
            )
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def missing_days(self, name: str, days: Sequence[date]) -> list[date]:
        existing_partitions = self.table(name).partitions()
        return [day for day in days if day.isoformat() not in existing_partitions]

    @contextmanager
    def audited_run(self, job: str, days: Sequence[date]) -> Iterator[None]:
        """Log the run's outcome to ``runs``. On failure, also write an alert and re-raise the exception."""
        try:
            yield
        except Exception as error:
            entry_df = self._run_entry(
                job, days, "failed", f"{type(error).__name__}: {error}"
            )
            self.runs.append(entry_df)
            self.failure_alerts.append(entry_df)
            raise
        self.runs.append(self._run_entry(job, days, "success", None))

    def _run_entry(
        self, job: str, days: Sequence[date], status: str, error: str | None
    ) -> DataFrame:
        return literal_rows(
            self.spark,
            [(job, list(days), status, error, datetime.now(UTC))],
            RUN_SCHEMA,
        )


def is_in_days(days: Sequence[date]) -> Column:
    return on_days(col("dt"), days)


def list_feed_days(df: DataFrame) -> list[date]:
    return collect_distinct_dates(df, col("dt"))


def require_days(days: Sequence[date], available_days: Sequence[date]) -> None:
    """Raise ``MissingDayError`` if a day has no input, so its partitions are not overwritten with empty data."""
    if missing_days := sorted(set(days).difference(available_days)):
        raise MissingDayError(f"no input for {', '.join(map(str, missing_days))}")


def require_lines_for_days(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter ``lines`` to ``days``, raising ``MissingDayError`` if any day has no lines."""
    filtered_df = lines.where(is_in_days(days))
    require_days(days, list_feed_days(filtered_df))
    return filtered_df
