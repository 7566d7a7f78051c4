"""Client feed delivery and availability SLA reporting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from priceloom.functions.times import epoch_micros, month_key, month_start, on_days
from priceloom.marketplace import events as log
from priceloom.operators.series import Series
from priceloom.sources.layout import range_partition_and_sort
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

BATCH_KEY = ["client_id", "delivery_day", "batch_no"]
ARRIVAL_ORDER = ["ingested_at", "event_id"]
RECORD_COLUMNS = [*ARRIVAL_ORDER, *log.LISTING_KEY, "event_time", "price", "currency"]
MICROS_PER_MINUTE = 60_000_000


class ClientFeeds:
    """Price feeds for each client's tracked products, split by ingestion date into batches of the contracted size.

    The table is partitioned by day and sorted by client and batch, so reading one feed can skip other clients' data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, "delivery_day")

    def deliver(
        self, events: DataFrame, terms: DataFrame, days: Sequence[date] | None = None
    ) -> None:
        """Overwrite the batches for ``days`` (default: all) with records whose event time is at or after tracking start."""
        prices = log.deduplicate_price_events(events).withColumn(
            "delivery_day", to_date("ingested_at")
        )
        if days is not None:
            prices = prices.where(on_days(col("delivery_day"), days))
        batch_sizes = terms.withColumn(
            "batch_size", greatest("delivery_batch_size", lit(1))
        )
        # Materialize both sides of the join so that Spark can split skewed partitions for heavily tracked products.
        eligible = stage(prices).join(
            stage(log.trackings(events).join(batch_sizes, "client_code")),
            "product_code",
        )
        eligible = stage(
            eligible.where("tracked_since <= event_time").select(
                *BATCH_KEY[:2], "batch_size", *RECORD_COLUMNS
            )
        )
        numbered = (
            Series.of(eligible, BATCH_KEY[:2], ARRIVAL_ORDER)
            .with_position("position")
            .rows
        )
        records = numbered.withColumn(
            "batch_no", expr("(position - 1) div batch_size + 1")
        )
        records = records.select(*BATCH_KEY, *RECORD_COLUMNS)
        sorted_records = range_partition_and_sort(
            records, "delivery_day", "client_id", *ARRIVAL_ORDER
        )
        if days is None:
            self.table.replace(sorted_records)
        else:
            self.table.replace_partitions(sorted_records, days, rebalance=False)

    def replay(self, client_id: int, day: date, batch_no: int = 1) -> DataFrame:
        """Return a client's records in delivery order, starting from batch ``batch_no`` of ``day``."""
        is_in_range = (col("delivery_day") > day) | (col("batch_no") >= batch_no)
        records = self.table.read().where(
            (col("client_id") == client_id) & (col("delivery_day") >= day) & is_in_range
        )
        return records.orderBy(*ARRIVAL_ORDER)

    def manifest(self) -> DataFrame:
        """Summarize each written batch: record and product counts, first and last event, and latest ingestion time."""
        return (
            self.table.read()
            .groupBy(*BATCH_KEY)
            .agg(
                count("*").alias("record_count"),
                count_distinct("product_code").alias("product_count"),
                F.min(struct(*ARRIVAL_ORDER))["event_id"].alias("first_event_id"),
                F.max(struct(*ARRIVAL_ORDER))["event_id"].alias("last_event_id"),
                F.max("ingested_at").alias("ready_at"),
            )
        )


def compute_monthly_availability(outages: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute downtime, availability and SLA penalty for each client in ``terms`` and each month with an outage.

    Duplicate and overlapping outages are merged, and outages are split at month boundaries. Outages without a positive
    duration are ignored. Exactly meeting the target is not a breach.
    """
    keys = ["client_id", "month"]
    month = col("month")
    period_start = epoch_micros(month)
    period_end = epoch_micros(add_months(month, 1))
    months = sequence(
        month_start(col("started_at")),
        month_start(col("ended_at")),
        expr("INTERVAL 1 MONTH"),
    )
    intervals = outages.where("ended_at > started_at").withColumn(
        "month", explode(months)
    )
    start = greatest(epoch_micros(col("started_at")), period_start)
    end = least(epoch_micros(col("ended_at")), period_end)
    intervals = intervals.select(
        *keys, "outage_id", start.alias("start"), end.alias("end")
    ).where("end > start")
    series = Series.of(intervals, keys, ["start", "outage_id"]).with_running_max(
        reached=col("end")
    )
    added_downtime = col("reached") - greatest("start", "covered")
    totals = (
        series.with_previous(covered=col("reached"))
        .rows.groupBy(*keys)
        .agg(F.sum(added_downtime).alias("down"))
    )
    period_length = period_end - period_start
    uptime = period_end - period_start - col("down")
    is_breach = uptime * 100 < period_length * col("availability_target_pct")
    return totals.join(terms, "client_id").select(
        "client_id",
        month_key(month).alias("month"),
        (col("down") / MICROS_PER_MINUTE).alias("downtime_minutes"),
        (uptime * 100 / period_length).alias("availability_pct"),
        is_breach.alias("is_breach"),
        when(is_breach, col("penalty_usd_per_breach"))
        .otherwise(0)
        .alias("penalty_usd"),
    )
