"""Monitoring for a partitioned log: event lateness, consumer lag and delivery completeness."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit

from priceloom.functions.times import epoch_micros, timedelta_to_micros
from priceloom.operators.joins import union_all
from priceloom.operators.series import Series
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable

NO_COMMIT = -1


def compute_lateness(events: DataFrame) -> DataFrame:
    """Measure lateness against each log partition's running maximum event time, for sizing a watermark delay."""
    # Break offset ties by ascending event time so that events at the same offset do not make each other late.
    order_cols = ["log_offset", "event_ts", "seq"]
    distinct_events = events.select("log_partition", *order_cols).distinct()
    event_micros = epoch_micros(col("event_ts"))
    series = Series.of(
        distinct_events, ["log_partition"], order_cols, like=events
    ).with_running_max(newest=event_micros)
    lateness_micros = col("newest") - event_micros
    return series.rows.groupBy("log_partition").agg(
        count("*").alias("event_count"),
        count_if(lateness_micros > 0).alias("late_events"),
        (count_if(lateness_micros > 0) / count("*")).alias("late_share"),
        count_if(lateness_micros > timedelta_to_micros(timedelta(minutes=1))).alias(
            "over_1_minute"
        ),
        count_if(lateness_micros > timedelta_to_micros(timedelta(minutes=15))).alias(
            "over_15_minutes"
        ),
        floor(F.max(lateness_micros) / 1000).alias("max_lateness_ms"),
    )


def get_next_offsets(events: DataFrame, output_col: str) -> DataFrame:
    """Return the next offset (the maximum in ``events`` plus one) for each log partition."""
    return events.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias(output_col)
    )


class LagMonitor:
    """Records consumer lag snapshots and writes an alert whenever the total lag exceeds ``max_lag``."""

    def __init__(self, spark: SparkSession, root: str, max_lag: int):
        self.snapshots = StoredTable(spark, f"{root}/lag")
        self.alerts = StoredTable(spark, f"{root}/alerts")
        self._max_lag = max_lag

    def record(
        self, snapshot_id: int, high_watermarks: DataFrame, committed_offsets: DataFrame
    ) -> None:
        """Append a lag snapshot atomically. The write is idempotent per ``snapshot_id``."""
        lags = stage(
            high_watermarks.join(committed_offsets, "log_partition", "left")
            .fillna({"committed_offset": NO_COMMIT})
            .withColumn(
                "lag",
                greatest(
                    col("high_watermark") - greatest("committed_offset", lit(0)), lit(0)
                ),
            )
        )
        total_lag = lags.agg(F.sum("lag")).first()[0] or 0
        id_col = lit(snapshot_id).alias("snapshot_id")
        total_col = lit(total_lag).cast("bigint").alias("total_lag")
        is_alert = total_lag > self._max_lag
        batch_key = str(snapshot_id)
        self.snapshots.append(
            lags.select(id_col, "*", total_col, lit(is_alert).alias("alert")), batch_key
        )
        if is_alert:
            self.alerts.append(lags.select(id_col, total_col).limit(1), batch_key)


def audit_delivery(published: DataFrame, received: DataFrame) -> DataFrame:
    """Report a consumer's delivery counts, offset range and number of missing events per log partition."""
    combined = union_all(
        [
            published.select("log_partition", "seq"),
            received.select("log_partition", "seq", "log_offset"),
        ]
    )
    per_event = combined.groupBy("log_partition", "seq").agg(
        count("log_offset").alias("copies"),
        F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"),
    )
    return per_event.groupBy("log_partition").agg(
        count_if(col("copies") > 0).alias("distinct_events"),
        F.min("first").alias("min_offset"),
        F.max("last").alias("max_offset"),
        count_if(col("copies") == 0).alias("missing_events"),
        F.sum("copies").alias("deliveries"),
    )
