"""Per-client price drop and SLA metrics for tracked products.

Joining every client of a product to each of its observations would cause a row explosion for popular products.
Instead, counts are accumulated in reverse time order, and each tracking takes the running sum at its start time.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, when

from priceloom.functions.money import ratio
from priceloom.functions.times import month_key
from priceloom.marketplace import events as log
from priceloom.operators.joins import union_all
from priceloom.operators.series import Series
from priceloom.sources.scratch import stage


def count_tracked_price_drops(events: DataFrame, at_most: Decimal) -> DataFrame:
    """Count price drops per client since tracking began, where the new price is <= ``at_most`` times the previous one."""
    prices = Series.of(
        log.observations(events),
        log.LISTING_KEY,
        ["event_time"],
        like=log.filter_price_events(events),
    )
    drop_counts = (
        prices.with_previous(before=col("price_usd"))
        .rows.where(col("price_usd") <= col("before") * at_most)
        .groupBy("product_code", "event_time")
        .agg(count("*").alias("drops"))
    )
    return (
        _sum_since_tracking_start(
            log.trackings(events),
            drop_counts,
            ["product_code"],
            ["drops"],
            "client_code",
        )
        .groupBy("client_code")
        .agg(
            count("*").alias("tracked_products"),
            F.sum("drops").alias("price_drop_count"),
        )
    )


def compute_delivery_sla(events: DataFrame, terms: DataFrame) -> DataFrame:
    """Count total and late observations of tracked products per month for each client in ``terms``.

    The client's target is the required on-time percentage. ``error_budget_used`` is the ratio of actual to allowed late
    observations; above 1, the SLA is breached and the penalty applies. Months without observations are omitted.
    """
    sla_key = ["product_code", "freshness_deadline_minutes"]
    trackings = stage(
        log.trackings(events)
        .join(terms, "client_code")
        .select("client_id", *sla_key, "tracked_since")
    )
    is_late = col("ingested_at") > col("event_time") + make_dt_interval(
        mins=col("freshness_deadline_minutes")
    )
    # Evaluate each observation once per distinct deadline for its product, rather than once per client.
    arrival_counts = stage(
        stage(
            log.observations(events).select("product_code", "event_time", "ingested_at")
        )
        .join(stage(trackings.select(sla_key).distinct()), "product_code")
        .groupBy(*sla_key, month_key(col("event_time")).alias("month"), "event_time")
        .agg(count("*").alias("observations"), count_if(is_late).alias("late"))
    )
    months = trackings.join(
        stage(arrival_counts.select(*sla_key, "month").distinct()), sla_key
    )
    tracked_months = months.where(col("month") >= month_key(col("tracked_since")))
    total_count = col("observations")
    late_count = col("late")
    error_budget = total_count * (100 - col("availability_target_pct")) / 100
    return (
        _sum_since_tracking_start(
            tracked_months,
            arrival_counts,
            [*sla_key, "month"],
            ["observations", "late"],
            "client_id",
        )
        .groupBy("client_id", "month")
        .agg(F.sum(total_count).alias("observations"), F.sum(late_count).alias("late"))
        .where(total_count > 0)
        .join(terms, "client_id")
        .select(
            "client_id",
            "client_code",
            "month",
            total_count,
            late_count,
            ratio(total_count - late_count, total_count).alias("on_time_share"),
            ratio(late_count, error_budget).alias("error_budget_used"),
            (late_count > error_budget).alias("is_breach"),
            when(late_count > error_budget, col("penalty_usd_per_breach"))
            .otherwise(0)
            .alias("penalty_usd"),
        )
    )


def _sum_since_tracking_start(
    trackings: DataFrame,
    event_counts: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    client_col: str,
) -> DataFrame:
    """For each tracking, sum ``count_cols`` over ``event_counts`` with the same key at or after ``tracked_since``."""
    starts = trackings.withColumnRenamed("tracked_since", "event_time").withColumns(
        dict.fromkeys(count_cols, lit(0))
    )
    timeline = stage(
        union_all([event_counts.withColumn("is_tally", lit(True)), starts])
    )
    reverse_series = Series.of(
        timeline, keys, ["event_time", "is_tally", client_col], descending=True
    )
    return reverse_series.with_running_sum(
        **{name: col(name) for name in count_cols}
    ).rows.dropna(subset=client_col)
