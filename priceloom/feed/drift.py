"""Detect schema drift in the feed and distinguish it from occasional invalid records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from priceloom.feed.store import FeedStore
from priceloom.feed.validation import ORIGINAL_FIELDS
from priceloom.functions.json_records import has_value
from priceloom.functions.json_values import as_number, is_present

# A deviation counts as drift when it affects more than this fraction of a day's records.
DRIFT_THRESHOLD = 0.2
DRIFT_ALERT = "contract_drift"
# Days that the daily load does not publish until they pass a contract or are manually released.
HELD_DAYS_TABLE = "held_days"


def with_deviations(parsed_df: DataFrame) -> DataFrame:
    """Add each record's ``deviations`` from the original schema (e.g. ``missing:title``); null for malformed lines."""
    record = col("record")
    # Map each field to (is populated, typed value). The value is null if its type differs from the original schema.
    field_checks = {
        name: (has_value(record, name), record[name]) for name in ORIGINAL_FIELDS
    }
    field_checks["price"] = (is_present(record["price"]), as_number(record["price"]))
    field_deviations = (
        when(~is_populated, f"missing:{name}")
        .when(value.isNull(), f"wrong_type:{name}")
        .otherwise("")
        for name, (is_populated, value) in field_checks.items()
    )
    unknown_key_deviations = transform(
        "added_keys", lambda key: concat(lit("unknown:"), key)
    )
    deviations = concat(
        array_remove(array(*field_deviations), ""), unknown_key_deviations
    )
    return parsed_df.withColumn("deviations", when(record.isNotNull(), deviations))


def compute_deviation_rates(counts_df: DataFrame) -> DataFrame:
    """Return each deviation's daily count, rate and drift flag, given a record ``count`` per day and ``deviations``."""
    entry_parts = split("entry", ":", 2)
    deviation_columns = {"deviation": entry_parts[0], "field": entry_parts[1]}
    rates_df = _compute_daily_shares(counts_df, col("deviations")).withColumns(
        deviation_columns
    )
    return rates_df.select("dt", "field", "deviation", "records", "share", "is_drift")


def find_drifting_rules(counts_df: DataFrame) -> DataFrame:
    """Return each drifting day's comma-separated ``drift_rules``, given a ``count`` per day and ``failed_rules``."""
    drift_df = _compute_daily_shares(
        counts_df, array_remove(split("failed_rules", ","), "")
    ).where("is_drift")
    return drift_df.groupBy("dt").agg(
        array_join(sort_array(collect_list("entry")), ",").alias("drift_rules")
    )


def monitor_schema_drift(
    store: FeedStore, counts_df: DataFrame, days: Sequence[date]
) -> None:
    """Write the deviation rates for ``days`` and alert on new drift."""
    store.replace_days(days, deviations=compute_deviation_rates(counts_df))
    alerts_df = _changes(build_drift_report(store).where("is_new")).select(
        "dt", lit(DRIFT_ALERT).alias("alert"), "changes"
    )
    # Reloading a day can change when a drift first appears, so rewrite the alerts for all days.
    store.replace_days(
        sorted({*map(str, days), *store.table("deviations").partitions()}),
        drift_alerts=alerts_df,
    )


def hold_drifting_days(store: FeedStore, days: Sequence[date]) -> None:
    """Hold the ``days`` whose stored deviations exceed the drift threshold, and record the affected fields."""
    drift_fields = array_join(sort_array(collect_set("field")), ",").alias(
        "drift_rules"
    )
    drift_df = store.read("deviations", days).where("is_drift")
    store.table(HELD_DAYS_TABLE).replace_partitions(
        drift_df.groupBy("dt").agg(drift_fields), days
    )


def hold_alerts(store: FeedStore, holds_df: DataFrame) -> DataFrame:
    """Build one alert per held day with its failed rules and any schema ``changes``."""
    changes_df = _changes(store.read("deviations").where("is_drift"))
    return holds_df.join(changes_df, "dt", "left").select(
        "dt", lit(DRIFT_ALERT).alias("alert"), "drift_rules", "changes"
    )


def build_drift_report(store: FeedStore) -> DataFrame:
    """Return all stored deviations, with ``is_new`` marking the first day each exceeded the drift threshold."""
    first_drift_day = F.min(when(col("is_drift"), col("dt"))).over(
        Window.partitionBy("field", "deviation")
    )
    return store.read("deviations").withColumn(
        "is_new", col("dt").eqNullSafe(first_drift_day)
    )


def _compute_daily_shares(counts_df: DataFrame, entries: Column) -> DataFrame:
    """Count ``records`` per day and element of ``entries``, and their ``share`` of records with a non-null array."""
    # Append a null entry to every array so the same aggregation also produces the daily totals.
    exploded_df = counts_df.withColumn(
        "entry", explode(array_append(entries, lit(None).cast("string")))
    )
    entry_counts_df = exploded_df.groupBy("dt", "entry").agg(
        F.sum("count").alias("records")
    )
    totals_df = entry_counts_df.where(col("entry").isNull()).select(
        "dt", col("records").alias("total")
    )
    shares_df = (
        entry_counts_df.dropna(subset="entry")
        .join(totals_df, "dt")
        .withColumn("share", col("records") / col("total"))
    )
    return shares_df.withColumn("is_drift", col("share") > DRIFT_THRESHOLD)


def _changes(deviations_df: DataFrame) -> DataFrame:
    changes = sort_array(collect_list(struct("field", "deviation", "share")))
    return deviations_df.groupBy("dt").agg(changes.alias("changes"))
