"""Queries that run the feed jobs for all days in a data directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from priceloom.feed import core, drift, silver, staging
from priceloom.feed.daily_load import load_days, find_pending_days, release_days
from priceloom.feed.store import FeedStore, list_feed_days
from priceloom.feed.validation import CONTRACT_VERSIONS, parse_lines
from priceloom.functions.money import total
from priceloom.operators.joins import union_all
from priceloom.session import run_concurrently
from priceloom.sources.lines import unpack_lines
from priceloom.sources.scratch import new_output_dir, stage
from priceloom.sources.tables import literal_rows, read_table

# JSON keys that were added, were removed or changed type over the feed's history.
DRIFTING_KEYS = ("price", "currency", "currency_code", "seller_rating")


def feed_daily_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily load and return the stored price mart by day, category and currency."""
    store, lines, days = _prepare_load(spark, data_dir)
    load_days(store, lines, days)
    return store.read("mart")


def feed_quarantine_and_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quarantine stage and reason, if any, and whether its day triggered an alert."""
    store, lines, days = _prepare_load(spark, data_dir)
    staging.stage_or_quarantine(store, lines, days)
    return staging.read_staging_outcomes(store)


def feed_contract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized price and all failed contract rules for each record."""
    store, lines, days = _prepare_load(spark, data_dir)
    core.enforce_contract(store, lines, days)
    return core.read_validation_results(store)


def feed_core_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day and return the core table. Keys never span days, so the upserts can run concurrently."""
    store, lines, days = _prepare_load(spark, data_dir)
    core.enforce_contract(store, lines, days)
    upsert = partial(core.upsert_core, store, store.read("accepted"))
    upsert(days[:1])
    run_concurrently(spark, [partial(upsert, [day]) for day in days[1:]])
    return store.read("core")


def feed_schema_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, type mismatches and unknown fields per day, and flag new drift."""
    store, lines, days = _prepare_load(spark, data_dir)
    counts_df = (
        drift.with_deviations(parse_lines(lines)).groupBy("dt", "deviations").count()
    )
    drift.monitor_schema_drift(store, stage(counts_df), days)
    drift.hold_drifting_days(store, days)
    return drift.build_drift_report(store)


def feed_drift_hold_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's status after a load with each contract version and after releasing any days still held."""
    store, lines, days = _prepare_load(spark, data_dir)
    reports = []
    for run_no, contract in enumerate([*CONTRACT_VERSIONS.values(), None], start=1):
        pending_days = find_pending_days(store, days)
        days_on_hold = []
        if contract:
            days_on_hold = load_days(
                store, lines, pending_days, contract, hold_drift=True
            )
        else:
            release_days(store, lines, pending_days)
        status_by_day = dict.fromkeys(
            pending_days, "released" if reports else "loaded"
        ) | dict.fromkeys(days_on_hold, "held")
        rows = [(run_no, day, status_by_day.get(day, "unchanged")) for day in days]
        status_df = literal_rows(spark, rows, "run_no int, dt date, status string")
        holds_df = (
            store.read(drift.HELD_DAYS_TABLE)
            if days_on_hold
            else literal_rows(spark, [], "dt date, drift_rules string")
        )
        totals_df = (
            store.read("core")
            .groupBy("dt")
            .agg(count("*"), total("price"))
            .toDF("dt", "core_rows", "price_sum")
        )
        reports.append(
            stage(
                status_df.join(holds_df, "dt", "left")
                .join(totals_df, "dt", "left")
                .fillna("")
                .fillna(0)
            )
        )
    return union_all(reports).select(
        "run_no", "dt", "status", "drift_rules", "core_rows", "price_sum"
    )


def feed_silver_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and return daily row counts and the number of rows populating each drifting key."""
    store = FeedStore(spark, new_output_dir(spark, "feed"))
    lines = read_table(spark, data_dir, "daily_feed")
    silver.build_days(store, unpack_lines(lines, folder_by="dt"), list_feed_days(lines))
    return silver.compute_key_coverage(store.read("silver"), DRIFTING_KEYS)


def _prepare_load(
    spark: SparkSession, data_dir: str
) -> tuple[FeedStore, DataFrame, list[date]]:
    """Return an empty store, the feed's lines and the days they cover."""
    lines = read_table(spark, data_dir, "daily_feed")
    return FeedStore(spark, new_output_dir(spark, "feed")), lines, list_feed_days(lines)
