"""End-to-end daily load from raw lines to the price mart, optionally holding days with contract drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from priceloom.feed.core import (
    category_prices,
    select_valid_records,
    upsert_core,
    with_quarantine_reason,
)
from priceloom.feed.drift import (
    HELD_DAYS_TABLE,
    hold_alerts,
    monitor_schema_drift,
    find_drifting_rules,
    with_deviations,
)
from priceloom.feed.staging import (
    QUARANTINE_COLUMNS,
    STAGING_COLUMNS,
    quarantine_alerts,
)
from priceloom.feed.store import FeedStore, list_feed_days, is_in_days, require_days
from priceloom.feed.validation import (
    CURRENT_CONTRACT,
    Contract,
    check_contract,
    parse_lines,
)
from priceloom.operators.joins import union_all
from priceloom.session import run_concurrently
from priceloom.sources.files import Folder
from priceloom.sources.formats import PARQUET
from priceloom.sources.scratch import stage
from priceloom.sources.stored import partition_value

# Completion markers: a day is listed here only while its partitions in all other tables are complete.
COMPLETED = "completed_days"
LINE_TABLES = ("staging", "malformed")


def load_days(
    store: FeedStore,
    lines: DataFrame,
    days: Sequence[date],
    contract: Contract = CURRENT_CONTRACT,
    hold_drift: bool = False,
) -> list[date]:
    """Stage, validate and load ``days``; write their lake partitions, mart rows and alerts, and audit the run.

    With ``hold_drift``, a day that is not yet loaded is fully quarantined if too many records fail the same rule.
    Regardless of ``hold_drift``, a held day remains held until it passes ``contract``. Returns the held days.
    """
    if hold_drift:
        return _run_load(
            store,
            lines,
            days,
            contract,
            holdable=store.missing_days("core", find_pending_days(store, days)),
        )
    return _run_load(store, lines, days, contract, holdable=held_days(store))


def release_days(store: FeedStore, lines: DataFrame, days: Sequence[date]) -> None:
    """Load valid records for ``days`` regardless of the failure rate. Invalid records stay quarantined with reasons."""
    _run_load(store, lines, days, CURRENT_CONTRACT, holdable=[])


def held_days(store: FeedStore) -> list[date]:
    return list(map(date.fromisoformat, store.table(HELD_DAYS_TABLE).partitions()))


def find_unfinished_days(store: FeedStore, days: Sequence[date]) -> list[date]:
    """Return the ``days`` a recovery run must load: those never loaded or whose last load was interrupted."""
    return store.missing_days(COMPLETED, days)


def find_pending_days(store: FeedStore, days: Sequence[date]) -> list[date]:
    """Return the subset of ``days`` that are unfinished or held."""
    return sorted(
        {*find_unfinished_days(store, days), *held_days(store)}.intersection(days)
    )


def _run_load(
    store: FeedStore,
    lines: DataFrame,
    days: Sequence[date],
    contract: Contract,
    holdable: Sequence[date],
) -> list[date]:
    with store.audited_run("daily_load", days):
        checked_df = check_contract(
            with_deviations(parse_lines(lines.where(is_in_days(days)))), contract
        )
        staged_df = _stage_lines(store, with_quarantine_reason(checked_df), days)
        counts_df = stage(
            staged_df.groupBy("dt", "stage", "failed_rules", "deviations").count()
        )
        holds_df = find_drifting_rules(counts_df.where(is_in_days(holdable)))
        days_on_hold = list_feed_days(holds_df) if holdable else []
        run_concurrently(
            store.spark,
            [
                lambda: _write_quarantine(
                    store, staged_df, counts_df, days, days_on_hold
                ),
                lambda: _publish(
                    store, staged_df, [day for day in days if day not in days_on_hold]
                ),
                lambda: monitor_schema_drift(store, counts_df, days),
            ],
        )
        if days_on_hold:
            store.replace_days(days_on_hold, hold_alerts=hold_alerts(store, holds_df))
        if holdable or store.table(HELD_DAYS_TABLE).exists():
            store.table(HELD_DAYS_TABLE).replace_partitions(holds_df, days)
        store.table(COMPLETED).replace_partitions(
            counts_df.groupBy("dt").agg(F.sum("count").alias("lines")), days
        )
    return days_on_hold


def _stage_lines(
    store: FeedStore, checked_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Materialize the checked lines into ``LINE_TABLES`` in one pass, so later steps can reuse the typed columns."""
    temp_dir = store.table("staging").folder_beside()
    routed_df = checked_df.withColumn(
        "table", when(col("failed_rules").isNull(), "malformed").otherwise("staging")
    )
    PARQUET.write(routed_df, temp_dir, ["table", "dt"])
    partition_names = (
        name
        for table in LINE_TABLES
        for name in Folder(store.spark, temp_dir).names(f"table={table}")
    )
    require_days(
        days, [date.fromisoformat(partition_value(name)) for name in partition_names]
    )
    store.table(COMPLETED).drop_partitions(days)
    for table in LINE_TABLES:
        store.table(table).adopt_partitions(
            f"{temp_dir}/table={table}", checked_df.select(STAGING_COLUMNS).schema, days
        )
    return union_all(
        store.table(table).read(days, checked_df.schema) for table in LINE_TABLES
    )


def _write_quarantine(
    store: FeedStore,
    staged_df: DataFrame,
    counts_df: DataFrame,
    days: Sequence[date],
    days_on_hold: Sequence[date],
) -> None:
    rejected_df = staged_df.where(
        col("stage").isNotNull() | is_in_days(days_on_hold)
    ).select(QUARANTINE_COLUMNS)
    rejected_df = rejected_df.fillna({"stage": "hold", "reason": "contract_drift"})
    store.replace_days(
        days, quarantine=rejected_df, quarantine_alerts=quarantine_alerts(counts_df)
    )


def _publish(store: FeedStore, staged_df: DataFrame, days: Sequence[date]) -> None:
    upsert_core(store, select_valid_records(staged_df), days)
    core_df = store.read("core", days)
    store.replace_days(days, lake=core_df, mart=category_prices(core_df))
