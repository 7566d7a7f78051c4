"""Crashes, redelivery and late events. The change messages are made up for the tests."""

import base64
import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from priceloom.cdc.envelopes import decode_base64_decimal
from priceloom.cdc.replica import OfferReplica, reconcile
from priceloom.sources.stored import MergeOnReadTable
from priceloom.streaming import prices
from priceloom.streaming.log import EventLog
from priceloom.streaming.monitoring import LagMonitor, audit_delivery
from priceloom.streaming.sessions import Sessionizer
from priceloom.streaming.sinks import Materializer, append_to_log
from tests.comparison import assert_rows, collect_sorted_rows

START = datetime(2025, 7, 1)
UPDATE_SCHEMA = (
    "seq bigint, product_id bigint, category string, price decimal(12,2), currency string, in_stock boolean,"
    " event_ts timestamp_ntz"
)
MARTS = [prices.CATEGORY_TOTALS, prices.WINDOW_TOTALS, prices.LAST_PUBLISHED]


def timestamp_at_minute(minute: int) -> datetime:
    return START + timedelta(minutes=minute)


@pytest.fixture
def updates(frame):
    """Return a factory that builds price events from sequence numbers; a higher seq has an earlier event time."""
    return lambda *seqs: frame(
        [
            (n, n % 2, None, Decimal(n), "USD", True, timestamp_at_minute(-100 * n))
            for n in seqs
        ],
        UPDATE_SCHEMA,
    )


@pytest.fixture
def log(spark, root):
    return EventLog(spark, f"{root}/log", UPDATE_SCHEMA)


@pytest.mark.parametrize("tables_reached", [1, 3])
def test_batch_is_applied_exactly_once_after_crash(
    spark, root, log, updates, monkeypatch, tables_reached
):
    original_merge = MergeOnReadTable.merge
    tables_to_merge = [view.name for view in MARTS[:tables_reached]]

    def merge_and_crash(table, *args):
        if table.stored.root.rpartition("/")[2] in tables_to_merge:
            original_merge(table, *args)
        raise ConnectionError("made up for the test")

    def restart_materializer() -> Materializer:
        materializer = Materializer(
            spark, f"{root}/marts", MARTS, prices.EVENT_DEDUP_KEYS
        )
        materializer.catch_up(log.stream())
        return materializer

    log.publish(updates(1, 2, 2))
    restart_materializer()
    log.publish(updates(4, 1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeOnReadTable, "merge", merge_and_crash)
        restart_materializer()
    log.publish(updates(3, 4, 2))
    marts = restart_materializer()
    for view in MARTS:
        assert_rows(marts.read(view), collect_sorted_rows(view.of(updates(1, 2, 3, 4))))


def test_redelivery_horizon_drops_duplicates_and_keeps_late_events(
    spark, root, log, updates
):
    totals = Materializer(
        spark,
        f"{root}/marts",
        [prices.WINDOW_TOTALS],
        prices.EVENT_DEDUP_KEYS,
        timedelta(days=1),
    )
    query = totals.follow(log.stream(), timedelta(milliseconds=100))
    try:
        for seqs in [(1, 2), (2, 900), (1, 5000)]:
            log.publish(updates(*seqs))
            query.processAllAvailable()
    finally:
        query.stop()
    totals.catch_up(log.stream())
    assert_rows(
        totals.read(prices.WINDOW_TOTALS),
        collect_sorted_rows(prices.WINDOW_TOTALS.of(updates(1, 2, 900, 5000))),
    )


def test_output_log_can_be_streamed_without_duplicates(spark, root, log, updates):
    for seqs in [(1, 2), (2, 3, 1)]:
        log.publish(updates(*seqs))
        output = append_to_log(
            prices.deduplicate_and_add_cents(log.stream(max_files_per_batch=2)),
            f"{root}/first",
        )
    downstream = append_to_log(
        spark.readStream.schema(output.schema).parquet(f"{root}/first/output"),
        f"{root}/second",
    )
    assert_rows(downstream.select("price_cents"), [(100,), (200,), (300,)])


def test_late_event_merges_two_sessions(spark, frame, root):
    schema = "event_id bigint, user_id bigint, ts timestamp_ntz"
    log = EventLog(spark, f"{root}/log", schema)
    sessions = Sessionizer(spark, f"{root}/sessions", timedelta(minutes=30))

    log.publish(
        frame([(1, 7, timestamp_at_minute(0)), (2, 7, timestamp_at_minute(60))], schema)
    )
    sessions.catch_up(log.stream())
    assert sessions.read().count() == 2

    log.publish(
        frame([(3, 7, timestamp_at_minute(30)), (1, 7, timestamp_at_minute(0))], schema)
    )
    sessions.catch_up(log.stream())
    assert_rows(
        sessions.read(), [(7, timestamp_at_minute(0), timestamp_at_minute(60), 3)]
    )


def test_redelivered_change_does_not_restore_deleted_offer(spark, frame, root):
    def make_message(
        offer_id: int, offset: int, op: str | None, **after_image
    ) -> tuple:
        return (
            offer_id,
            0,
            offset,
            op and json.dumps({"op": op, "after": after_image or None}),
        )

    schema = "offer_id bigint, log_partition int, log_offset bigint, envelope string"
    snapshot = [
        make_message(1, 0, "r", price="BOI="),
        make_message(2, 1, "r", price="BOI="),
        make_message(3, 2, "r", price="/w=="),
    ]
    deletes = [
        make_message(1, 3, "d"),
        make_message(1, 4, None),
        make_message(2, 5, "d"),
    ]
    log = EventLog(spark, f"{root}/log", schema)
    replica = OfferReplica(spark, f"{root}/replica")
    for messages in (
        [*snapshot, *deletes],
        [make_message(2, 6, "c", price="AQ==", discount_pct="ZA=="), *snapshot],
    ):
        log.publish(frame(messages, schema))
        replica.catch_up(log.stream())

    offers = replica.offers().select(
        "offer_id", "price", "discount_pct", "applied_changes"
    )
    assert_rows(offers, [(2, Decimal("0.01"), 1, 3), (3, Decimal("-0.01"), None, 1)])
    assert replica.applied_changes() == 6
    assert_rows(
        reconcile(offers, offers.where("offer_id = 2")),
        [(3, "missing", None, Decimal("-0.01"), None)],
    )


def test_binary_decimals_of_any_width_round_trip(frame):
    unscaled_values = [
        0,
        1,
        -1,
        127,
        128,
        -128,
        -129,
        10**12 - 1,
        1 - 10**12,
        10**12,
        2**63,
        -(2**63),
        2**64 + 1,
    ]
    cases = [
        (
            base64.b64encode(unscaled.to_bytes(width, signed=True)).decode(),
            Decimal(unscaled) / 100 if abs(unscaled) < 10**12 else None,
        )
        for unscaled in unscaled_values
        for width in range(unscaled.bit_length() // 8 + 1, 13)
    ]
    df = frame([case[:1] for case in cases], "text string")
    assert_rows(
        df.select("text", decode_base64_decimal(df.text, "decimal(12,2)")), cases
    )


def test_lag_is_recorded_once_and_alerts_only_above_threshold(spark, frame, root):
    high_watermarks = frame(
        [(0, 10), (1, 5), (2, 4)], "log_partition int, high_watermark bigint"
    )
    monitor = LagMonitor(spark, root, max_lag=7)
    for snapshot_id, offset in [(1, 7), (2, 8), (1, 0)]:
        monitor.record(
            snapshot_id,
            high_watermarks,
            frame([(0, offset), (2, 9)], "log_partition int, committed_offset bigint"),
        )
    second_snapshot = (
        monitor.snapshots.read()
        .where("snapshot_id = 2")
        .select("committed_offset", "lag", "alert")
    )
    assert_rows(second_snapshot, [(8, 2, False), (-1, 5, False), (9, 0, False)])
    assert_rows(monitor.alerts.read(), [(1, 8)])


def test_delivery_audit_detects_missing_event(frame):
    schema = "log_partition int, seq bigint, log_offset bigint"
    audit = audit_delivery(
        frame([(0, 1, 0), (0, 2, 1)], schema), frame([(0, 2, 1), (0, 2, 1)], schema)
    )
    assert_rows(audit, [(0, 1, 1, 1, 1, 2)])
