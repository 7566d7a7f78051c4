"""Reruns, failures and side outputs of the feed jobs. The feed lines, broken ones too, are made up for the tests."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import to_json, udf

from priceloom.feed import core, daily_load, drift, silver, staging
from priceloom.feed.store import FeedStore, MissingDayError, RawFeed
from priceloom.feed.validation import CONTRACT_VERSIONS, parse_lines
from priceloom.sources.lines import unpack_lines
from tests.awkward_rows import FEED_RECORD
from tests.comparison import assert_rows, collect_sorted_rows

FIRST, SECOND, THIRD = DAYS = [date(2025, 6, day) for day in (1, 2, 3)]


def record(day: date, **changes) -> tuple[date, str]:
    return day, json.dumps(FEED_RECORD | {"scraped_at": f"{day}T10:00:00Z"} | changes)


@pytest.fixture
def store(spark, root):
    return FeedStore(spark, root)


@pytest.fixture
def feed(frame):
    def build(*lines: tuple[date, str]):
        return frame(
            [(day, n, line) for n, (day, line) in enumerate(lines)],
            "dt date, line_no bigint, line string",
        )

    return build


def test_daily_load_populates_all_tables_and_is_idempotent(store, feed):
    lines = feed(
        record(FIRST),
        record(FIRST, price=12),
        record(SECOND, price="$7.00"),
        record(SECOND, price="$0.00", currency="XXX"),
        (SECOND, "{broken"),
    )
    daily_load.load_days(store, lines, [FIRST, SECOND])
    assert_rows(store.read("lake").select("dt", "price"), [(FIRST, 12), (SECOND, 7)])
    assert_rows(
        store.read("quarantine").select("stage", "reason"),
        [("contract", "currency,price"), ("ingest", "malformed")],
    )
    assert_rows(store.read("quarantine_alerts"), [(SECOND, 1, 1, 3, 2 / 3)])
    assert_rows(
        store.read("drift_alerts"),
        [(SECOND, "contract_drift", [("price", "wrong_type", 1.0)])],
    )
    assert daily_load.held_days(store) == []

    table_names = [
        "staging",
        "quarantine",
        "quarantine_alerts",
        "drift_alerts",
        "core",
        "lake",
        "mart",
    ]
    rows_before = [collect_sorted_rows(store.read(name)) for name in table_names]
    daily_load.load_days(store, lines, [SECOND])
    assert [
        collect_sorted_rows(store.read(name)) for name in table_names
    ] == rows_before
    assert_rows(
        store.runs.read().select("days", "status"),
        [([FIRST, SECOND], "success"), ([SECOND], "success")],
    )


def test_failed_load_is_audited_and_only_unfinished_days_need_recovery(
    store, feed, monkeypatch
):
    lines = feed(*map(record, DAYS))
    daily_load.load_days(store, lines, [FIRST, SECOND])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily_load, "category_prices", lambda df: 1 / 0)
        daily_load.load_days(store, lines, [SECOND])
    assert_rows(
        store.failure_alerts.read().select("days", "status"), [([SECOND], "failed")]
    )

    assert daily_load.find_unfinished_days(store, DAYS) == [SECOND, THIRD]
    daily_load.load_days(store, lines, [SECOND, THIRD])
    assert daily_load.find_unfinished_days(store, DAYS) == []
    assert_rows(
        store.read("mart").select("dt", "n_records"), [(day, 1) for day in DAYS]
    )


def test_missing_day_fails_run_and_preserves_existing_data(store, feed):
    staging.stage_or_quarantine(store, feed(record(FIRST)), [FIRST])
    with pytest.raises(MissingDayError, match="2025-06-01"):
        staging.stage_or_quarantine(store, feed(record(SECOND)), [FIRST, SECOND])
    assert_rows(store.read("staging").select("dt"), [(FIRST,)])
    assert "MissingDayError" in store.failure_alerts.read().first().error


def test_empty_raw_directory_raises_missing_day_error(spark, store, tmp_path):
    (tmp_path / "raw").mkdir()
    with pytest.raises(MissingDayError):
        daily_load.load_days(
            store, RawFeed(spark, str(tmp_path / "raw")).lines([FIRST]), [FIRST]
        )


def test_quarantine_rate_alerts_only_above_three_percent(store, feed):
    lines = feed(
        *[record(FIRST)] * 97,
        *[(FIRST, "")] * 3,
        *[record(SECOND)] * 96,
        *[(SECOND, "")] * 3,
    )
    staging.stage_or_quarantine(store, lines, [FIRST, SECOND])
    assert_rows(store.read("quarantine_alerts").select("dt"), [(SECOND,)])


def test_repair_reloads_only_missing_partitions(store, feed):
    lines = feed(record(FIRST), record(SECOND), (THIRD, "no record all day"))
    raw_staging = staging.RawStaging(store)
    raw_staging.load(lines, DAYS)
    store.table("staging").drop_partitions([SECOND])
    files_before = store.read("staging").inputFiles()

    assert raw_staging.repair(lines) == [SECOND]
    assert raw_staging.repair(lines) == []
    assert set(files_before) < set(store.read("staging").inputFiles())
    assert_rows(
        raw_staging.summary(),
        [(FIRST, 1, 1, 0, 0, 1), (SECOND, 1, 1, 0, 1, 2), (THIRD, 1, 0, 1, None, 1)],
    )


def test_upsert_updates_matching_keys_and_preserves_others(store, feed):
    batches = [
        feed(record(FIRST, product_url="/products/2"), record(FIRST)),
        feed(record(FIRST, price=9.99)),
    ]
    for lines in batches:
        core.enforce_contract(store, lines, [FIRST])
        core.upsert_core(store, store.read("accepted"), [FIRST])
    assert_rows(
        store.read("core").select("product_url", "price"),
        [("/products/1", Decimal("9.99")), ("/products/2", 10)],
    )


def test_silver_preserves_json_keys_and_types_per_day(store, feed):
    lines = feed(
        (FIRST, '{"price":1.5}'),
        (FIRST, '{ "price": 1.50 }'),
        (SECOND, '{"price":"$2","new":null,"Odd key":1}'),
    )
    raw_dir = unpack_lines(lines, folder_by="dt")
    for days in ([FIRST, SECOND], [FIRST]):
        silver.build_days(store, raw_dir, days)
    assert_rows(
        store.read("silver").select(
            "dt",
            *map(to_json, ["price", silver.get_record_value("new"), silver.OTHER_KEYS]),
        ),
        [
            (FIRST, "1.5", None, "{}"),
            (SECOND, '"$2"', "null", '{"Odd key":1,"new":null}'),
        ],
    )
    assert store.spark.read.parquet(f"{store.root}/silver").count() == 2
    with pytest.raises(MissingDayError):
        silver.build_days(store, raw_dir, [THIRD])


def test_silver_preserves_hundreds_of_extra_keys(store, feed):
    extra_fields = {f"a{n}": n for n in range(300)}
    silver.build_days(
        store,
        unpack_lines(feed(record(FIRST, price=7, **extra_fields)), folder_by="dt"),
        [FIRST],
    )
    price, other_keys = (
        store.read("silver")
        .select(to_json("price"), to_json(silver.OTHER_KEYS))
        .first()
    )
    assert (price, json.loads(other_keys)) == ("7", extra_fields)


def test_day_with_contract_drift_is_held_until_released(store, feed):
    # The violation rate is 20% on the first day, just within the threshold, and 25% on the second.
    within_threshold = [*[record(FIRST)] * 4, record(FIRST, price="$7")]
    lines = feed(
        *within_threshold, *[record(SECOND)] * 3, record(SECOND, extra=1), (SECOND, "")
    )
    assert daily_load.load_days(
        store, lines, [FIRST, SECOND], CONTRACT_VERSIONS[1], hold_drift=True
    ) == [SECOND]
    assert_rows(
        store.read("hold_alerts"),
        [(SECOND, "contract_drift", "unknown_key", [("extra", "unknown", 0.25)])],
    )
    assert daily_load.load_days(
        FeedStore(store.spark, store.root), lines, [SECOND]
    ) == [SECOND]
    assert store.read(
        "quarantine", [SECOND]
    ).count() == 5 and daily_load.find_unfinished_days(store, DAYS) == [THIRD]
    assert (
        store.table("core").partitions()
        == store.table("mart").partitions()
        == [str(FIRST)]
    )

    files_before = store.read("core").inputFiles()
    for _ in range(2):
        daily_load.release_days(store, lines, [SECOND])
        assert_rows(
            store.read("mart").select("dt", "n_records"), [(FIRST, 1), (SECOND, 1)]
        )
        assert_rows(
            store.read("quarantine", [SECOND]).select("reason"),
            [("malformed",), ("unknown_key",)],
        )
    assert (
        daily_load.held_days(store) == []
        and store.read("core", [FIRST]).inputFiles() == files_before
    )


def test_schema_monitor_holds_drifting_days(store, feed):
    records = drift.with_deviations(
        parse_lines(feed(record(FIRST), record(SECOND, price="$7")))
    )
    drift.monitor_schema_drift(
        store, records.groupBy("dt", "deviations").count(), [FIRST, SECOND]
    )
    drift.hold_drifting_days(store, [FIRST, SECOND])
    assert daily_load.held_days(store) == [SECOND]


def test_daily_load_scans_input_once(spark, store, feed):
    read_count = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda line: read_count.add(1) or line).asNondeterministic()
    daily_load.load_days(
        store,
        feed(record(FIRST), (FIRST, "")).withColumn("line", count_reads("line")),
        [FIRST],
    )
    assert read_count.value == 2
