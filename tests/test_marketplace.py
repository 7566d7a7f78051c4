"""Test marketplace reports on small event logs with ties and boundary cases, against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from priceloom.marketplace import clients, reports
from priceloom.marketplace.delivery import ClientFeeds, compute_monthly_availability
from priceloom.marketplace.warehouse import StarSchema
from priceloom.sources.schemas import TABLE_SCHEMAS
from tests.comparison import assert_rows, collect_sorted_rows

NOON = datetime(2025, 4, 30, 12)
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def event(
    kind: str, event_time: datetime, delay: timedelta = timedelta(), **fields
) -> dict:
    defaults = {"shop_code": "s", "product_code": "p", "currency": "USD"}
    return (
        {
            "event_type": kind,
            "event_time": event_time,
            "ingested_at": event_time + delay,
        }
        | defaults
        | fields
    )


def price(event_time: datetime, amount: str = "10", **fields) -> dict:
    return event("price_observed", event_time, price=Decimal(amount), **fields)


@pytest.fixture
def log(frame):
    """Return an event log builder that assigns event IDs in argument order."""
    columns = StructType.fromDDL(TABLE_SCHEMAS["shop_events"]).names[1:]

    def build(*events: dict):
        return frame(
            [(n, *map(fields.get, columns)) for n, fields in enumerate(events)],
            TABLE_SCHEMAS["shop_events"],
        )

    return build


def test_latest_prices_keep_first_ingested_duplicate(log):
    duplicates = (
        price(NOON, "1", delay=HOUR),
        price(NOON, "2", currency="EUR"),
        price(NOON, "3"),
    )
    events = log(*duplicates, price(NOON - DAY, delay=9 * DAY))
    assert_rows(reports.get_latest_prices(events), [("p", "s", NOON, Decimal("2.16"))])


def test_dimension_change_takes_effect_exactly_at_event_time(
    spark, log, root, at_any_size
):
    events = log(
        event("shop_registered", NOON - DAY, country="DE", tier="bronze"),
        event("shop_tier_changed", NOON, tier="silver"),
        event("shop_tier_changed", NOON, tier="gold"),
        price(NOON - TICK, "1"),
        price(NOON, "2"),
        event("product_discovered", NOON - TICK, product_code="early"),
        event("product_discovered", NOON, brand="Acme"),
    )
    by_tier = reports.prices_by_country_and_tier(events, NOON.date(), MAY.date())
    assert_rows(by_tier, [("DE", "bronze", 1, 1), ("DE", "gold", 1, 2)])
    assert_rows(
        reports.count_discoveries_in_tier(events, "gold"),
        [(False, "s", 1), (True, "TOTAL", 1)],
    )
    star = StarSchema(spark, root)
    star.rebuild(events)
    assert_rows(
        star.observations().select("price_usd", "tier", "brand"),
        [(1, "bronze", None), (2, "gold", "Acme")],
    )


def test_daily_price_stats_use_half_open_intervals(log):
    events = log(
        price(MAY - TICK, "9"),
        price(MAY, "1"),
        price(MAY + DAY - TICK, "2"),
        price(MAY + 2 * DAY, "9"),
    )
    expected = [
        ("p", date(2025, 5, 1), 2, 1, 2, Decimal("1.5")),
        ("p", date(2025, 5, 2), 0, None, None, None),
    ]
    assert_rows(reports.daily_price_stats(events, MAY.date(), 2), expected)


def test_event_arriving_exactly_at_cutoff_is_not_late(log):
    events = log(
        price(NOON, "1", delay=12 * HOUR),
        price(NOON + TICK, "3", delay=DAY),
        price(NOON + HOUR, "5", delay=DAY + TICK),
    )
    assert_rows(
        reports.monthly_restatement(events, 2025), [("2025-04", None, 3, 3, 1, 1)]
    )
    grand_total = reports.late_arrival_rates(events, DAY).where("total_level = 3")
    assert_rows(grand_total, [(3, "ALL", "ALL", 3, 1, Decimal("0.3333"))])


def test_brand_reports_use_point_in_time_values_and_break_ties_by_name(log):
    events = log(
        event("product_discovered", NOON, brand="Zed"),
        event("product_discovered", NOON + TICK, shop_code="other", brand="Ignored"),
        event("product_attrs_changed", MAY, brand="Acme"),
        event("product_attrs_changed", JUNE + TICK, brand="Late"),
        price(MAY - TICK),
        price(MAY),
    )
    assert_rows(
        reports.quarterly_top_brands(events, 2025, 5),
        [("2025-Q2", 1, "Acme", 1), ("2025-Q2", 2, "Zed", 1)],
    )
    assert_rows(
        reports.compare_brands_at_dates(events, MAY.date(), JUNE.date()),
        [("p", "Acme", "Acme", False)],
    )


def test_shops_renamed_before_excludes_rename_at_cutoff(log):
    events = log(
        event("shop_renamed", MAY - TICK, shop_name="then"),
        event("shop_renamed", JUNE, shop_name="now"),
        event("shop_renamed", MAY, shop_code="other", shop_name="too late"),
    )
    assert_rows(
        reports.shops_renamed_before(events, MAY.date()), [("s", "then", "now", True)]
    )


def test_listing_status_uses_latest_event(log):
    events = log(
        event("product_delisted", NOON),
        event("product_relisted", NOON),
        *(
            event("product_delisted", event_time, product_code="twice")
            for event_time in (JUNE, MAY)
        ),
        event(
            "product_delisted", datetime(2025, 1, 1) - TICK, product_code="last year"
        ),
    )
    assert_rows(
        reports.listing_status_by_shop(events, 2025),
        [("s", 1, [("twice", JUNE.date())])],
    )
    assert_rows(reports.lost_listings(events, 2025), [("s", "twice", JUNE.date())])


def test_tracking_start_time_is_inclusive(frame, log):
    events = log(
        event("product_tracked", NOON, client_code="c"),
        price(NOON - DAY, "999"),
        price(NOON - TICK, "100"),
        price(NOON, "80", delay=HOUR),
        price(NOON + TICK, "64.01", delay=HOUR + TICK),
    )
    assert_rows(
        clients.count_tracked_price_drops(events, Decimal("0.8")), [("c", 1, 1)]
    )
    terms = [
        (minutes, "c", "gold", minutes, Decimal(50), Decimal(7), 1)
        for minutes in (60, 59)
    ]
    expected = [
        (60, "c", "2025-04", 2, 1, 0.5, 1.0, False, 0),
        (59, "c", "2025-04", 2, 2, 0.0, 2.0, True, 7),
    ]
    assert_rows(
        clients.compute_delivery_sla(
            events, frame(terms, TABLE_SCHEMAS["delivery_terms"])
        ),
        expected,
    )


def test_client_feeds_support_batch_replay_and_single_day_rerun(
    spark, frame, log, root
):
    events = log(
        *(
            price(NOON + n * HOUR, delay=delay)
            for n, delay in enumerate([3 * HOUR, 2 * HOUR, TICK, DAY])
        ),
        price(NOON, delay=2 * DAY),
        *[event("product_tracked", NOON, client_code="a")] * 2,
        event("product_tracked", NOON + 2 * HOUR + TICK, client_code="b"),
    )
    terms = frame(
        [(1, "a", 2), (2, "b", 0)],
        "client_id bigint, client_code string, delivery_batch_size int",
    )
    feeds = ClientFeeds(spark, root)
    day1 = NOON.date()
    day2 = MAY.date()
    feeds.deliver(events, terms)
    files_before = feeds.table.read([day2]).inputFiles()
    feeds.deliver(events, terms, [day1])
    expected = [
        (1, day1, 1, 2, 1, 2, 0, NOON + 3 * HOUR),
        (1, day1, 2, 1, 1, 1, 1, NOON + 3 * HOUR),
    ]
    assert_rows(
        feeds.manifest(),
        expected
        + [(client, day2, 1, 1, 1, 3, 3, NOON + 27 * HOUR) for client in (1, 2)],
    )
    assert [row.event_id for row in feeds.replay(1, day1, batch_no=2).collect()] == [
        1,
        3,
    ]
    assert (
        feeds.table.read([day2]).inputFiles() == files_before
        and len(collect_sorted_rows(spark.read.parquet(root))) == 5
    )


def test_overlapping_outages_are_merged_and_split_by_month(frame, at_any_size):
    outages = [
        (1, -5, -1),
        (1, -5, -1),
        (1, -4, -3),
        (1, -2, 9),
        (2, -7.2, 0),
        (2, 5, 5),
        (2, 9, 1),
        (3, 0, 1),
    ]
    rows = [
        (n, client, MAY + start * HOUR, MAY + end * HOUR)
        for n, (client, start, end) in enumerate(outages)
    ]
    sla_rows = [(client, Decimal(99), Decimal(50)) for client in (1, 2)]
    schema = "client_id bigint, availability_target_pct decimal(5,2), penalty_usd_per_breach decimal(12,2)"
    terms = frame(sla_rows, schema)
    expected = [
        (1, "2025-04", 300.0, 100 * 715 / 720, False, 0),
        (1, "2025-05", 540.0, 100 * 735 / 744, True, 50),
        (2, "2025-04", 432.0, 99.0, False, 0),
    ]
    assert_rows(
        compute_monthly_availability(
            frame(rows, TABLE_SCHEMAS["delivery_outages"]), terms
        ),
        expected,
    )
