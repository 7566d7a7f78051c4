import json
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    lit,
    timestamp_millis,
)

from priceloom.crawl import listings, queries
from priceloom.crawl.changes import FingerprintIndex
from priceloom.crawl.policies import (
    RateAndQuotaLimiter,
    TtlDedupFilter,
    SlidingLogLimiter,
    replay_fetches,
)
from priceloom.crawl.quality import CrawlRun
from priceloom.functions.sql import json_object
from priceloom.operators.bloom import BloomFilter
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table
from tests.comparison import assert_rows, connect_duckdb, collect_sorted_rows

SECOND = timedelta(seconds=1)
DAYS = [date(2025, 8, day) for day in (1, 2, 3)]


def group_by_key(requests: list[tuple]) -> dict:
    """Group (fetch_id, key, time) requests by key into sorted lists of (time, fetch_id)."""
    grouped = defaultdict(list)
    for fetch_id, key, time in requests:
        grouped[key].append((time, fetch_id))
    return {key: sorted(entries) for key, entries in grouped.items()}


def split_into_fixed_windows(
    entries: list[tuple], duration: timedelta
) -> list[list[tuple]]:
    windows = []
    for entry in entries:
        if not windows or entry[0] >= windows[-1][0][0] + duration:
            windows.append([])
        windows[-1].append(entry)
    return windows


def rate_decisions(requests: list[tuple]) -> list[tuple]:
    decisions = []
    for key, admitted in group_by_key(requests).items():
        for limit, duration, reject_reason in [
            (10, 2 * SECOND, "rate_limited"),
            (15, 20 * SECOND, "quota_exceeded"),
        ]:
            windows = split_into_fixed_windows(admitted, duration)
            admitted = [entry for window in windows for entry in window[:limit]]
            decisions += [
                (
                    fetch_id,
                    key,
                    reject_reason,
                    math.ceil((window[0][0] + duration - time) / SECOND),
                )
                for window in windows
                for time, fetch_id in window[limit:]
            ]
        decisions += [(fetch_id, key, "allowed", None) for _, fetch_id in admitted]
    return decisions


def sliding_decisions(requests: list[tuple]) -> list[tuple]:
    decisions = []
    for key, entries in group_by_key(requests).items():
        admitted = []
        for time, fetch_id in entries:
            window_count = sum(admitted_at > time - SECOND for admitted_at in admitted)
            decisions.append((fetch_id, key, window_count < 3, window_count))
            admitted += [time] * (window_count < 3)
    return decisions


def seen_decisions(
    requests: list[tuple], lifetime: timedelta = 50 * SECOND
) -> list[tuple]:
    return [
        (entry[1], key, entry == entries[0], entry != window[0])
        for key, entries in group_by_key(requests).items()
        for window in split_into_fixed_windows(entries, lifetime)
        for entry in window
    ]


def read_logged_requests(data_dir: str, key: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT fetch_id, {key}, fetched_at FROM page_fetches")
        .fetchall()
    )


def test_policies_match_reference_on_fetch_log(spark, awkward_dir):
    per_source = read_logged_requests(awkward_dir, "source_id")
    per_url = read_logged_requests(awkward_dir, "url")
    assert_rows(
        queries.rate_limit_and_quota_admission(spark, awkward_dir),
        rate_decisions(per_source),
    )
    assert_rows(
        queries.sliding_log_admission(spark, awkward_dir), sliding_decisions(per_source)
    )
    expected_seen = [
        (fetch_id, *flags)
        for fetch_id, _, *flags in seen_decisions(per_url, timedelta(hours=24))
    ]
    assert_rows(queries.url_seen_filter(spark, awkward_dir), expected_seen)


@pytest.mark.parametrize(
    ("policy", "decide"),
    [
        (RateAndQuotaLimiter(10, 2 * SECOND, 15, 20 * SECOND), rate_decisions),
        (SlidingLogLimiter(3, SECOND), sliding_decisions),
        (TtlDedupFilter(50 * SECOND), seen_decisions),
    ],
)
def test_policies_match_reference_when_continuously_active_key_is_split(
    frame, as_if_large, policy, decide
):
    rng = random.Random(4)
    keys = ["hot"] * 900 + [None] * 300 + [str(n % 40) for n in range(1200)]
    ticks = (300 if n % 9 == 0 else rng.randrange(1200) for n in range(len(keys)))
    requests = [
        (n, key, datetime(2025, 8, 1) + tick * SECOND / 10)
        for n, (key, tick) in enumerate(zip(keys, ticks))
    ]
    fetches = frame(requests, "fetch_id bigint, key string, fetched_at timestamp_ntz")
    assert_rows(replay_fetches(fetches, "key", policy), decide(requests))


def test_job_count_for_continuously_active_key_does_not_scale_with_partitions(
    spark, as_if_large
):
    fetched_at = (
        timestamp_millis(col("id") * 70).cast("timestamp_ntz").alias("fetched_at")
    )
    fetches = spark.range(6000).select(
        col("id").alias("fetch_id"), lit(1).alias("key"), fetched_at
    )
    job_counts = []
    for num_partitions in (2, 8):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        spark.sparkContext.setJobGroup(f"replay-{num_partitions}", "")
        # Three of every 15 requests are admitted: 15 * 70 ms is the first multiple of 70 ms to reach one second.
        decisions = replay_fetches(fetches, "key", SlidingLogLimiter(3, SECOND))
        assert decisions.where("admitted != (fetch_id % 15 < 3)").count() == 0
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"replay-{num_partitions}"
                )
            )
        )
    assert job_counts[1] <= job_counts[0] + 1


def test_bloom_filter_never_reports_duplicate_as_new(spark, awkward_dir):
    first_fetch_ids = {
        entries[0][1]
        for entries in group_by_key(read_logged_requests(awkward_dir, "url")).values()
    }
    verdicts = queries.bloom_url_filter(spark, awkward_dir).collect()
    reported_new_ids = {row.fetch_id for row in verdicts if row.reported_new}
    assert len(verdicts) == len(read_logged_requests(awkward_dir, "url"))
    assert {row.fetch_id for row in verdicts if row.is_first} == first_fetch_ids
    assert reported_new_ids <= first_fetch_ids and len(reported_new_ids) >= 0.97 * len(
        first_fetch_ids
    )


def test_bloom_filter_has_configured_false_positive_rate_at_capacity(spark, root):
    bloom_filter = BloomFilter(
        StoredTable(spark, root), capacity=200_000, error_rate=0.01
    )
    urls = spark.range(205_000).withColumn("url", format_string("/item/%d", "id"))
    bloom_filter.add(urls.where("id < 195000"), "url", ["id"])
    new_urls = bloom_filter.add(urls, "url", ["id"])
    assert new_urls.where("id < 195000").isEmpty()
    assert 0.005 < 1 - new_urls.count() / 10_000 < 0.015
    assert bloom_filter.size_bytes < 1.4 * 200_000


def test_detects_changes_between_crawls(spark, awkward_dir):
    statement = f"""
        SELECT CAST(fetched_at AS DATE), product_id, body FROM page_fetches
        WHERE kind = 'api' AND http_status = 200 AND product_id IS NOT NULL AND {json_object("body")} IS NOT NULL
        ORDER BY fetched_at, fetch_id"""
    crawls = defaultdict(dict)
    for day, product_id, body in connect_duckdb(awkward_dir).sql(statement).fetchall():
        crawls[day][product_id] = json.dumps(
            json.loads(body) | {"_nonce": None}, sort_keys=True
        )
    expected = [
        (
            day,
            p,
            (
                "new"
                if p not in old
                else (
                    "removed"
                    if p not in new
                    else "changed" if old[p] != new[p] else "unchanged"
                )
            ),
        )
        for (_, old), (day, new) in pairwise(crawls.items())
        for p in old | new
    ]
    changes = queries.product_change_detection(spark, awkward_dir)
    assert_rows(changes.drop("fingerprint"), expected)
    pairs = {
        (crawls[row.crawl_day].get(row.product_id), row.fingerprint)
        for row in changes.collect()
    }
    assert (
        len(pairs)
        == len({record for record, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_fingerprints_ignore_only_json_formatting_and_top_level_nonce(
    spark, frame, root
):
    bodies = [
        '{"_nonce":1,"a":1,"b":{"_nonce":1,"c":null}}',
        '{ "b": {"c": null, "_nonce": 1}, "a": 1, "_nonce": 2 }',
        '{"a":1,"b":{"_nonce":2,"c":null}}',
        '{"a":1,"b":{"_nonce":2,"c":null},"d":null}',
    ]
    times = [datetime(2025, 8, 2 * n + 1) for n in range(len(bodies))]
    schema = "fetch_id bigint, fetched_at timestamp_ntz, product_id bigint, kind string, http_status int, body string"
    fetches = frame(
        [(0, time, 1, "api", 200, body) for time, body in zip(times, bodies)], schema
    )
    days = [time.date() for time in times]
    index = FingerprintIndex(spark, root)
    for batch in (days, days[1:2]):
        index.index(fetches, batch)
    assert_rows(
        index.changes(days).select("crawl_day", "status"),
        zip(days[1:], ["unchanged", "changed", "changed"]),
    )


def test_rerunning_a_crawl_day_replaces_its_outputs(spark, data_dir, root):
    run = CrawlRun(spark, root)
    for days in (DAYS[:2], DAYS[:1]):
        run.process(read_table(spark, data_dir, "page_fetches"), days)
    expected = (
        run.records()
        .groupBy("crawl_day")
        .agg(count("reason"), count("*") + 7.0 * count_if("rendered"))
    )
    assert_rows(
        run.summary.read().select("crawl_day", "quarantined", "cost"),
        collect_sorted_rows(expected),
    )


def test_display_prices_are_parsed_to_canonical_form(frame):
    cases = {
        "$1,234.56": "USD 1234.56",
        " eur -1.234,5 ": "EUR -1234.50",
        "1 234,56 €": "EUR 1234.56",
        "¥1,234": "JPY 1234.00",
        "-£0.005": "GBP -0.01",
        "-$-5": None,
        "$1.2.3": None,
        "12.50": None,
    }
    for expected_by_text in (
        cases,
        {canonical: canonical for canonical in cases.values()},
    ):
        parsed = listings.with_parsed_price(
            frame([(text,) for text in expected_by_text], "list_price string")
        )
        assert_rows(parsed.select("list_price", "canonical"), expected_by_text.items())


def test_serving_catalog_ignores_load_order_and_rejected_entries(spark, frame, root):
    def make_listing_fetch(day: int, price: str) -> tuple:
        entry = {"sku": "a", "title": "t", "url": "u", "list_price": price}
        return day, datetime(2025, 8, day), "listing", 200, [entry]

    entry_type = "struct<sku:string,title:string,url:string,list_price:string,quantity:string,in_stock:boolean>"
    schema = f"fetch_id bigint, fetched_at timestamp_ntz, kind string, http_status int, listings array<{entry_type}>"
    fetches = frame(
        [
            make_listing_fetch(1, "$1"),
            make_listing_fetch(2, "$2"),
            make_listing_fetch(3, "ask"),
        ],
        schema,
    )
    catalog = listings.ServingCatalog(spark, root)
    for days in (DAYS[1:], DAYS[:1], DAYS[2:]):
        catalog.load(fetches, days)
    assert_rows(
        catalog.read(updated_after=datetime(2025, 8, 1)).select("price_amount"),
        [(Decimal(2),)],
    )
    assert catalog.read(updated_after=datetime(2025, 8, 2)).isEmpty()
    assert_rows(
        catalog.rejected.read().select("reason", "list_price"),
        [("unparsable_price", "ask")],
    )
