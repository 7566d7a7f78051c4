"""Test price, crawl and file reports against hand-computed results on small inputs."""

from datetime import date, datetime
from decimal import Decimal

from priceloom.crawl.fetches import compute_catalog_coverage, find_unknown_products
from priceloom.logs.scans import find_secrets_in_history
from priceloom.pricing import queries
from priceloom.pricing.movements import rank_daily_movers
from priceloom.sources.schemas import TABLE_SCHEMAS
from tests.awkward_rows import FAKE_AWS_ACCESS_KEY
from tests.comparison import assert_rows


def snapshots(frame, *rows):
    """Build price snapshots from (product ID, day of June, price) tuples, assigning snapshot IDs in input order."""
    snapshot_rows = [
        (
            n,
            product,
            1,
            datetime(2025, 6, day),
            "toys",
            price and Decimal(price),
            "USD",
            True,
            None,
            None,
            None,
        )
        for n, (product, day, price) in enumerate(rows)
    ]
    return frame(snapshot_rows, TABLE_SCHEMAS["price_snapshots"])


def test_last_known_price_skips_nulls_and_breaks_ties_by_highest_id(spark, frame, root):
    df = snapshots(
        frame, (1, 2, "5"), (1, 2, "4"), (1, 3, None), (1, 1, "9"), (2, 1, None)
    )
    df.write.parquet(f"{root}/price_snapshots.parquet")
    assert_rows(
        queries.last_known_prices(spark, root).select("product_id", "price"), [(1, 4)]
    )


def test_daily_movers_are_ranked_by_magnitude_of_closing_price_change(frame):
    baseline = [(product, 1, "10") for product in (1, 2, 3, 4)]
    df = snapshots(
        frame,
        *baseline,
        (1, 5, "99"),
        (1, 5, "5"),
        (1, 5, "0"),
        (2, 5, "15"),
        (3, 5, "11"),
        (4, 5, "10"),
    )
    assert_rows(
        rank_daily_movers(df, 2).select("rank", "product_id", "change_pct"),
        [(1, 1, -50), (2, 2, 50)],
    )


def test_coverage_counts_successful_retries_and_lists_unknown_ids(frame):
    time = datetime(2025, 8, 1, 23, 59, 59)
    products = frame(zip([1, 2, 3]), "product_id bigint")
    attempts = [(1, 500), (1, 200), (2, None), (9, 200), (9, 404), (None, 200)]
    schema = "fetched_at timestamp_ntz, product_id bigint, http_status int"
    fetches = frame([(time, *attempt) for attempt in attempts], schema)
    assert_rows(
        compute_catalog_coverage(fetches, products), [(date(2025, 8, 1), 1, 1, 1, 1)]
    )
    assert_rows(find_unknown_products(fetches, products), [(9, 2, 1, time)])


def test_history_scan_finds_secrets_in_edited_and_deleted_files(frame):
    texts = {
        "restored": [FAKE_AWS_ACCESS_KEY, "", FAKE_AWS_ACCESS_KEY],
        "edited": ["", FAKE_AWS_ACCESS_KEY, "x"],
    }
    texts["deleted"] = [FAKE_AWS_ACCESS_KEY, None]
    rows = [
        (1, path, 10 * n, text)
        for path, versions in texts.items()
        for n, text in enumerate(versions)
    ]
    versions = frame(
        [*rows[::-1], (2, "restored", 99, "")], TABLE_SCHEMAS["file_versions"]
    )
    findings = find_secrets_in_history(versions).select(
        "path", "first_version", "last_version", "is_current"
    )
    assert_rows(
        findings,
        [
            ("restored", 0, 20, True),
            ("edited", 10, 10, False),
            ("deleted", 0, 0, False),
        ],
    )
