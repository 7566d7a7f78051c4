import json
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from priceloom.catalog import paging
from priceloom.catalog.updates import refresh_prices
from priceloom.pricing import queries, reports
from priceloom.pricing.movements import collapse_unchanged_snapshots
from priceloom.pricing.storage import PriceHistory, SnapshotStore
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table, read_tables
from tests.comparison import assert_rows, connect_duckdb, collect_sorted_rows


def test_cursor_and_offset_pagination_return_same_pages(spark, data_dir):
    products = read_table(spark, data_dir, "products")
    cursor = None
    for entry in paging.build_page_index(products, 400).orderBy("page_no").collect():
        for page in (
            paging.get_page(products, 400, after=cursor),
            paging.get_page(products, 400, offset=entry.row_offset),
        ):
            assert [row.product_id for row in page.collect()] == entry.product_ids
        cursor = paging.Cursor(entry.next_created_at, entry.next_product_id)
    assert cursor == (None, None)


def test_export_writes_complete_json_lines_in_order(spark, awkward_dir, tmp_path):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    products = read_table(no_coalesce_session, awkward_dir, "products")
    paging.export_catalog(products, str(tmp_path / "all"))
    files = sorted(tmp_path.glob("all/part-*"))
    *lines, trailing_bytes = b"".join(file.read_bytes() for file in files).split(b"\n")
    records = [json.loads(line) for line in lines]
    assert len(files) > 1 and trailing_bytes == b""
    assert [(record["id"],) for record in records] == collect_sorted_rows(
        products.select("product_id")
    )
    assert {len(record) for record in records} == {7}

    paging.export_catalog(products, str(tmp_path / "none"), category_id=-7)
    assert paging.read_export(spark, str(tmp_path / "none")).isEmpty()


def test_refresh_prices_is_idempotent(spark, data_dir, root):
    products, snapshots = read_tables(spark, data_dir, "products", "price_snapshots")
    catalog = StoredTable(spark, root)
    catalog.replace(products)
    first_refresh = stage(refresh_prices(catalog, snapshots))
    assert_rows(refresh_prices(catalog, snapshots), collect_sorted_rows(first_refresh))
    assert_rows(
        first_refresh.drop("price"), collect_sorted_rows(products.drop("price"))
    )


def test_monthly_report_rejects_duplicate_exchange_rates(spark, data_dir):
    *tables, rates = read_tables(
        spark, data_dir, "price_snapshots", "products", "categories", "exchange_rates"
    )
    with pytest.raises(SparkRuntimeException, match="lost or doubled"):
        reports.monthly_pricing(*tables, rates.union(rates.limit(50))).collect()


def test_price_history_contains_no_unchanged_snapshots(spark, data_dir, root):
    snapshots = read_table(spark, data_dir, "price_snapshots")
    history = PriceHistory(spark, root)
    changes = history.rebuild(snapshots)
    assert_rows(
        history.report.read(),
        [(snapshots.count(), collapse_unchanged_snapshots(changes).count())],
    )
    timestamps = [row.captured_at for row in history.of_product(1).collect()]
    assert timestamps and timestamps == sorted(timestamps)


def test_snapshot_merge_handles_duplicate_and_out_of_order_batches(spark, frame, root):
    schema = (
        "snapshot_id bigint, product_id bigint, source_id bigint, captured_at timestamp_ntz, price int,"
        " in_stock boolean"
    )
    store = SnapshotStore(spark, root)
    for version, price in [(2, None), (1, 5), (2, None)]:
        store.merge(
            frame([(version, 1, 1, datetime(2025, 1, 1), price, True)], schema),
            f"batch-{version}",
        )
        assert_rows(store.table.read().select("version", "price"), [(2, None)])
    assert_rows(store.write_report(), [(2, 1)])


def test_approx_coverage_counts_are_within_tolerance(spark, awkward_dir):
    statement = """
        SELECT CAST(date_trunc('week', captured_at) AS DATE) AS week, count(*), count(DISTINCT product_id),
               count(DISTINCT (product_id, source_id))
        FROM price_snapshots GROUP BY ROLLUP (week)"""
    exact = {
        week: counts
        for week, *counts in connect_duckdb(awkward_dir).sql(statement).fetchall()
    }
    estimated = {
        week: counts
        for week, *counts in queries.approx_coverage_counts(
            spark, awkward_dir
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    for week, (row_count, *distinct_counts) in estimated.items():
        assert (row_count, distinct_counts) == (
            exact[week][0],
            pytest.approx(exact[week][1:], rel=0.05, abs=2),
        )
