import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from priceloom.functions.sql import cents, iso_time
from priceloom.lake import dumps, ingest, queries, trials
from priceloom.lake.sql import DUMP_RECORDS_CTE
from priceloom.lake.upkeep import SnapshotLake
from priceloom.plans.facts import summarize_plan
from priceloom.sources.lines import unpack_lines
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)

MONTH_EXPR = "strftime(captured_at, '%Y-%m') AS month"


def test_dump_to_parquet_produces_typed_records(spark, awkward_dir):
    def normalize_rows(rows: list[tuple]) -> list[str]:
        return sorted(
            repr(
                (
                    *row[:10],
                    json.dumps(json.loads(row[10] or "null"), sort_keys=True),
                    *row[11:],
                )
            )
            for row in rows
        )

    sql = f"WITH {DUMP_RECORDS_CTE} SELECT * REPLACE ({iso_time('captured_at')} AS captured_at) FROM records"
    expected = connect_duckdb(awkward_dir).sql(sql).fetchall()
    assert normalize_rows(
        collect_sorted_rows(queries.dump_to_parquet(spark, awkward_dir))
    ) == normalize_rows(expected)


def test_malformed_lines_are_preserved_verbatim_and_counted(spark, frame, root):
    # Synthetic malformed lines.
    malformed = ["", ' {"product_id": ', "{} {}"]
    dump_dir = unpack_lines(
        frame([(line,) for line in ["{}", "{}", *malformed]], "line string")
    )
    for _ in range(2):
        ingest.convert_dumps(spark, dump_dir, root)
    assert_rows(
        spark.read.parquet(f"{root}/lines/outcome=broken").select("line"),
        [(line,) for line in malformed],
    )
    assert_rows(StoredTable(spark, f"{root}/report").read(), [(5, 2, 3)])


def test_deduplication_ignores_json_formatting(frame):
    lines = [
        '{"http_status":200,"price":1.50,"attrs":{"a":1,"b":{"c":2,"d":3}}}',
        '{ "attrs": {"b": {"d": 3, "c": 2}, "a": 1}, "price": 1.5, "http_status": 200, "brand": null, "other": 1 }',
        '{"http_status":200,"price":1.50,"attrs":{"a":1,"b":{"c":2,"d":4}}}',
    ]
    assert (
        dumps.get_distinct_successful_offers(
            frame([(line,) for line in lines], "line string"), "price"
        ).count()
        == 2
    )


def test_month_delta_prunes_to_two_partitions(spark, data_dir):
    (partition_filter,) = summarize_plan(
        queries.lake_month_delta_by_region(spark, data_dir)
    ).partition_filters
    assert "IN (2025-11,2025-12)" in partition_filter


def test_zone_totals(spark, awkward_dir):
    sql = f"""
        WITH {DUMP_RECORDS_CTE}
        SELECT strftime({iso_time("captured_at")}, '%Y-%m') AS month, count(*) AS row_count,
               count(price) AS priced_rows, sum({cents("price")}) AS price_sum, true AS file_count
        FROM records GROUP BY 1"""
    totals = queries.bronze_silver_zones(spark, awkward_dir)
    assert_matches_sql(
        totals.withColumn("file_count", col("file_count") >= 1), sql, awkward_dir
    )


def test_silver_files_are_sorted_and_compressed(spark, data_dir, root):
    lines = read_table(spark, data_dir, "scrape_dump")
    zones = ingest.MedallionZones(spark, root)
    for _ in range(2):
        zones.build(unpack_lines(lines))
    for partition_dir in Path(zones.silver.root).glob("month=*"):
        files = [
            pq.ParquetFile(file)
            for file in sorted(Path(partition_dir).glob("*.parquet"))
        ]
        sort_keys = [
            (row["source_id"], row["captured_at"])
            for file in files
            for row in file.read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert files[0].metadata.row_group(0).column(0).compression == "ZSTD"
    n_lines = lines.count()
    n_records = spark.read.parquet(zones.silver.root).count()
    assert_rows(
        zones.manifest.read().drop("files"),
        [("bronze", n_lines, n_lines), ("silver", n_lines, n_records)],
    )


def test_content_is_consistent_across_formats_and_codecs(spark, awkward_dir):
    sql = f"""
        WITH {DUMP_RECORDS_CTE}
        SELECT unnest({list(trials.FORMAT_VARIANTS)}) AS variant, count(*) AS row_count,
               count(*) - count(price) AS null_prices, count(*) - count(in_stock) AS null_in_stock,
               sum({cents("price")}) AS price_sum, sum(length(title)) AS title_chars
        FROM records"""
    report = queries.lake_format_and_codec_report(spark, awkward_dir)
    assert_matches_sql(report.drop("size_bytes"), sql, awkward_dir)
    size = dict(report.select("variant", "size_bytes").collect())
    assert (
        size["parquet_zstd19"]
        < size["parquet_zstd3"]
        < size["parquet_snappy"]
        < size["parquet_none"]
        < size["csv"]
    )
    assert size["parquet_snappy"] <= 0.35 * size["jsonl"]


def test_sorted_layouts_skip_row_groups_without_changing_results(spark, awkward_dir):
    sql = """
        SELECT unnest(['unsorted', 'sorted', 'by_month']) AS layout, count(*) AS total_rows,
               count(*) FILTER (hit) AS probe_rows, sum(price) FILTER (hit) AS probe_price_sum
        FROM (SELECT *, source_id = 4 AND captured_at >= '2025-09-01' AND captured_at < '2025-11-01' AS hit
              FROM price_snapshots)"""
    report = queries.lake_sorted_layout_probe(spark, awkward_dir)
    assert_matches_sql(
        report.drop("row_groups", "matching_row_groups"), sql, awkward_dir
    )
    layouts = {row.layout: row for row in report.collect()}
    assert (
        1
        <= layouts["sorted"].matching_row_groups
        <= 0.15 * layouts["sorted"].row_groups
    )


def test_time_travel_returns_committed_data_for_each_version(spark, awkward_dir):
    sql = """
        SELECT version, count(*) AS row_count, sum(price) AS price_sum, max(captured_at) AS max_captured_at,
               version = 6 AS has_price_bucket
        FROM (SELECT *, unnest(range(7)) AS version FROM price_snapshots)
        WHERE captured_at < (SELECT date_trunc('month', max(captured_at)) FROM price_snapshots) + to_days(7 * version)
        GROUP BY version"""
    assert_matches_sql(
        queries.lake_versioned_commits(spark, awkward_dir), sql, awkward_dir
    )


def test_compact_and_publish_preserves_all_rows(spark, awkward_dir):
    sql = f"""
        SELECT {MONTH_EXPR}, count(*) AS row_count, count(*) AS distinct_snapshots, sum(price) AS price_sum,
               count(DISTINCT CAST(captured_at AS DATE)) AS files_before, 1 AS files_after
        FROM price_snapshots GROUP BY 1"""
    expected = {row[0]: row for row in connect_duckdb(awkward_dir).sql(sql).fetchall()}
    for row in queries.lake_compact_and_publish(spark, awkward_dir).collect():
        *month_totals, n_capture_dates, files_after = expected.pop(row.month)
        assert (list(row[:4]), row.files_after) == (month_totals, files_after)
        assert row.files_before >= n_capture_dates
    assert not expected


def test_compaction_uses_target_file_size_and_is_idempotent(spark, data_dir, root):
    snapshots = read_table(spark, data_dir, "price_snapshots").where(
        col("captured_at") < "2025-02-01"
    )
    lake = SnapshotLake(spark, root)
    lake.append_by_day(snapshots)
    assert lake.compact(target_file_bytes=40_000) == ["2025-01"]
    assert 1 < len(lake.table.read().inputFiles()) <= 15
    lake.compact()
    assert lake.compact() == []
    assert_rows(lake.table.read().drop("month"), collect_sorted_rows(snapshots))


def test_retention_keeps_row_exactly_at_cutoff(spark, awkward_dir):
    sql = f"""
        SELECT {MONTH_EXPR}, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
               min(captured_at) FILTER (kept) AS oldest_kept,
               count(*) FILTER (captured_at >= newest - INTERVAL 14 DAYS) AS recent_rows
        FROM (SELECT *, max(captured_at) OVER () AS newest, captured_at >= newest - INTERVAL 15 MONTHS AS kept
              FROM price_snapshots)
        GROUP BY 1"""
    assert_matches_sql(
        queries.lake_retention_by_month(spark, awkward_dir), sql, awkward_dir
    )


def test_expire_rewrites_only_cutoff_partition_and_is_idempotent(spark, data_dir, root):
    lake = SnapshotLake(spark, root)
    lake.append(read_table(spark, data_dir, "price_snapshots"))
    files_before = set(lake.table.read().inputFiles())
    for _ in range(2):
        lake.expire(datetime(2026, 6, 15), keep_months=15)
    assert [
        Path(file).parent.name
        for file in set(lake.table.read().inputFiles()) - files_before
    ] == ["month=2025-03"]
    assert min(path.name for path in Path(root).glob("month=*")) == "month=2025-03"
    assert (
        len(list(Path(root).parent.glob(f".{Path(root).name}.work/superseded/*/old")))
        == 1
    )


def test_dumps_are_parsed_once_and_lake_build_shuffles_once(
    spark, data_dir, monkeypatch
):
    plans, original_replace = {}, StoredTable.replace

    def replace_spy(table, rows):
        plans[table.root.rpartition("/")[2]] = summarize_plan(rows)
        return original_replace(table, rows)

    monkeypatch.setattr(StoredTable, "replace", replace_spy)
    queries.dump_to_parquet(spark, data_dir)
    assert [
        name
        for name, plan in plans.items()
        if "struct<line:string>" in plan.read_schemas
    ] == ["lines"]
    assert (len(plans["lines"].read_schemas), plans["lines"].shuffles) == (1, 0)
    queries.silver_lake_build(spark, data_dir)
    assert (
        plans["lake"].read_schemas.count("struct<line:string>"),
        plans["lake"].shuffles,
    ) == (1, 1)


def test_publish_fails_if_target_exists(spark, data_dir, tmp_path):
    lake = SnapshotLake(spark, str(tmp_path / "lake"))
    lake.append(read_table(spark, data_dir, "price_snapshots").limit(1))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        lake.publish(str(tmp_path))
