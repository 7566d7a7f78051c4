"""The commands, run on files. Hand-written lines and messages are made up for the tests."""

import json
from datetime import date

import pytest

from priceloom.cdc.replica import OfferReplica
from priceloom.cli import discover_queries, main
from priceloom.feed.store import FeedStore
from priceloom.sources.scratch import OUTPUT_FOLDER_SETTING
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table
from priceloom.streaming import prices
from priceloom.streaming.sinks import Materializer
from tests.awkward_rows import FEED_RECORD
from tests.comparison import assert_rows


def test_queries_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_run_writes_query_result(spark, data_dir, root):
    main(["run", "text_file_pattern_census", data_dir, "--output", f"{root}/census"])
    assert_rows(
        spark.read.parquet(f"{root}/census").select("extension"), [("csv",), ("log",)]
    )


def test_run_rejects_unknown_query(data_dir):
    with pytest.raises(SystemExit, match="no query 'nothing'"):
        main(["run", "nothing", data_dir])


def test_product_exports_are_converted_from_files(spark, tmp_path):
    header = "id,sku,category,price,in_stock,scraped_at"
    (tmp_path / "a.csv").write_text(
        f"{header}\n1,a,b,2.5,true,2025-01-01T00:00:00Z\n1,a\n"
    )
    main(["convert-products", str(tmp_path / "*.csv"), str(tmp_path / "out")])
    assert_rows(StoredTable(spark, str(tmp_path / "out/report")).read(), [(2, 1, 1)])


@pytest.mark.parametrize(
    ("command", "verb"), [("recover-feed", "recovered"), ("stage-feed", "staged")]
)
def test_missing_feed_days_are_loaded_from_files(
    spark, tmp_path, capsys, command, verb
):
    (tmp_path / "raw/dt=2025-06-20").mkdir(parents=True)
    (tmp_path / "raw/dt=2025-06-20/prices.jsonl").write_text(
        f"\n{json.dumps(FEED_RECORD)}\n"
    )
    for _ in range(2):
        main([command, str(tmp_path / "raw"), str(tmp_path / "out")])
    assert capsys.readouterr().out == f"{verb}: 2025-06-20\n{verb}:\n"
    staged = FeedStore(spark, str(tmp_path / "out")).read("staging")
    assert_rows(staged.select("dt", "line_no"), [(date(2025, 6, 20), 1)])


def test_release_feed_loads_day_held_for_drift(spark, tmp_path, capsys):
    (tmp_path / "raw/dt=2025-06-20").mkdir(parents=True)
    (tmp_path / "raw/dt=2025-06-20/prices.jsonl").write_text(
        f"{{}}\n{json.dumps(FEED_RECORD)}\n"
    )
    arguments = [str(tmp_path / "raw"), str(tmp_path / "out"), "2025-06-20"]
    main(["load-feed", *arguments, "--hold-drift"])
    assert capsys.readouterr().out == "held: 2025-06-20\n"
    main(["release-feed", *arguments])
    assert spark.read.parquet(str(tmp_path / "out/core")).count() == 1


def test_keep_option_retains_side_outputs(spark, data_dir, tmp_path):
    try:
        main(["run", "csv_products_to_parquet", data_dir, "--keep", str(tmp_path)])
    finally:
        spark.conf.unset(OUTPUT_FOLDER_SETTING)
    assert sorted(table.name for table in tmp_path.glob("product-exports-*/[!.]*")) == [
        "lines",
        "report",
    ]


def test_load_snapshots_is_idempotent(spark, data_dir, root):
    for _ in range(2):
        main(["load-snapshots", f"{data_dir}/price_snapshots.parquet", root])
    main(["maintain-lake", root])
    assert (
        StoredTable(spark, root).read().count()
        == read_table(spark, data_dir, "price_snapshots").count()
    )


def test_load_orders_is_idempotent(spark, data_dir, root, capsys):
    for _ in range(2):
        main(["load-orders", data_dir, root])
    order_count = read_table(spark, data_dir, "orders").count()
    assert capsys.readouterr().out == f"orders added: {order_count}\norders added: 0\n"
    assert StoredTable(spark, f"{root}/tests").read().count() == 9


def test_marketplace_core_and_star_models_have_same_observation_count(
    spark, data_dir, root
):
    main(["build-marketplace", data_dir, root])
    core = StoredTable(spark, f"{root}/core/observations").read()
    assert (
        StoredTable(spark, f"{root}/star/fact_price_observation").read().count()
        == core.count()
        > 0
    )


def test_process_crawl_detects_changes_since_previous_run(spark, data_dir, root):
    for day in ("2025-08-01", "2025-08-02"):
        main(["process-crawl", data_dir, root, day])
    changes = (
        StoredTable(spark, f"{root}/changes")
        .read()
        .select("crawl_day", "status")
        .distinct()
    )
    assert_rows(
        changes,
        [
            (date(2025, 8, 2), status)
            for status in ("new", "removed", "changed", "unchanged")
        ],
    )


def test_streams_resume_after_new_files_arrive(spark, tmp_path):
    event = {
        "product_id": 1,
        "category": "toys",
        "price": 2.5,
        "event_ts": "2025-07-01T00:00:00",
    }
    change = {
        "offer_id": 1,
        "log_partition": 0,
        "envelope": json.dumps({"op": "u", "after": {"price": "ZA=="}}),
    }
    (tmp_path / "log").mkdir()
    for name, offsets in {"a.json": (1, 2), "b.json": (2, 3)}.items():
        lines = (
            json.dumps(event | change | {"seq": offset, "log_offset": offset})
            for offset in offsets
        )
        (tmp_path / "log" / name).write_text("\n".join(lines))
        for command in ("stream-prices", "stream-offers"):
            main([command, str(tmp_path / "log"), str(tmp_path / command)])
    marts = Materializer(spark, str(tmp_path / "stream-prices"), prices.MARTS)
    assert_rows(marts.read(prices.CATEGORY_TOTALS), [("toys", 3, 7.5)])
    offers = OfferReplica(spark, str(tmp_path / "stream-offers")).offers()
    assert_rows(offers.select("price", "applied_changes"), [(1, 3)])


def test_traffic_is_reported_from_log_files(spark, tmp_path):
    log_line = (
        '192.0.2.1 - - [01/Aug/2025:00:00:00 +0000] "GET /a HTTP/1.1" 503 1 "-" "bot" 7'
    )
    (tmp_path / "web.log").write_text(f"{log_line}\nnoise\n")
    main(["report-traffic", str(tmp_path / "*.log"), str(tmp_path / "out")])
    metrics = dict(
        StoredTable(spark, str(tmp_path / "out"))
        .read()
        .select("metric", "value")
        .collect()
    )
    assert (metrics["total_lines"], metrics["error_rate_5xx"], metrics["p50_ms"]) == (
        2,
        1,
        7,
    )


def test_questions_are_answered_from_a_stored_index(spark, data_dir, tmp_path):
    product = read_table(spark, data_dir, "products").dropna(subset="brand").first()
    (tmp_path / "asked.json").write_text(
        json.dumps({"question_id": 1, "question": f"Who makes {product.title}?"})
    )
    main(["index-catalog", data_dir, str(tmp_path / "index")])
    main(
        [
            "answer-questions",
            *(str(tmp_path / name) for name in ("index", "asked.json", "out")),
        ]
    )
    assert_rows(
        StoredTable(spark, str(tmp_path / "out")).read().select("answer"),
        [(product.brand,)],
    )


def test_passages_are_retrieved_from_a_stored_index(spark, frame, tmp_path):
    documents = frame(
        [(1, "steel kettle"), (2, "red ball")], "doc_id bigint, text string"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "asked.json").write_text(
        json.dumps({"query_id": 5, "text": "Ball, red"})
    )
    main(["index-passages", str(tmp_path), str(tmp_path / "index")])
    main(
        [
            "find-passages",
            *(str(tmp_path / name) for name in ("index", "asked.json", "out")),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), [(5, 1, 2, 0, 1.0, "red ball")]
    )


def test_redelivering_a_period_creates_no_duplicates(spark, data_dir, root):
    for _ in range(2):
        main(["deliver-feeds", data_dir, root, "2025-12-01", "--last", "2025-12-09"])
    records = spark.read.parquet(root).select("client_id", "event_id")
    assert records.count() == records.distinct().count() > 0


def test_show_page_prints_cursor_for_next_page(spark, data_dir, capsys):
    def run_show_page(*options: str) -> list[str]:
        main(["show-page", data_dir, *options])
        return capsys.readouterr().out.splitlines()

    second_page = run_show_page("--after", run_show_page()[-1].split()[0])
    assert len(second_page) == 100 and second_page == run_show_page("--offset", "100")
