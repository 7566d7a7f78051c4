"""Recurring jobs, parameterized by input and output paths. Each is exposed as a CLI command.

Jobs are idempotent: a rerun with the same paths overwrites its outputs or resumes without duplicating rows, so a
scheduler can safely retry it. The exception is ``export_catalog``, which requires a new output directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from priceloom.catalog import paging
from priceloom.cdc.replica import OfferReplica
from priceloom.crawl.changes import FingerprintIndex
from priceloom.crawl.listings import ServingCatalog
from priceloom.crawl.quality import CrawlRun
from priceloom.feed import daily_load
from priceloom.feed.staging import RawStaging
from priceloom.feed.store import FeedStore, RawFeed
from priceloom.feed.validation import CONTRACT_VERSIONS
from priceloom.functions.times import date_range
from priceloom.lake import ingest
from priceloom.lake.product_exports import convert_exports
from priceloom.lake.upkeep import SnapshotLake
from priceloom.logs.access import build_traffic_report
from priceloom.marketplace.delivery import ClientFeeds
from priceloom.marketplace.warehouse import StarSchema, load_relational
from priceloom.orders.marts import OrderFacts, daily_gmv_by_family
from priceloom.orders.quality import run_model_tests
from priceloom.orders.staging import Staging
from priceloom.search.questions import CatalogIndex
from priceloom.search.retrieval import PassageIndex, chunk_documents
from priceloom.session import build_session
from priceloom.sources.formats import JSON_LINES
from priceloom.sources.lines import with_line_numbers, read_lines
from priceloom.sources.schemas import TABLE_SCHEMAS
from priceloom.sources.stored import StoredTable, replace_tables
from priceloom.sources.tables import read_table, read_tables
from priceloom.streaming import prices
from priceloom.streaming.sinks import Materializer


def convert_dumps(dumps: str, output: str) -> None:
    """Convert a directory of JSON Lines dumps to typed Parquet."""
    ingest.convert_dumps(build_session(), dumps, output)


def convert_products(exports: str, output: str) -> None:
    """Validate a directory of product CSV exports and convert the valid rows to Parquet."""
    convert_exports(with_line_numbers(read_lines(build_session(), exports)), output)


def build_zones(dumps: str, output: str) -> None:
    """Build the bronze and silver zones from a directory of dumps."""
    ingest.MedallionZones(build_session(), output).build(dumps)


def build_lake(dumps: str, sources_csv: str, categories_csv: str, output: str) -> None:
    """Build the deduplicated, enriched lake from a directory of dumps."""
    ingest.build_silver_lake(
        build_session(), dumps, sources_csv, categories_csv, output
    )


def load_snapshots(delivery: str, lake: str) -> None:
    """Append a Parquet batch of price snapshots to the snapshot lake, unless that path was already loaded."""
    spark = build_session()
    snapshots = spark.read.schema(TABLE_SCHEMAS["price_snapshots"]).parquet(delivery)
    SnapshotLake(spark, lake).append(snapshots, batch=delivery)


def maintain_lake(lake: str, keep_months: int | None = None) -> None:
    """Compact a snapshot lake, first expiring data more than KEEP_MONTHS (if set) older than its latest row."""
    snapshot_lake = SnapshotLake(build_session(), lake)
    if keep_months is not None and (latest := snapshot_lake.newest()):
        snapshot_lake.expire(latest, keep_months)
    print("compacted:", *snapshot_lake.compact())


def stage_feed(
    raw: str, output: str, first: date | None = None, last: date | None = None
) -> None:
    """Load the raw feed into staging only, for one day or a date range. Defaults to the days missing from staging."""
    spark = build_session()
    feed = RawFeed(spark, raw)
    staging = RawStaging(FeedStore(spark, output))
    if first:
        days = date_range(first, last or first)
        staging.load(feed.lines(days), days)
    else:
        days = staging.repair(
            feed.lines(staging.store.missing_days("staging", feed.days()))
        )
    print("staged:", *days)


def load_feed(
    raw: str,
    output: str,
    first: date,
    last: date | None = None,
    hold_drift: bool = False,
    contract: int | None = None,
) -> None:
    """Load one day or a date range from RAW/dt=<day>/, optionally holding back days that drift from CONTRACT."""
    spark = build_session()
    days = date_range(first, last or first)
    rules = CONTRACT_VERSIONS[contract or max(CONTRACT_VERSIONS)]
    held_days = daily_load.load_days(
        FeedStore(spark, output),
        RawFeed(spark, raw).lines(days),
        days,
        rules,
        hold_drift,
    )
    print("held:", *held_days)


def release_feed(raw: str, output: str, day: date) -> None:
    """Load a day of the feed that was held back. Rows that fail validation remain quarantined."""
    spark = build_session()
    daily_load.release_days(
        FeedStore(spark, output), RawFeed(spark, raw).lines([day]), [day]
    )


def recover_feed(raw: str, output: str, hold_drift: bool = False) -> None:
    """Backfill the days under RAW whose load is missing or incomplete."""
    spark = build_session()
    feed = RawFeed(spark, raw)
    store = FeedStore(spark, output)
    days = daily_load.find_unfinished_days(store, feed.days())
    if days:
        daily_load.load_days(store, feed.lines(days), days, hold_drift=hold_drift)
    print("recovered:", *days)


def export_catalog(data_dir: str, output: str, category_id: int | None = None) -> None:
    """Export the catalog, or one category, to a new directory as JSON Lines sorted by id."""
    paging.export_catalog(
        read_table(build_session(), data_dir, "products"), output, category_id
    )


def show_page(
    data_dir: str,
    after: str | None = None,
    offset: int | None = None,
    category_id: int | None = None,
) -> None:
    """Print 100 products, newest first. Each line starts with a cursor; pass it as AFTER to resume after that row."""
    products = read_table(build_session(), data_dir, "products")
    cursor = paging.Cursor.parse(after) if after else None
    for product in paging.get_page(
        products, paging.PAGE_SIZE, cursor, offset or 0, category_id
    ).collect():
        print(
            paging.Cursor(product.created_at, product.product_id),
            product.price,
            repr(product.title),
        )


def build_marketplace(data_dir: str, output: str) -> None:
    """Rebuild the normalized tables and the star schema from the marketplace's event log."""
    spark = build_session()
    events = read_table(spark, data_dir, "shop_events")
    load_relational(events, f"{output}/core")
    StarSchema(spark, f"{output}/star").rebuild(events)


def deliver_feeds(
    data_dir: str, output: str, first: date, last: date | None = None
) -> None:
    """Write each client's batches of price observations for one day or a date range."""
    spark = build_session()
    inputs = read_tables(spark, data_dir, "shop_events", "delivery_terms")
    ClientFeeds(spark, output).deliver(*inputs, date_range(first, last or first))


def load_orders(data_dir: str, output: str) -> None:
    """Add new orders to the fact table, rebuild the daily mart, and run the data quality tests."""
    spark = build_session()
    views = Staging(spark, data_dir)
    facts = OrderFacts(spark, f"{output}/facts")
    added_count = facts.load(views.orders, views.lines, run=facts.last_run() + 1)
    tests = run_model_tests(
        views.orders,
        views.lines,
        views.customers,
        views.products,
        f"{output}/violations",
    )
    replace_tables(
        output,
        {
            "mart": daily_gmv_by_family(views.orders, views.lines, views.products),
            "tests": tests,
        },
    )
    print("orders added:", added_count)


def process_crawl(
    data_dir: str, output: str, first: date, last: date | None = None
) -> None:
    """Process page fetches for one day or a date range into product records, a change log and the serving catalog."""
    spark = build_session()
    fetches = read_table(spark, data_dir, "page_fetches")
    days = date_range(first, last or first)
    CrawlRun(spark, f"{output}/records").process(fetches, days)
    ServingCatalog(spark, f"{output}/serving").load(fetches, days)
    fingerprints = FingerprintIndex(spark, f"{output}/fingerprints")
    fingerprints.index(fetches, days)
    StoredTable(spark, f"{output}/changes", "crawl_day").replace_partitions(
        fingerprints.changes(days), days
    )


def stream_prices(
    events: str,
    output: str,
    every_seconds: int | None = None,
    forget_hours: int | None = None,
) -> None:
    """Stream JSON Lines events from a directory into the price marts, either once or continuously.

    Set FORGET_HOURS to the maximum redelivery delay, if known, to bound the deduplication state.
    """
    spark = build_session()
    marts = Materializer(
        spark,
        output,
        prices.MARTS,
        prices.EVENT_DEDUP_KEYS,
        _hours_to_timedelta(forget_hours),
    )
    _run_stream(marts, _read_json_stream(spark, events, "price_updates"), every_seconds)


def stream_offers(
    changes: str,
    output: str,
    every_seconds: int | None = None,
    forget_hours: int | None = None,
) -> None:
    """Stream JSON Lines CDC messages from a directory into the offers replica, either once or continuously.

    Set FORGET_HOURS to the maximum redelivery delay, if known, to bound the deduplication state.
    """
    spark = build_session()
    replica = OfferReplica(spark, output, _hours_to_timedelta(forget_hours))
    _run_stream(
        replica, _read_json_stream(spark, changes, "offer_changes"), every_seconds
    )


def report_traffic(logs: str, output: str) -> None:
    """Write a traffic report from a directory of access logs."""
    spark = build_session()
    StoredTable(spark, output).replace(build_traffic_report(read_lines(spark, logs)))


def index_catalog(data_dir: str, index: str) -> None:
    """Rebuild the catalog index used to answer product questions."""
    spark = build_session()
    CatalogIndex(spark, index).rebuild(read_table(spark, data_dir, "products"))


def answer_questions(index: str, questions: str, output: str) -> None:
    """Answer questions using the catalog index. Input is JSON Lines with question_id and question fields."""
    spark = build_session()
    questions_df = JSON_LINES.read(
        spark, questions, "question_id bigint, question string"
    )
    StoredTable(spark, output).replace(CatalogIndex(spark, index).answer(questions_df))


def index_passages(data_dir: str, index: str) -> None:
    """Chunk all documents and rebuild the passage index."""
    spark = build_session()
    PassageIndex(spark, index).rebuild(
        chunk_documents(read_table(spark, data_dir, "documents"))
    )


def find_passages(index: str, queries: str, output: str) -> None:
    """Retrieve the three most similar passages per query. Input is JSON Lines with query_id and text fields."""
    spark = build_session()
    queries_df = JSON_LINES.read(spark, queries, "query_id bigint, text string")
    StoredTable(spark, output).replace(
        PassageIndex(spark, index).search(queries_df, k=3)
    )


def _hours_to_timedelta(hours: int | None) -> timedelta | None:
    return None if hours is None else timedelta(hours=hours)


def _read_json_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.readStream.json(folder, TABLE_SCHEMAS[table], mode="FAILFAST")


def _run_stream(
    sink: Materializer | OfferReplica, stream: DataFrame, trigger_seconds: int | None
) -> None:
    if trigger_seconds is None:
        sink.catch_up(stream)
    else:
        sink.follow(stream, timedelta(seconds=trigger_seconds)).awaitTermination()
