"""Streaming queries that run on a replay of the tables in a data directory.

Log segments are published one at a time. After each segment, the job resumes from its checkpoint, processes all
available data and stops.
"""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from priceloom.operators.joins import union_all
from priceloom.sources.formats import JSON_LINES
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.tables import read_table
from priceloom.streaming import monitoring, prices
from priceloom.streaming.log import replay_table
from priceloom.streaming.sessions import Sessionizer
from priceloom.streaming.sinks import Materializer, View, append_to_log


def stream_price_marts_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize category totals, window totals and latest prices from one stream and compare them by category."""
    marts = _materialize(
        spark,
        replay_table(_read_price_updates(spark, data_dir)),
        prices.MARTS,
        prices.EVENT_DEDUP_KEYS,
    )
    return prices.build_category_overview(*marts)


def stream_window_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and price sums per category in 15-minute tumbling event-time windows."""
    streams = replay_table(_read_price_updates(spark, data_dir))
    return _materialize(
        spark, streams, [prices.WINDOW_TOTALS], prices.EVENT_DEDUP_KEYS
    )[0]


def stream_sliding_price_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per category and currency in one-hour windows that slide every 15 minutes."""
    streams = replay_table(_read_price_updates(spark, data_dir))
    (panes,) = _materialize(
        spark, streams, [prices.PRICE_PANES], prices.EVENT_DEDUP_KEYS
    )
    return prices.aggregate_sliding_windows(panes, timedelta(hours=1))


def stream_latest_price_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published event for each product, as in a compacted topic."""
    (state,) = _materialize(
        spark,
        replay_table(_read_price_updates(spark, data_dir)),
        [prices.LAST_PUBLISHED],
    )
    return state.drop("category")


def stream_newest_observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest event by event time, with the current totals for its category."""
    (state,) = _materialize(
        spark,
        replay_table(_read_price_updates(spark, data_dir)),
        [prices.NEWEST_OBSERVED],
    )
    return prices.with_category_totals(state)


def stream_daily_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up snapshot counts and price sums by day and category, reading each of five batches only once."""
    snapshots = read_table(spark, data_dir, "price_snapshots").select(
        "captured_at", "category", "price"
    )
    streams = replay_table(snapshots, segments=5)
    return _materialize(spark, streams, [prices.DAILY_TOTALS])[0].withColumnRenamed(
        "cnt", "snapshot_count"
    )


def stream_transform_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each price event to an output log exactly once, with its price in cents, and return the log's rows."""
    root = new_output_dir(spark, "cents-log")
    for stream in replay_table(_read_price_updates(spark, data_dir)):
        output = append_to_log(prices.deduplicate_and_add_cents(stream), root)
    return output


def stream_replay_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit delivery to two independent consumers of a JSON log, one uninterrupted and one restarted."""
    root = new_output_dir(spark, "readers")
    published = read_table(spark, data_dir, "price_updates")
    received = {}
    for stream in replay_table(published, segments=2, file_format=JSON_LINES):
        received["restarted"] = append_to_log(stream, f"{root}/restarted")
    received["steady"] = append_to_log(stream, f"{root}/steady")
    return union_all(
        monitoring.audit_delivery(published, df).select(
            lit(consumer).alias("reader"), "*"
        )
        for consumer, df in received.items()
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events, ending a session after more than 30 minutes of inactivity."""
    sessionizer = Sessionizer(
        spark, new_output_dir(spark, "sessions"), max_pause=timedelta(minutes=30)
    )
    for stream in replay_table(read_table(spark, data_dir, "events")):
        sessionizer.catch_up(stream)
    return sessionizer.read()


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price event lateness per log partition, including how many events a 15-minute watermark would drop."""
    return monitoring.compute_lateness(read_table(spark, data_dir, "price_updates"))


def _read_price_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_updates").drop(
        "log_partition", "log_offset", "source_site"
    )


def _materialize(
    spark: SparkSession,
    streams: Iterable[DataFrame],
    views: Sequence[View],
    dedup_keys: Sequence[str] = (),
) -> list[DataFrame]:
    materializer = Materializer(
        spark, new_output_dir(spark, "views"), views, dedup_keys
    )
    for stream in streams:
        materializer.catch_up(stream)
    return [materializer.read(view) for view in views]
