"""Streaming sessionization that allows a late event to merge two existing sessions.

Events are grouped into time buckets the size of the session gap, so all of a user's events in one bucket belong to
the same session. The stream maintains only each bucket's first timestamp, last timestamp and event count. Buckets
are merged into sessions on read. The number of buckets per user is bounded by the time range, regardless of event
volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from priceloom.functions.times import window_start
from priceloom.streaming.sinks import Materializer, View

EVENT_DEDUP_KEYS = ["event_id", "user_id", "ts"]


class Sessionizer:
    """Groups user events into sessions, splitting on inactivity gaps strictly longer than ``max_pause``."""

    def __init__(self, spark: SparkSession, root: str, max_pause: timedelta):
        self._max_pause = max_pause
        self._cells = View(
            "activity", self._as_cells, lambda buckets: _merge_sessions(buckets, "cell")
        )
        self._materializer = Materializer(spark, root, [self._cells], EVENT_DEDUP_KEYS)

    def catch_up(self, events: DataFrame) -> None:
        self._materializer.catch_up(
            events.select(*EVENT_DEDUP_KEYS).dropna(subset=["user_id", "ts"])
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including each user's open session."""
        user_window = Window.partitionBy("user_id").orderBy("cell")
        is_new_session = (
            col("session_start")
            > lag("session_end").over(user_window) + self._max_pause
        )
        buckets = self._materializer.read(self._cells).withColumn(
            "follows_pause", is_new_session
        )
        return _merge_sessions(
            buckets.withColumn("pauses", count_if("follows_pause").over(user_window)),
            "pauses",
        ).drop("pauses")

    def _as_cells(self, events: DataFrame) -> DataFrame:
        ts = col("ts")
        bucket = window_start(ts, self._max_pause)
        return events.withColumns(
            {
                "cell": bucket,
                "session_start": ts,
                "session_end": ts,
                "event_count": lit(1),
            }
        )


def _merge_sessions(partial_sessions: DataFrame, group_col: str) -> DataFrame:
    return partial_sessions.groupBy("user_id", group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    )
