"""Streaming sinks: incrementally updated keyed tables and append-only output logs.

A job either processes all available data and stops, or keeps running on a processing-time trigger. In both modes it
resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from priceloom.session import run_concurrently
from priceloom.sources.stored import MergeOnReadTable


@dataclass(frozen=True)
class View:
    """A materialized view of a stream. ``project`` maps each event to a row, and ``combine`` aggregates the rows."""

    name: str
    project: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def of(self, events: DataFrame) -> DataFrame:
        """Compute the view from a static DataFrame of events."""
        return self.combine(self.project(events))


class Materializer:
    """Incrementally maintains several materialized views from one stream.

    Each table stores a micro-batch in a directory named after its batch ID, so a batch replayed after a crash is
    applied only to the tables that have not committed it. Events are deduplicated on ``dedup_keys``, however far
    apart they arrive. Additive views (counts and sums) need deduplication; min, max and latest-per-key views do not.

    By default, the deduplication state grows without bound. If the source has a maximum redelivery delay, pass it as
    ``redelivery_horizon`` to expire keys that long after they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        views: Sequence[View],
        dedup_keys: Sequence[str] = (),
        redelivery_horizon: timedelta | None = None,
    ):
        self.spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self._identity = list(dedup_keys)
        self._horizon = redelivery_horizon
        self._tables = {
            view: MergeOnReadTable(spark, f"{root}/{view.name}", view.combine)
            for view in views
        }

    def catch_up(self, stream: DataFrame) -> None:
        self._start(stream, availableNow=True).awaitTermination()

    def follow(self, stream: DataFrame, interval: timedelta) -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(stream, processingTime=f"{interval.total_seconds()} seconds")

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        pending_merges = [
            partial(table.merge, view.project(events), batch_key)
            for view, table in self._tables.items()
            if not table.stored.has_applied(batch_key)
        ]
        if len(pending_merges) == 1:
            pending_merges[0]()
            return
        # Evaluate the batch exactly once, even if no table needs it, so that Spark commits the streaming state.
        try:
            events.persist().count()
            run_concurrently(self.spark, pending_merges)
        finally:
            events.unpersist()

    def read(self, view: View) -> DataFrame:
        return self._tables[view].read()

    def _start(
        self, stream: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        writer = self._without_repeats(stream).writeStream.foreachBatch(
            self.apply_batch
        )
        return writer.trigger(**trigger_options).start(
            checkpointLocation=self._checkpoint
        )

    def _without_repeats(self, stream: DataFrame) -> DataFrame:
        if not self._identity:
            return stream
        if self._horizon is None:
            return stream.dropDuplicates(self._identity)
        # Watermark on arrival time to bound the state without dropping late events.
        return (
            stream.withColumn("_arrived_at", current_timestamp())
            .withWatermark("_arrived_at", f"{self._horizon.total_seconds()} seconds")
            .dropDuplicatesWithinWatermark(self._identity)
            .drop("_arrived_at")
        )


def append_to_log(stream: DataFrame, root: str) -> DataFrame:
    """Append a stream's new rows to ``root/output`` and return all committed rows.

    Spark's file sink records a batch's files in its metadata log only once they are complete, and before the batch is
    committed to the checkpoint. Batch and streaming readers of the directory therefore see each row exactly once.
    """
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        f"{root}/output", "parquet", checkpointLocation=f"{root}/checkpoint"
    ).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{root}/output")
