"""Replicate the offers table from its CDC feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from priceloom.cdc.envelopes import (
    CHANGE_ORDER,
    DELETE,
    LOG_POSITION_COLUMNS,
    UPDATE,
    decode_changes,
)
from priceloom.operators.diff import diff_tables
from priceloom.operators.ranking import latest_per_key
from priceloom.sources.stored import StoredTable, replace_tables
from priceloom.streaming.sinks import Materializer, View


def _to_change_records(changes: DataFrame) -> DataFrame:
    change = struct(*CHANGE_ORDER, "op", "after")
    return changes.select(
        "offer_id", change.alias("last"), lit(1).alias("applied_changes")
    )


def _aggregate_latest_changes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("offer_id").agg(
        F.max("last").alias("last"), F.sum("applied_changes").alias("applied_changes")
    )


# Offers are soft-deleted in this view so that a redelivered older change cannot reinsert them.
LATEST_CHANGES_VIEW = View("offers", _to_change_records, _aggregate_latest_changes)
CHANGE_COUNT_VIEW = View(
    "total",
    _to_change_records,
    lambda rows: rows.agg(F.sum("applied_changes").alias("applied_changes")),
)


class OfferReplica:
    """A persistent replica that applies snapshot and change events from one stream, in any arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        redelivery_horizon: timedelta | None = None,
    ):
        self._materializer = Materializer(
            spark,
            root,
            [LATEST_CHANGES_VIEW, CHANGE_COUNT_VIEW],
            LOG_POSITION_COLUMNS,
            redelivery_horizon,
        )

    def catch_up(self, messages: DataFrame) -> None:
        self._materializer.catch_up(decode_changes(messages).drop("before", "ts_ms"))

    def follow(
        self, messages: DataFrame, trigger_interval: timedelta
    ) -> StreamingQuery:
        return self._materializer.follow(
            decode_changes(messages).drop("before", "ts_ms"), trigger_interval
        )

    def offers(self) -> DataFrame:
        return _exclude_deleted_offers(self._materializer.read(LATEST_CHANGES_VIEW))

    def applied_changes(self) -> int:
        return self._materializer.read(CHANGE_COUNT_VIEW).first()[0] or 0


def materialize_offers(changes: DataFrame) -> DataFrame:
    """Build the current offers table from a batch of decoded changes."""
    return _exclude_deleted_offers(LATEST_CHANGES_VIEW.of(changes)).drop(
        "applied_changes"
    )


def reconcile(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return offers that are missing, extra or mismatched in the replica, with their source and replica prices."""
    differences = diff_tables(source, replica, ["offer_id"])
    prices = {f"{side}_price": col(side)["price"] for side in ("source", "replica")}
    return differences.withColumns(prices).drop("source", "replica")


def build_change_log(messages: DataFrame, root: str) -> DataFrame:
    """Rebuild ``changes``, ``op_counts`` and ``last_updates`` under ``root``; return the changes with ``op_total``."""
    spark = messages.sparkSession
    prices = (
        col(image)["price"].alias(f"price_{image}") for image in ("before", "after")
    )
    decoded = (
        decode_changes(messages)
        .select(*LOG_POSITION_COLUMNS, "offer_id", "op", *prices)
        .distinct()
    )
    changes = StoredTable(spark, f"{root}/changes").replace(decoded)
    op_counts = changes.groupBy("op").agg(count("*").alias("op_total"))
    last_updates = latest_per_key(
        changes.where(col("op") == UPDATE), ["offer_id"], CHANGE_ORDER
    )
    tables = replace_tables(
        root,
        {
            "op_counts": op_counts,
            "last_updates": last_updates.select("offer_id", "price_after"),
        },
    )
    return changes.join(tables["op_counts"], "op").select(*changes.columns, "op_total")


def _exclude_deleted_offers(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.where(col("last.op") != DELETE).select(
        "offer_id", "last.after.*", "applied_changes"
    )
