"""Change detection between crawls, comparing fingerprints instead of full records."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_filter, sha2, to_json, when

from priceloom.crawl.fetches import (
    PRODUCT_DAY_KEY,
    parse_api_records,
    get_latest_daily_fetches,
)
from priceloom.functions.times import on_days
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import literal_rows

# Excluded from fingerprints because its value changes with every response and carries no product data.
VOLATILE_KEY = "_nonce"


def fingerprint(record: Column) -> Column:
    """Hash a parsed record. Parsing sorts keys recursively, so key order and JSON whitespace do not matter."""
    return sha2(to_json(map_filter(record, lambda key, _: key != VOLATILE_KEY)), 256)


class FingerprintIndex:
    """Stores one fingerprint per product and crawl day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = StoredTable(spark, root, "crawl_day")

    def index(self, fetches: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for ``days`` with the fingerprint of each product's latest valid record per day."""
        records = parse_api_records(fetches.where(on_days(col("fetched_at"), days)))
        self.table.replace_partitions(
            get_latest_daily_fetches(
                records, fingerprint(col("record")).alias("fingerprint")
            ),
            days,
        )

    def changes(self, days: Sequence[date]) -> DataFrame:
        """Classify each product on ``days`` as new, removed, changed or unchanged since the previous indexed day."""
        indexed_days = map(date.fromisoformat, self.table.partitions())
        day_pairs = [
            (previous_day, day)
            for previous_day, day in pairwise(indexed_days)
            if day in days
        ]
        fingerprints = self.table.read()
        current = fingerprints.where(
            on_days(col("crawl_day"), [day for _, day in day_pairs])
        )
        previous = (
            fingerprints.where(
                on_days(
                    col("crawl_day"), [previous_day for previous_day, _ in day_pairs]
                )
            )
            .withColumnsRenamed({"crawl_day": "day_before", "fingerprint": "before"})
            .join(
                literal_rows(self.spark, day_pairs, "day_before date, crawl_day date"),
                "day_before",
            )
        )
        status = (
            when(col("before").isNull(), "new")
            .when(col("fingerprint").isNull(), "removed")
            .when(col("fingerprint") != col("before"), "changed")
            .otherwise("unchanged")
        )
        return current.join(previous, PRODUCT_DAY_KEY, "full").select(
            *PRODUCT_DAY_KEY, status.alias("status"), "fingerprint"
        )
