"""Listing page entries: aggregation, normalization and upserts into the serving catalog."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from priceloom.crawl.fetches import filter_successful_fetches
from priceloom.functions.money import (
    TOTAL,
    format_canonical_price,
    parse_amount,
    parse_currency,
    ratio,
)
from priceloom.functions.rules import first_failed_rule
from priceloom.functions.text import extract_first_count, normalize_whitespace, strip
from priceloom.functions.times import moment, on_days
from priceloom.operators.parsing import evaluate_once
from priceloom.operators.ranking import latest_per_key
from priceloom.session import run_concurrently
from priceloom.sources.stored import MergeOnReadTable, StoredTable

SOURCE_TIERS = (1, 2, 3)
# Maps each rejection reason to the required field whose absence triggers it.
REQUIRED_FIELDS = {
    "missing_sku": "sku",
    "missing_title": "title",
    "missing_price": "list_price",
    "missing_url": "url",
}
CATALOG_COLUMNS = [
    "sku",
    "title",
    "url",
    "price_amount",
    "currency",
    "in_stock",
    "updated_at",
]
_ENTRY_ORDER = ["updated_at", "fetch_id", "position"]


def entries(fetches: DataFrame) -> DataFrame:
    """Explode ``listings`` into one row per entry with a zero-based ``position``. Null entries yield null fields."""
    exploded = fetches.select(
        "fetch_id", "fetched_at", posexplode("listings").alias("position", "entry")
    )
    return exploded.select("fetch_id", "fetched_at", "position", "entry.*")


def summarize_category_tiers(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the entry count and mean price per category, with counts broken down by source tier."""
    listings = (
        filter_successful_fetches(fetches, "listing")
        .join(sources.select("source_id", "tier"), "source_id", "left")
        .select("tier", inline(array_compact("listings")))
    )
    return listings.groupBy("category").agg(
        count("*").alias("listing_count"),
        (avg("price_cents") / 100).alias("avg_price_usd"),
        *(count_if(col("tier") == tier).alias(f"tier_{tier}") for tier in SOURCE_TIERS),
    )


def page_summaries(fetches: DataFrame) -> DataFrame:
    """Compute each listing page's entry count, total and mean price, and categories without a shuffle."""
    pages = filter_successful_fetches(fetches, "listing").select(
        "fetch_id", array_compact(coalesce("listings", array())).alias("entries")
    )
    prices = array_compact("entries.price_cents")
    total_cents = aggregate(prices, lit(0).cast(TOTAL), lambda acc, price: acc + price)
    return pages.withColumn("total_price_usd", (total_cents / 100).cast(TOTAL)).select(
        "fetch_id",
        size("entries").alias("listing_count"),
        "total_price_usd",
        ratio(col("total_price_usd"), size("entries")).alias("avg_price_usd"),
        sort_array(array_compact(array_distinct("entries.category"))).alias(
            "categories"
        ),
    )


def with_parsed_price(listings: DataFrame) -> DataFrame:
    """Parse ``list_price`` into ``amount``, ``currency`` and ``canonical`` text. All are null if parsing fails."""
    price_text = strip(col("list_price"))
    parsed = evaluate_once(
        listings,
        amount=parse_amount(col("list_price")),
        currency=parse_currency(price_text),
    )
    amount = col("amount")
    currency = col("currency")
    return parsed.withColumns(
        {
            "amount": when(currency.isNotNull(), amount),
            "currency": when(amount.isNotNull(), currency),
            "canonical": format_canonical_price(amount, currency),
        }
    )


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Normalize entries. Those missing a required field get a rejection ``reason`` and null normalized fields."""
    normalized_columns = {
        "sku": col("sku"),
        "title": normalize_whitespace(col("title")),
        "url": strip(col("url")),
        "in_stock": coalesce("in_stock", lit(True)),
        "quantity": extract_first_count(col("quantity")),
    }
    reason = first_failed_rule(
        {reason: col(name).isNotNull() for reason, name in REQUIRED_FIELDS.items()}
    )
    output_columns = {
        name: when(col("reason").isNull(), value)
        for name, value in normalized_columns.items()
    }
    return listings.withColumn("reason", reason).withColumns(output_columns)


class ServingCatalog:
    """Serves the latest accepted entry per SKU. Loads are idempotent, and days can be loaded in any order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rejected = StoredTable(spark, f"{root}/rejected", "crawl_day")
        self._entries = MergeOnReadTable(
            spark,
            f"{root}/catalog",
            lambda df: latest_per_key(df, ["sku"], _ENTRY_ORDER),
        )

    def load(self, fetches: DataFrame, days: Sequence[date]) -> None:
        """Upsert the accepted entries for ``days`` and store the raw rejected entries with their rejection reason."""
        listings = entries(
            filter_successful_fetches(
                fetches.where(on_days(col("fetched_at"), days)), "listing"
            )
        )
        validated = with_parsed_price(
            normalize_listings(listings.withColumn("entry", struct(*listings.columns)))
        ).withColumns(
            {
                "reason": coalesce(
                    "reason", when(col("amount").isNull(), "unparsable_price")
                ),
                "price_amount": col("amount"),
                "updated_at": col("fetched_at"),
                "crawl_day": to_date("fetched_at"),
            }
        )
        accepted = validated.where(col("reason").isNull()).select(
            *CATALOG_COLUMNS, "fetch_id", "position"
        )
        rejected = validated.where(col("reason").isNotNull()).select(
            "crawl_day", "reason", "entry.*"
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._entries.merge(accepted),
                lambda: self.rejected.replace_partitions(rejected, days),
            ],
        )

    def read(self, updated_after: datetime | None = None) -> DataFrame:
        """Read the catalog, optionally filtered to rows updated strictly after the ``updated_after`` watermark."""
        catalog = self._entries.read().select(*CATALOG_COLUMNS)
        return (
            catalog
            if updated_after is None
            else catalog.where(col("updated_at") > moment(updated_after))
        )
