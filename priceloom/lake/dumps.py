"""Parsing of the scrapers' JSON Lines dumps, and queries that run directly on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from priceloom.functions.binding import let
from priceloom.functions.json_values import (
    as_number,
    as_object_text,
    as_string,
    get_member,
)
from priceloom.functions.money import PRICE_TYPE
from priceloom.functions.text import parse_plain_decimal
from priceloom.operators.parsing import with_parsed_json
from priceloom.operators.ranking import top_n_per_group

# Field names and data types of a dump record.
RECORD_FIELDS = {
    "product_id": "bigint",
    "source_id": "bigint",
    "url": "string",
    "title": "string",
    "category_id": "bigint",
    "brand": "string",
    "price": "double",
    "currency": "string",
    "in_stock": "boolean",
    "captured_at": "string",
    "attrs": "variant",
    "scrape_run_id": "string",
    "http_status": "bigint",
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()
)

HTTP_OK = 200
LOW_PRICE_THRESHOLD = 20
MID_PRICE_THRESHOLD = 100


def records(lines_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the typed fields of each ``line`` that is a single JSON object, with ``attrs`` as a canonical JSON string."""
    return _parse_valid_records(lines_df).select(*passthrough_columns, *RECORD_FIELDS)


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Classify each line as a ``record`` with typed fields, or as ``broken`` with its ``file_name`` and raw ``line``."""
    is_malformed = col("record").isNull()
    diagnostic_columns = (
        when(is_malformed, col(name)).alias(name) for name in ("file_name", "line")
    )
    outcome = when(is_malformed, "broken").otherwise("record")
    return _parse_lines(lines_df).select(
        *RECORD_FIELDS, *diagnostic_columns, outcome.alias("outcome")
    )


def get_distinct_successful_offers(
    lines_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from the deduplicated records of successful scrapes.

    Deduplication uses a hash of the whole record to avoid shuffling large attributes and unused fields.
    """
    digest = unhex(sha2(to_json(struct(*RECORD_FIELDS)), 256)).alias("_digest")
    return (
        _parse_valid_records(lines_df)
        .where(col("http_status") == HTTP_OK)
        .select(digest, *columns)
        .distinct()
        .drop("_digest")
    )


def rank_top_offers(lines_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` highest-priced offers per source, with their row number, rank and dense rank."""
    offers_df = get_distinct_successful_offers(
        lines_df, "source_id", "product_id", "price"
    ).dropna()
    top_offers_df = top_n_per_group(
        offers_df, ["source_id"], [desc("price"), desc("product_id")], limit, "rn"
    )
    # Ranking after the top-N filter is safe: a rank depends only on higher-priced offers, which are all retained.
    price_window = Window.partitionBy("source_id").orderBy(desc("price"))
    return top_offers_df.select("source_id", "rn", "product_id", "price").withColumns(
        {
            "price_rank": F.rank().over(price_window),
            "price_dense_rank": dense_rank().over(price_window),
        }
    )


def get_latest_price_changes(lines_df: DataFrame) -> DataFrame:
    """Return each product's latest and previous scraped prices across all sources, and their difference."""
    offers_df = get_distinct_successful_offers(
        lines_df, "product_id", "captured_at", "source_id", "price"
    )
    valid_df = offers_df.dropna(subset=["product_id", "captured_at", "price"])
    latest_two_df = top_n_per_group(
        valid_df,
        ["product_id"],
        [desc("captured_at"), desc("source_id"), desc("price")],
        2,
    )
    value_columns = {
        "price": col("price").try_cast(PRICE_TYPE),
        "captured_at": col("captured_at"),
    }
    pivot_exprs = [
        F.max(when(col("rank") == rank, value)).alias(f"{prefix}_{name}")
        for rank, prefix in enumerate(["latest", "prev"], start=1)
        for name, value in value_columns.items()
    ]
    price_delta = col("latest_price") - col("prev_price")
    return (
        latest_two_df.groupBy("product_id")
        .agg(*pivot_exprs)
        .withColumn("price_delta", price_delta)
    )


def extract_price_buckets_and_weights(lines_df: DataFrame) -> DataFrame:
    """Return each offer's price bucket and weight. Scrapers send the weight as either a number or a string."""
    raw_weight = get_member(col("record.attrs"), "weight_g")
    weight = let(
        raw_weight,
        lambda value: coalesce(
            as_number(value), parse_plain_decimal(as_string(value), "double")
        ),
    )
    offers_df = get_distinct_successful_offers(
        lines_df, "product_id", "source_id", "price", weight.alias("weight_g")
    )
    return offers_df.select(
        "product_id",
        "source_id",
        "price",
        price_bucket(col("price")).alias("bucket"),
        "weight_g",
    )


def aggregate_by_price_bucket(offers_df: DataFrame) -> DataFrame:
    return offers_df.groupBy("bucket").agg(
        count("*").alias("rows"),
        count("weight_g").alias("weighed_rows"),
        F.sum("weight_g").alias("weight_g"),
    )


def price_bucket(price: Column) -> Column:
    return (
        when(price.isNull(), "unknown")
        .when(price < LOW_PRICE_THRESHOLD, "low")
        .when(price < MID_PRICE_THRESHOLD, "mid")
        .otherwise("high")
    )


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    fields = {name: col("record")[name] for name in RECORD_FIELDS}
    return with_parsed_json(lines_df, "line", RECORD_SCHEMA).withColumns(
        fields | {"attrs": as_object_text(fields["attrs"])}
    )


def _parse_valid_records(lines_df: DataFrame) -> DataFrame:
    return _parse_lines(lines_df).where(col("record").isNotNull())
