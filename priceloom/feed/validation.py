"""Validation rules for feed records: basic checks at ingestion and the full data contract."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    to_date,
    translate,
    when,
)

from priceloom.functions.binding import let
from priceloom.functions.json_records import has_value
from priceloom.functions.json_values import as_number, as_string
from priceloom.functions.money import PRICE_TYPE
from priceloom.functions.rules import all_failed_rules, first_failed_rule
from priceloom.functions.text import matches
from priceloom.functions.times import parse_iso_instant
from priceloom.operators.parsing import evaluate_once, with_parsed_json

# The feed schema has evolved: price changed from a number to a string, and seller_rating was added.
RECORD_SCHEMA = (
    "source_site string, product_url string, title string, category string, price variant, currency string,"
    " in_stock boolean, scraped_at string, seller_rating double"
)
ORIGINAL_FIELDS = (
    "source_site",
    "product_url",
    "title",
    "category",
    "price",
    "currency",
    "in_stock",
    "scraped_at",
)
CONTRACT_FIELDS = (*ORIGINAL_FIELDS, "seller_rating")
CURRENCIES = ("USD", "EUR", "GBP")
PARSED_COLUMNS = ("record", "price_number", "added_keys")

# The highest plausible price in each category.
PRICE_CEILINGS = {
    "electronics": 9730,
    "kitchen": 1410,
    "apparel": 1210,
    "toys": 1000,
    "tools": 2030,
    "beauty": 630,
    "grocery": 200,
    "furniture": 16070,
}
DEFAULT_PRICE_CEILING = 16070

# Supported price string formats: "$1,299.00" and "1.299,00 EUR".
_SYMBOL_PREFIX_PATTERN = r"-?[$€£](?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]+)(?:\.[0-9]+)?"
_CODE_SUFFIX_PATTERN = rf"-?(?:[0-9]{{1,3}}(?:\.[0-9]{{3}})++|[0-9]+)(?:,[0-9]+)? (?:{'|'.join(CURRENCIES)})"


class Contract(NamedTuple):
    """Extensions to the original schema that a data contract version accepts."""

    optional_keys: tuple[str, ...]
    text_prices: bool


CONTRACT_VERSIONS = {
    1: Contract(optional_keys=(), text_prices=False),
    2: Contract(optional_keys=("seller_rating",), text_prices=False),
    3: Contract(optional_keys=("seller_rating",), text_prices=True),
}
CURRENT_CONTRACT = CONTRACT_VERSIONS[3]


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse feed lines into ``dt``, ``line_no``, the raw ``payload`` and the ``PARSED_COLUMNS``.

    ``record`` is null for a malformed line. ``price_number`` holds the price if it is a JSON number, and
    ``added_keys`` lists the keys that are not in the original schema.
    """
    parsed_df = with_parsed_json(
        lines_df.select("dt", "line_no", col("line").alias("payload")),
        "payload",
        RECORD_SCHEMA,
    )
    added_keys = array_except(json_object_keys("payload"), lit(list(ORIGINAL_FIELDS)))
    return parsed_df.withColumns(
        {"price_number": as_number(col("record.price")), "added_keys": added_keys}
    )


def triage(parsed_df: DataFrame) -> DataFrame:
    """Add the first quarantine ``reason`` and the ``stage`` that detected it. Both are null for a valid line."""
    record = col("record")
    price = col("price_number")
    rules = {
        "malformed": record.isNotNull(),
        "missing_product_url": has_value(record, "product_url"),
        "invalid_price": price.isNull() | _is_price_in_range(price, record["category"]),
        "unknown_currency": record["currency"].isin(*CURRENCIES),
        "invalid_scraped_at": _is_on_feed_day(parse_iso_instant(record["scraped_at"])),
    }
    stage = when(record.isNull(), "ingest").when(col("reason").isNotNull(), "validate")
    return (
        parsed_df.withColumn("reason", first_failed_rule(rules))
        .withColumn("stage", stage)
        .drop(*PARSED_COLUMNS)
    )


def check_contract(
    parsed_df: DataFrame, contract: Contract = CURRENT_CONTRACT
) -> DataFrame:
    """Add the typed contract fields and ``failed_rules`` (empty for a valid record, null for a malformed line)."""
    record = col("record")
    typed_fields = {name: record[name] for name in CONTRACT_FIELDS}
    typed_fields["price"] = (
        normalize_price(record["price"])
        if contract.text_prices
        else as_number(record["price"], PRICE_TYPE)
    )
    typed_fields["scraped_at"] = parse_iso_instant(record["scraped_at"])
    rules = {
        **{
            name: col(name).isNotNull()
            for name in ("source_site", "title", "category", "in_stock")
        },
        "product_url": col("product_url").startswith("/products/"),
        "price": _is_price_in_range(col("price"), col("category")),
        "currency": col("currency").isin(*CURRENCIES),
        "scraped_at": _is_on_feed_day(col("scraped_at")),
        "seller_rating": ~has_value(record, "seller_rating")
        | col("seller_rating").between(1, 5),
        "unknown_key": size(
            reduce(array_remove, contract.optional_keys, col("added_keys"))
        )
        == 0,
    }
    failed_rules = when(record.isNotNull(), all_failed_rules(rules))
    return (
        evaluate_once(parsed_df, **typed_fields)
        .withColumn("failed_rules", failed_rules)
        .drop(*PARSED_COLUMNS)
    )


def normalize_price(value: Column) -> Column:
    """Convert a JSON number, or a price string in either feed format, to a decimal rounded to cents."""
    return coalesce(
        as_number(value, PRICE_TYPE),
        let(as_string(value), _normalize_price_text).try_cast(PRICE_TYPE),
    )


def _normalize_price_text(text: Column) -> Column:
    numeric_text = regexp_replace(text, "[^-0-9.,]", "")
    symbol_prefix_case = when(
        matches(text, _SYMBOL_PREFIX_PATTERN), translate(numeric_text, ",", "")
    )
    return symbol_prefix_case.when(
        matches(text, _CODE_SUFFIX_PATTERN), translate(numeric_text, ",.", ".")
    )


def _is_price_in_range(price: Column, category: Column) -> Column:
    ceilings = (
        when(category == name, ceiling) for name, ceiling in PRICE_CEILINGS.items()
    )
    return (price > 0) & (price <= coalesce(*ceilings, lit(DEFAULT_PRICE_CEILING)))


def _is_on_feed_day(timestamp: Column) -> Column:
    return to_date(timestamp) == col("dt")
