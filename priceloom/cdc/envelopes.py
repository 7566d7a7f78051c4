"""Decode CDC message envelopes from streaming or batch DataFrames."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, length, lpad, ltrim, struct, unbase64, when

from priceloom.functions.binding import let
from priceloom.functions.money import PRICE_TYPE
from priceloom.operators.parsing import parse_valid_json

LOG_POSITION_COLUMNS = ["log_partition", "log_offset"]
CHANGE_ORDER = ["log_offset", "log_partition"]
SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"

# price and discount_pct are base64-encoded binary decimals. Older messages omit discount_pct.
IMAGE_TYPE = "struct<product_id bigint, seller string, price string, currency string, in_stock boolean, discount_pct string>"
ENVELOPE_SCHEMA = f"op string, ts_ms bigint, before {IMAGE_TYPE}, after {IMAGE_TYPE}"

_BASE64_PATTERN = (
    r"\A(?=.)(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
)


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode CDC messages into ``op``, ``ts_ms`` and typed ``before`` and ``after`` images, skipping tombstones."""
    images = (
        _decode_row_image(col("record")[image]).alias(image)
        for image in ("before", "after")
    )
    return (
        parse_valid_json(messages, "envelope", ENVELOPE_SCHEMA)
        .where(col("record.op").isin(SNAPSHOT, INSERT, UPDATE, DELETE))
        .select(*LOG_POSITION_COLUMNS, "offer_id", "record.op", "record.ts_ms", *images)
    )


def decode_base64_decimal(encoded: Column, data_type: str) -> Column:
    """Decode a base64 big-endian two's-complement value as a decimal with scale 2 and precision up to 18.

    Return null on invalid input or overflow.
    """

    def parse_signed_hex(hex_digits: Column) -> Column:
        # Strip redundant leading sign digits, then sign-extend to 64 bits so ``conv`` reads the value as signed.
        sign_digit = when(hex_digits >= "8", "F").otherwise("0")
        significant_digits = ltrim(hex_digits, sign_digit)
        return when(
            length(significant_digits) < 16,
            conv(lpad(significant_digits, 16, sign_digit), 16, -10),
        )

    unscaled_value = let(
        F.hex(unbase64(when(encoded.rlike(_BASE64_PATTERN), encoded))), parse_signed_hex
    )
    return (unscaled_value.cast("decimal(19,0)") * Decimal("0.01")).try_cast(data_type)


def _decode_row_image(image: Column) -> Column:
    """Decode the decimal fields of a row image. All fields are null if the image is missing."""
    return struct(
        image["product_id"].alias("product_id"),
        image["seller"].alias("seller"),
        decode_base64_decimal(image["price"], PRICE_TYPE).alias("price"),
        image["currency"].alias("currency"),
        image["in_stock"].alias("in_stock"),
        decode_base64_decimal(image["discount_pct"], "decimal(5,2)").alias(
            "discount_pct"
        ),
    )
