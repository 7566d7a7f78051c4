"""Exact arithmetic on monetary amounts and parsing of formatted prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    count,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    try_divide,
    upper,
    when,
)

from priceloom.functions.text import matches

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL = "decimal(38,2)"

# Currency symbols and ISO codes supported in formatted prices.
CURRENCY_SYMBOLS = {"$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY"}
CURRENCY_CODES = ("USD", "EUR", "GBP", "JPY", "CHF", "CAD", "AUD", "CNY", "INR")

_SYMBOL_PATTERN = f"[{''.join(CURRENCY_SYMBOLS)}]"
_CODE_PATTERN = f"(?i:{'|'.join(CURRENCY_CODES)})"
_CURRENCY_PREFIX_PATTERN = f"(?:- *+(?:{_SYMBOL_PATTERN}|{_CODE_PATTERN} )|(?:{_SYMBOL_PATTERN}|{_CODE_PATTERN} ) *+-?)[0-9., ]++"
_CURRENCY_SUFFIX_PATTERN = f"-?[0-9., ]++(?:{_SYMBOL_PATTERN}|(?<= ){_CODE_PATTERN})"


def round_to_cents(amount: Column) -> Column:
    """Round a floating-point amount to cents, half away from zero. Return null if it is not finite."""
    return amount.try_cast(AMOUNT_TYPE)


def to_integer_cents(price: Column) -> Column:
    """Convert a decimal price to integer cents."""
    return (price * 100).cast("bigint")


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if it has none."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide exact numbers and round once, half away from zero. Return null if the denominator is 0.

    Decimal division and ``avg`` already round their result, and double rounding can leave the last digit off by one.
    """
    scale_factor = 10**scale
    half_units = call_function(
        "div", numerator * (2 * scale_factor), nullif(denominator, lit(0))
    )
    return (half_units.cast("decimal(19,0)") / (2 * scale_factor)).cast(
        f"decimal({precision},{scale})"
    )


def rounded_mean(amount: Column | str, precision: int, scale: int) -> Column:
    """Return the mean of a group's non-null decimal amounts, rounded once."""
    return rounded_ratio(F.sum(amount), count(amount), precision, scale)


def share(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` rounded to four decimal places."""
    return rounded_ratio(part, whole, 5, 4)


def parse_currency(text: Column) -> Column:
    """Return the ISO code of a trimmed price such as ``$5``, ``5,00 €`` or ``chf -5``, or null for other formats."""
    currency = upper(regexp_substr(text, lit(f"{_SYMBOL_PATTERN}|{_CODE_PATTERN}")))
    for symbol, code in CURRENCY_SYMBOLS.items():
        currency = replace(currency, lit(symbol), lit(code))
    return when(
        matches(text, f"{_CURRENCY_PREFIX_PATTERN}|{_CURRENCY_SUFFIX_PATTERN}"),
        currency,
    )


def parse_amount(text: Column) -> Column:
    """Parse the amount from a price formatted as ``1,299.50`` or ``1.299,50``, rounded to cents.

    A comma is the decimal separator if it is the last separator and a period precedes it, or if it is the only
    separator and two digits follow. Return null if there are multiple decimal separators or no digits.
    """
    numeric_text = regexp_replace(text, "[^-0-9.,]+", "")
    comma_is_decimal = matches(numeric_text, r"[^.]*+\..*,[0-9]*+|-?[0-9]*+,[0-9]{2}")
    normalized = when(comma_is_decimal, translate(numeric_text, ",.", ".")).otherwise(
        translate(numeric_text, ",", "")
    )
    return normalized.try_cast(AMOUNT_TYPE)


def format_canonical_price(amount: Column, currency: Column) -> Column:
    """Format a price like ``EUR -1234.50``, which round-trips to the same amount and currency."""
    return concat(currency, lit(" "), amount.cast("string"))
