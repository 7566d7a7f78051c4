"""Text cleaning and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
    when,
)

# Regular-expression fragments.
SPACE = r"\p{IsWhite_Space}"
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|{SPACE}(?<!{SPACE}{{2}}){SPACE}*+\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Strip the text and collapse consecutive Unicode whitespace into a single space."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def has_content(text: Column) -> Column:
    return text.rlike(f"[^{SPACE}]")


def non_blank(text: Column) -> Column:
    """Return the stripped text, or null if it is blank."""
    return regexp_substr(text, lit(f"(?s)[^{SPACE}](?:.*[^{SPACE}])?"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: Column) -> Column:
    """Split text into lowercase ASCII alphanumeric tokens, preserving order."""
    return words(lower(regexp_replace(text, "[^A-Za-z0-9]+", " ")))


def tokenize_unicode(text: Column) -> Column:
    """Split text into tokens of Unicode letters and decimal digits, preserving order and lowercasing only ASCII."""
    return regexp_extract_all(ascii_lower(text), lit(r"[\p{L}\p{Nd}]++"), 0)


def words(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens, preserving order."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def parse_plain_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal string such as ``-12.5``. Return null for exponents, units, padding or overflow."""
    return regexp_substr(text, lit(rf"\A{PLAIN_DECIMAL}\z")).try_cast(data_type)


def extract_first_count(text: Column) -> Column:
    """Extract the first integer. Return null if it is missing, has a minus sign or overflows."""
    number = regexp_substr(text, lit("-?[0-9]+"))
    return when(~number.startswith("-"), number.try_cast("bigint"))
