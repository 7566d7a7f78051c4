"""Strictly typed access to parsed JSON values.

Each getter takes a variant and returns null if the value is missing, null or of another JSON type. Spark's built-in
readers would coerce ``12`` to ``"12"``, or ``"true"`` to ``true``, masking scraper errors.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    schema_of_variant,
    substring_index,
    to_json,
    try_variant_get,
    when,
)

from priceloom.functions.binding import let

OBJECT_TYPE = "map<string,variant>"


def is_present(value: Column) -> Column:
    """Check whether the value exists and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_number(value: Column, data_type: str = "double") -> Column:
    """Cast any JSON number to ``data_type``. Return null for non-numeric values or on overflow."""
    type_name = substring_index(schema_of_variant(value), "(", 1)
    return when(
        type_name.isin("DECIMAL", "BIGINT", "DOUBLE"), value.try_cast(data_type)
    )


def as_object_text(value: Column) -> Column:
    """Serialize an object to compact JSON with sorted keys, so that equal objects produce equal strings."""
    return let(to_json(value), lambda text: when(text.startswith("{"), text))


def get_member(value: Column, key: str) -> Column:
    """Return the value for ``key`` in a nested object, or null if ``value`` is not an object."""
    return try_variant_get(value, f"$['{key}']", "variant")
