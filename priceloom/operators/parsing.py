"""Helpers for parsing text columns exactly once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from priceloom.functions.json_records import parse_object, parse_record


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not recompute them.

    The optimizer inlines a plain projection into every predicate that references it. A generator acts as an
    optimization barrier, and this one emits exactly one row per input row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str | None = None
) -> DataFrame:
    """Parse ``json_col`` into ``record``, which is null unless the text is exactly one valid JSON object.

    With a ``schema``, the result is a struct of strictly typed fields. Without one, it is a map from each key to a
    variant, which is several times slower to read.
    """
    return evaluate_once(
        df,
        record=(
            parse_record(col(json_col), schema)
            if schema
            else parse_object(col(json_col))
        ),
    )


def parse_valid_json(
    df: DataFrame, json_col: str, schema: str | None = None
) -> DataFrame:
    """Apply ``with_parsed_json`` and drop the rows that fail to parse."""
    return with_parsed_json(df, json_col, schema).where(col("record").isNotNull())
