"""Strict line-level validation of product CSV exports. Invalid lines are rejected with a reason, never coerced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, size, split, when

from priceloom.functions.rules import first_failed_rule
from priceloom.functions.text import PLAIN_DECIMAL, matches
from priceloom.functions.times import ISO_INSTANT
from priceloom.operators.parsing import evaluate_once
from priceloom.sources.stored import StoredTable, replace_tables

# Export schema, with columns in file order.
EXPORT_COLUMNS = {
    "id": "bigint",
    "sku": "string",
    "category": "string",
    "price": "double",
    "in_stock": "boolean",
    "scraped_at": "string",
}
LINE_KEY = ["file_name", "line_no"]


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Split non-header lines into string fields and set a rejection ``reason`` on invalid lines.

    The exports do not use quoting, and Spark's CSV reader would accept invalid lines because it parses permissively
    and trims values.
    """
    split_df = evaluate_once(
        lines_df.where(col("line_no") != 0), fields=split("line", ",")
    )
    parsed_df = split_df.withColumns(
        {name: get("fields", index) for index, name in enumerate(EXPORT_COLUMNS)}
    )
    rules = {
        "wrong_field_count": size("fields") == len(EXPORT_COLUMNS),
        "invalid_id": matches(col("id"), "[0-9]{1,18}"),
        "empty_sku": col("sku") != "",
        "invalid_price": matches(col("price"), PLAIN_DECIMAL),
        "non_positive_price": col("price").try_cast("double") > 0,
        "invalid_in_stock": col("in_stock").isin("true", "false"),
        "invalid_timestamp": matches(col("scraped_at"), ISO_INSTANT),
    }
    return parsed_df.withColumn("reason", first_failed_rule(rules)).drop("fields")


def convert_exports(lines_df: DataFrame, root: str) -> DataFrame:
    """Validate lines in a single pass, write them partitioned by outcome, and return the result for each line.

    Typed rows are written to ``root/lines/outcome=valid``, invalid lines and their reasons to ``outcome=rejected``,
    and row counts to ``root/report``.
    """
    is_valid = col("reason").isNull()
    validated_df = validate_lines(lines_df).select(
        *LINE_KEY,
        "reason",
        *(
            when(is_valid, col(name).try_cast(data_type)).alias(name)
            for name, data_type in EXPORT_COLUMNS.items()
        ),
        when(~is_valid, col("line")).alias("line"),
        when(is_valid, "valid").otherwise("rejected").alias("outcome"),
    )
    result_df = (
        StoredTable(lines_df.sparkSession, f"{root}/lines", "outcome")
        .replace(validated_df)
        .drop("line", "outcome")
    )
    report_df = result_df.agg(
        count("*").alias("rows_read"),
        count("id").alias("rows_valid"),
        count("reason").alias("rows_rejected"),
    )
    replace_tables(root, {"report": report_df})
    return result_df
