"""Silver layer of the feed, with structural cleaning only: malformed lines and duplicates are removed.

All partitions share one schema: a variant column per contract field, which preserves JSON types across schema
changes, and a single variant object containing all remaining keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    map_filter,
    parse_json,
    to_json,
    to_variant_object,
    when,
)

from priceloom.feed.store import FeedStore, require_lines_for_days
from priceloom.feed.validation import CONTRACT_FIELDS
from priceloom.functions.json_values import OBJECT_TYPE, is_present
from priceloom.operators.parsing import evaluate_once, parse_valid_json
from priceloom.sources.lines import read_lines

OTHER_KEYS = "other_keys"


def build_days(store: FeedStore, raw_dir: str, days: Sequence[date]) -> None:
    """Overwrite the ``silver`` partitions for ``days`` from the JSON Lines files under ``raw_dir/dt=<day>/``."""
    lines = require_lines_for_days(
        read_lines(store.spark, raw_dir, partitions="dt date"), days
    )
    deduplicated_df = (
        parse_valid_json(lines, "line")
        .select("dt", to_json("record").alias("text"))
        .distinct()
    )
    records = evaluate_once(
        deduplicated_df, record=parse_json("text").cast(OBJECT_TYPE)
    )
    extra_fields = to_variant_object(
        map_filter("record", lambda key, _: ~key.isin(*CONTRACT_FIELDS))
    )
    contract_columns = (col("record")[key].alias(key) for key in CONTRACT_FIELDS)
    store.replace_days(
        days,
        silver=records.select("dt", *contract_columns, extra_fields.alias(OTHER_KEYS)),
    )


def get_record_value(key: str) -> Column:
    """Return the value of ``key`` in a silver row as a variant, or null if the key is missing."""
    return (
        col(key) if key in CONTRACT_FIELDS else col(OTHER_KEYS).cast(OBJECT_TYPE)[key]
    )


def compute_key_coverage(silver_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows, distinct product URLs and rows populating each key, per day of the silver table."""
    url = get_record_value("product_url")
    return silver_df.groupBy("dt").agg(
        count("*").alias("row_count"),
        count_distinct(when(is_present(url), to_json(url))).alias("distinct_urls"),
        *(
            count_if(is_present(get_record_value(key))).alias(f"with_{key}")
            for key in keys
        ),
    )
