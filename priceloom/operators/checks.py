"""Data quality checks. Each returns the violating rows, so an empty result means the check passed."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, rand, when

from priceloom.functions.rules import is_true
from priceloom.sources.scratch import stage

# Sample fraction and minimum sample count for hot key detection. A key with around ten thousand rows almost always
# qualifies. A key with only a few rows almost never does, which matters because any hot key costs an extra scan.
HOT_KEY_SAMPLE = 0.002
HOT_KEY_COPIES = 5


@dataclass(frozen=True)
class TableProfile:
    """Results shared by a table's checks: the row count (``size``), violating rows (``suspects``) and ``hot_keys``."""

    size: int
    suspects: DataFrame
    hot_keys: DataFrame


def profile_table(
    rows: DataFrame, key: Sequence[str], condition: Column
) -> TableProfile:
    """Count rows, evaluate ``condition`` and detect hot keys in a single scan of the required columns.

    Full rows are read only if ``condition`` is false or null for at least one row.
    """
    flagged = rows.select(
        *key,
        (rand(seed=0) < HOT_KEY_SAMPLE).alias("_drawn"),
        is_true(condition).alias("_holds")
    )
    # Rows outside the sample are counted under the null key.
    by_key = flagged.groupBy(
        *(when(col("_drawn"), col(key_col)).alias(key_col) for key_col in key)
    )
    key_counts = stage(
        by_key.agg(
            count("*").alias("_rows"), count_if(~col("_holds")).alias("_suspects")
        )
    )
    is_hot = reduce(and_, map(isnotnull, key)) & (col("_rows") >= HOT_KEY_COPIES)
    row_count, violation_count, hot_key_count = key_counts.agg(
        F.sum("_rows"), F.sum("_suspects"), count_if(is_hot)
    ).first()
    return TableProfile(
        row_count or 0,
        stage(satisfies(rows, condition)) if violation_count else rows.limit(0),
        (
            stage(key_counts.where(is_hot).select(*key))
            if hot_key_count
            else key_counts.select(*key).limit(0)
        ),
    )


def not_null(rows: DataFrame, column: str) -> DataFrame:
    return rows.where(col(column).isNull())


def unique(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame | None = None
) -> DataFrame:
    """Return all rows with a duplicate key, ignoring keys that contain a null.

    Rows are shuffled once to count duplicates. Keys that already repeat in a sample skip the count, so a hot key
    is never shuffled to a single task. Sampling affects only the execution path, never the result. Pass
    ``hot_keys`` if these rows have already been profiled on this key.
    """
    key = list(key)
    non_null_df = rows.dropna(subset=key)
    hot_keys_df = (
        profile_table(rows, key, lit(True)).hot_keys if hot_keys is None else hot_keys
    )
    with_counts = non_null_df.join(hot_keys_df, key, "left_anti").withColumn(
        "_copies", count("*").over(Window.partitionBy(*key))
    )
    duplicates = with_counts.where(col("_copies") > 1).drop("_copies")
    return duplicates.unionByName(
        non_null_df.join(hot_keys_df, key, "left_semi")
    ).select(*rows.columns)


def relationship(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Check referential integrity: return rows whose non-null ``column`` has no match in that column of ``parents``.

    Only distinct values are compared. Full rows are shuffled only if there are too many orphan keys to broadcast.
    """
    orphan_keys = stage(
        rows.select(column).dropna().distinct().join(parents, column, "left_anti")
    )
    return rows.join(orphan_keys, column, "left_semi").select(*rows.columns)


def accepted_values(
    rows: DataFrame, column: str, values: Sequence[object]
) -> DataFrame:
    """Return rows whose non-null ``column`` is not in ``values``."""
    return rows.where(~col(column).isin(*values))


def satisfies(rows: DataFrame, condition: Column) -> DataFrame:
    """Return rows for which ``condition`` is false or null."""
    return rows.where(~is_true(condition))
