"""Helpers for joining aggregates back to their detail rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.sources.scratch import stage


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality. The join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to an aggregate with one row per key.

    When joined directly after aggregation, ``agg_df`` has no known size and its partitioning prevents AQE
    from splitting hot keys. Staging it first lets Spark broadcast it if its measured size is within the
    session's threshold, or otherwise split the skewed partitions of the shuffle join.
    """
    return join_null_safe(df, stage(agg_df), keys, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
