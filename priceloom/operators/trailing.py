"""Rolling sums over a trailing time window, computed in linear time.

A sliding range frame recomputes every window, which is quadratic for a hot key. This module computes each window as
the difference of two running sums, so values must have an exact type: integer or decimal.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from priceloom.operators.series import Series
from priceloom.sources.scratch import stage


def rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Sum ``values`` per key over the inclusive range ``[t - lookback, t]``, where ``t`` is each row's ``time_col``.

    ``time_col`` must be a non-null integer column and ``values`` must be non-null. Rows with the same key and
    timestamp share a window and may be collapsed into one row, whose ``weight`` is the number of rows it represents.
    """
    series = Series.of(df, keys, [time_col])
    time_window = Window.partitionBy(*keys).orderBy(time_col)
    running_window = time_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = time_window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    sums = (
        (
            F.sum(value).over(running_window)
            - coalesce(F.sum(value).over(expired_window), lit(0))
        ).alias(name)
        for name, value in values.items()
    )
    result = series.ordinary_rows.select(*keys, time_col, lit(1).alias("weight"), *sums)
    if series.is_sliced:
        result = result.unionByName(
            _rolling_sums_for_hot_keys(
                series.hot_rows, keys, time_col, lookback, values
            )
        )
    return result


def _rolling_sums_for_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute rolling sums as a single running sum, which can be split into slices.

    Each timestamp's totals are added at that time and subtracted ``lookback + 1`` later.
    """
    totals = (F.sum(value).alias(name) for name, value in values.items())
    per_timestamp = stage(
        df.groupBy(*keys, time_col).agg(count("*").alias("weight"), *totals)
    )
    entry_event = struct(time_col, "weight", *values)
    expiry_event = struct(
        (col(time_col) + lookback + 1).alias(time_col),
        lit(0).cast("bigint").alias("weight"),
        *((-col(name)).alias(name) for name in values),
    )
    # Expiry events have zero weight, so they sort before entry events with the same timestamp.
    events = Series.of(
        per_timestamp.select(*keys, inline(array(entry_event, expiry_event))),
        keys,
        [time_col, "weight"],
    )
    return events.with_running_sum(**{name: col(name) for name in values}).rows.where(
        col("weight") > 0
    )
