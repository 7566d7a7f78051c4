"""Helpers for splitting a table into batches for incremental processing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_into_batches(
    df: DataFrame, position_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive ranges of the non-null integer ``position_col``; some may be empty."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(position_col), F.max(position_col)).first()
    )
    boundaries = [
        low + (high + 1 - low) * i // num_batches for i in range(num_batches + 1)
    ]
    return [
        df.where(col(position_col).between(boundaries[i], boundaries[i + 1] - 1))
        for i in range(num_batches)
    ]


def collect_distinct_dates(df: DataFrame, timestamp: Column) -> list[date]:
    """Collect the sorted distinct dates to the driver. The result size is bounded by the date range."""
    return sorted(
        day
        for (day,) in df.select(timestamp.cast("date")).dropna().distinct().collect()
    )
