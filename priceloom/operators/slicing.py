"""Range partitioning of hot keys into ordered slices that each fit in one task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from priceloom.operators.joins import join_null_safe
from priceloom.operators.parsing import evaluate_once
from priceloom.session import get_shuffle_partitions
from priceloom.sources.scratch import stage

SLICE = "_slice"

MIN_SLICE_ROWS_SETTING = "spark.priceloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 100_000
# Slices are hash-partitioned; using several per partition evens out the skew from hash collisions.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32


class ShuffleStats(NamedTuple):
    """The row count and number of partitions of a shuffle."""

    row_count: int
    partitions: int


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum slice size: the number of rows that any task can safely sort."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    proxy_df: DataFrame,
    stats: ShuffleStats,
) -> DataFrame | None:
    """Add a ``SLICE`` index that increases in sort order within each hot key and is null for other keys.

    A key is hot if it has more rows than an average shuffle partition. Its slice boundaries are sampled from
    ``proxy_df`` and affect only load balancing, never results. Return None if there are no hot keys.
    """
    boundaries = _compute_slice_boundaries(proxy_df, keys, order_by, descending, stats)
    max_boundaries = (
        boundaries.agg(F.max(size("_cuts"))).first()[0] if boundaries else None
    )
    if not max_boundaries:
        return None
    # There are about SLICES_PER_PARTITION boundaries per shuffle partition, regardless of input size.
    if keys:
        df = join_null_safe(df, broadcast(boundaries), keys, "left")
    else:
        df = df.withColumn("_cuts", boundaries.scalar())
    sliced = with_sorted_position(
        df, SLICE, col("_cuts"), struct(*order_by), max_boundaries, descending
    )
    return sliced.withColumn(SLICE, when(col("_cuts").isNotNull(), col(SLICE))).drop(
        "_cuts"
    )


def with_sorted_position(
    df: DataFrame,
    output_col: str,
    sorted_array: Column,
    target: Column,
    longest: int,
    descending: bool = False,
) -> DataFrame:
    """Add the number of elements in ``sorted_array`` that sort at or before ``target``, like ``bisect_right``.

    This is an unrolled binary search with one compiled projection per step, for arrays of up to ``longest`` elements.
    Each step references the previous one three times, so a predicate pushed down through all steps would grow
    exponentially; ``evaluate_once`` blocks that pushdown.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(longest.bit_length())):
        next_position = col(output_col).bitwiseOR(2**bit)
        element = get(sorted_array, col(output_col).bitwiseOR(2**bit - 1))
        should_advance = element >= target if descending else element <= target
        df = df.withColumn(
            output_col, when(should_advance, next_position).otherwise(col(output_col))
        )
    return evaluate_once(df, **{output_col: col(output_col)})


def _compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool,
    stats: ShuffleStats,
) -> DataFrame | None:
    """Return each hot key's sorted boundaries as ``_cuts``, staged to stay consistent across tasks and retries."""
    rows_per_partition = stats.row_count // stats.partitions
    rows_per_slice = max(
        get_min_slice_rows(df.sparkSession), rows_per_partition // SLICES_PER_PARTITION
    )
    if stats.row_count <= 2 * rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*keys, struct(*order_by).alias("_at")).sample(
        stride / rows_per_slice, seed=0
    )
    numbered = sample.withColumn(
        "_nth", row_number().over(Window.partitionBy(*keys).orderBy("_at"))
    )
    return stage(
        numbered.where(col("_nth") % stride == 0)
        .groupBy(*keys)
        .agg(
            sort_array(collect_set("_at"), asc=not descending).alias("_cuts"),
            count("*").alias("_full_slices"),
        )
        .where((col("_full_slices") + 1) * rows_per_slice > rows_per_partition)
        .drop("_full_slices")
    )
