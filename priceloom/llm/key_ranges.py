"""Deterministic range partitioning, independent of input partitioning and cluster configuration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from priceloom.llm.arrays import sizes_to_offsets, find_run_offsets
from priceloom.operators.slicing import with_sorted_position
from priceloom.sources.tables import literal_rows

MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32


def sample_range_boundaries(
    df: DataFrame, key: str, weight: Column, total_weight: int, n_ranges: int
) -> list[int]:
    """Return split points for about ``n_ranges`` ranges of equal weight, capped at roughly ``MAX_RANGES``.

    Each split point is the first key of a range; the first range has none. ``total_weight`` is the sum of ``weight``.
    Keys are sampled by hash, with probability proportional to their weight.
    """
    step = max(total_weight, 1) / (min(n_ranges, MAX_RANGES) * SAMPLES_PER_RANGE)
    is_sampled = pmod(xxhash64(key), lit(2**40)) / 2**40 * step < weight
    sampled = (
        df.where(is_sampled & col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(greatest(weight, lit(step))))
    )
    keys, weights = (
        column.to_numpy() for column in sampled.toArrow().sort_by(key).columns
    )
    return keys[
        find_run_offsets(
            sizes_to_offsets(np.ceil(weights))[:-1] // (step * SAMPLES_PER_RANGE)
        )[1:-1]
    ].tolist()


def with_range_id(
    df: DataFrame, output_col: str, key: Column, boundaries: list[int]
) -> DataFrame:
    """Add the zero-based id of the range containing ``key``. Null keys are assigned to the first range."""
    boundary_array = literal_rows(
        df.sparkSession, [(boundaries,)], "starts array<bigint>"
    ).scalar()
    return with_sorted_position(df, output_col, boundary_array, key, len(boundaries))
