"""Exact order statistics for groups too large for a single task.

Spark's exact ``percentile`` collects all of a group's values in one task. This module counts each distinct value,
aggregates the counts into narrow logarithmic buckets, and sorts only the buckets that contain a requested rank.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, log1p, signum, when

from priceloom.operators.joins import join_null_safe, union_all
from priceloom.operators.series import Series
from priceloom.operators.slicing import get_min_slice_rows
from priceloom.sources.scratch import stage

# A bucket's relative width is under 1%; twelve-digit prices need fewer than 8,000 buckets.
BUCKETS_PER_LOG_UNIT = 128
MIN_BUCKETED_VALUE = 0.01


class Distribution:
    """The distribution of a finite numeric column within each group of ``keys``.

    The input is scanned once. ``weight`` names an optional column of frequency weights.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
    ):
        self.keys = list(keys)
        self.value = value
        occurrences = F.sum(weight) if weight else count("*")
        self.counts = stage(
            df.groupBy(*keys, value).agg(occurrences.alias("occurrences"))
        )

    def quantiles(
        self, probabilities: Mapping[str, float], interpolate: bool = True
    ) -> DataFrame:
        """Return each group's non-null count ``n`` and one column per named quantile, omitting all-null groups.

        Quantile p is at zero-based position p * (n - 1). Fractional positions are interpolated linearly, which is
        exact for decimals, or rounded half up if ``interpolate`` is false.
        """
        positions = {
            name: lit(Decimal(str(p))) * (col("n") - 1)
            for name, p in probabilities.items()
        }
        if not interpolate:
            positions = {
                name: F.round(position) for name, position in positions.items()
            }
        # A one-rank margin includes both ranks adjacent to a position, regardless of floating-point error.
        in_range = (
            (p * (col("n") - 1)).between(col("_first") - 1, col("_last") + 1)
            for p in probabilities.values()
        )
        buckets = self._bands().where(reduce(or_, in_range))
        # Staging gives the few selected buckets a known size, so the join filters the counts without shuffling them.
        ranked = self._ranked_values(stage(buckets)).groupBy(*self.keys, "n")
        return ranked.agg(
            *(
                self._value_at(position).alias(name)
                for name, position in positions.items()
            )
        )

    def at_ranks(self, requested_ranks: DataFrame) -> DataFrame:
        """Add the value at each zero-based ``rank``. The number of requested ranks per group must be bounded."""
        buckets = stage(self._bands())
        bucket_starts = buckets.select(*self.keys, "_band", col("_first").alias("rank"))
        rank_window = Window.partitionBy(*self.keys).orderBy("rank", "_is_wanted")
        bucketed_ranks = (
            union_all(
                [requested_ranks.withColumn("_is_wanted", lit(True)), bucket_starts]
            )
            .withColumn(
                "_band",
                F.max("_band").over(
                    rank_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .where("_is_wanted")
        )
        first_rank = (col("_end") - col("occurrences")).alias("rank")
        values = self._ranked_values(buckets).select(
            *self.keys, "_band", first_rank, self.value
        )
        merged = self._within_bands(
            union_all([bucketed_ranks, values]), ["rank", "_is_wanted"], buckets
        )
        filled = merged.with_last_known(**{self.value: col(self.value)}).rows
        return filled.where("_is_wanted").select(*requested_ranks.columns, self.value)

    def _banded(self) -> DataFrame:
        value = col(self.value).cast("double")
        bucket = floor(
            signum(value)
            * log1p(F.abs(value) / MIN_BUCKETED_VALUE)
            * BUCKETS_PER_LOG_UNIT
        )
        return self.counts.where(value.isNotNull()).withColumn("_band", bucket)

    def _bands(self) -> DataFrame:
        """Return each bucket's ``_first`` and ``_last`` rank, ``_distinct`` value count and group size ``n``."""
        by_bucket = self._banded().groupBy(*self.keys, "_band")
        sizes = by_bucket.agg(
            F.sum("occurrences").alias("_size"), count("*").alias("_distinct")
        )
        window = Window.partitionBy(*self.keys).orderBy("_band")
        cum_count = F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        n = F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return sizes.withColumns(
            {"_first": cum_count - col("_size"), "_last": cum_count - 1, "n": n}
        ).drop("_size")

    def _ranked_values(self, buckets: DataFrame) -> DataFrame:
        """Return the distinct values in ``buckets``, each with its exclusive end rank ``_end``."""
        values = join_null_safe(self._banded(), buckets, [*self.keys, "_band"])
        cumulative = self._within_bands(values, [self.value], buckets).with_running_sum(
            _through=col("occurrences")
        )
        return cumulative.rows.withColumn("_end", col("_first") + col("_through"))

    def _within_bands(
        self, df: DataFrame, order_by: Sequence[str], buckets: DataFrame
    ) -> Series:
        """Order rows within each bucket, skipping hot-key detection unless a bucket is oversized."""
        bucket_keys = [*self.keys, "_band"]
        if buckets.where(
            col("_distinct") > get_min_slice_rows(df.sparkSession)
        ).isEmpty():
            return Series(df, bucket_keys, order_by)
        return Series.of(stage(df), bucket_keys, order_by)

    def _value_at(self, position: Column) -> Column:
        lower = F.max(when(_holds(floor(position)), col(self.value)))
        upper = F.max(when(_holds(ceil(position)), col(self.value)))
        return lower + (upper - lower) * (position % 1)


def _holds(rank: Column) -> Column:
    return (rank >= col("_end") - col("occurrences")) & (rank < col("_end"))
