"""Window functions that stay parallel under key skew.

A plain window sorts all rows of a key in one task. A ``Series`` splits hot keys into ordered slices, evaluates the
window within each slice, and merges the result with a *carry*: one summary row per slice, accumulated over the
preceding slices. Results match the plain window, and non-skewed keys are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from priceloom.operators.joins import join_null_safe
from priceloom.operators.ranking import top_n_per_group
from priceloom.operators.slicing import SLICE, ShuffleStats, slice_hot_keys
from priceloom.session import get_shuffle_partitions
from priceloom.sources.scratch import stage


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, which should be unique within each key."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False
    is_sliced: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
        like: DataFrame | None = None,
        spread: ShuffleStats | None = None,
    ) -> Series:
        """Build a series, detecting hot keys with a row count and a sample of the key and sort columns.

        If ``df`` is expensive to compute, stage it first or pass a cheaper, similarly distributed DataFrame as
        ``like``. With no ``keys``, the whole table is one series. Slices are sized for the session's shuffle
        partitions; callers that do their own partitioning can override this with ``spread``.
        """
        like = like or df
        spread = spread or ShuffleStats(
            like.count(), get_shuffle_partitions(like.sparkSession)
        )
        sliced = slice_hot_keys(df, keys, order_by, descending, like, spread)
        return cls(sliced or df, keys, order_by, descending, sliced is not None)

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(SLICE)

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, SLICE] if self.is_sliced else list(self.keys)

    @property
    def hot_rows(self) -> DataFrame:
        """The rows of hot keys, including their slice index."""
        return self.sliced_rows.where(
            col(SLICE).isNotNull() if self.is_sliced else lit(False)
        )

    @property
    def ordinary_rows(self) -> DataFrame:
        """The rows of keys that are small enough for a plain window."""
        return self.where(col(SLICE).isNull()).rows if self.is_sliced else self.rows

    def where(self, condition: Column) -> Series:
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def with_previous(self, **values: Column) -> Series:
        """Add values from the previous row, like ``lag``."""
        return self._with_neighbour(values, backwards=False)

    def with_next(self, **values: Column) -> Series:
        """Add values from the next row, like ``lead``."""
        return self._with_neighbour(values, backwards=True)

    def with_position(self, output_col: str) -> Series:
        """Add a one-based row number within each key, as a bigint."""
        return self.with_running_sum(**{output_col: lit(1)})

    def with_running_sum(self, **values: Column) -> Series:
        return self._with_running(
            values,
            F.sum,
            F.sum,
            lambda local, carry: coalesce(local + carry, local, carry),
        )

    def with_running_max(self, **values: Column) -> Series:
        return self._with_running(values, F.max, F.max, greatest)

    def with_last_known(self, **values: Column) -> Series:
        """Forward-fill ``values`` with the last non-null value up to and including each row."""
        last_by = min_by if self.descending else max_by
        return self._with_running(
            values,
            lambda value: last(value, ignorenulls=True),
            lambda value: last_by(value, when(value.isNotNull(), struct(*self.order))),
            coalesce,
        )

    def with_trailing_mean(
        self, output_col: str, value: Column, window_size: int
    ) -> Series:
        """Add the moving average of a non-null ``value`` over each row and up to ``window_size - 1`` preceding rows."""
        value = value.cast("double")
        window = self._window().rowsBetween(1 - window_size, Window.currentRow)
        df = self.sliced_rows.withColumns(
            {"_sum": F.sum(value).over(window), "_n": F.count("*").over(window)}
        )
        total, count = col("_sum"), col("_n")
        if self.is_sliced and window_size > 1:
            df = self._join_carry(df, self._preceding_values(value, window_size - 1))
            carry_values = F.slice(
                coalesce("_carry", array()), 1, (window_size - count).cast("int")
            )
            total = aggregate(carry_values, total, lambda acc, x: acc + x)
            count = count + size(carry_values)
        return replace(
            self,
            sliced_rows=df.withColumn(output_col, total / count).drop(
                "_sum", "_n", "_carry"
            ),
        )

    def _with_running(
        self,
        values: Mapping[str, Column],
        window_fn: Callable[[Column], Column],
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> Series:
        """Add a running ``window_fn``, using ``agg_fn`` to summarize each slice and ``merge_fn`` to apply the carry."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.sliced_rows.withColumns(
            {name: window_fn(v).over(running_window) for name, v in values.items()}
        )
        if self.is_sliced:
            summaries = self._per_slice(
                *(agg_fn(value).alias(name) for name, value in values.items())
            )
            preceding_slices = self._slice_window().rowsBetween(
                Window.unboundedPreceding, -1
            )
            carry = struct(
                *(
                    window_fn(col(name)).over(preceding_slices).alias(name)
                    for name in values
                )
            )
            df = self._join_carry(df, summaries.withColumn("_carry", carry))
            df = df.withColumns(
                {name: merge_fn(col(name), col("_carry")[name]) for name in values}
            )
        return replace(self, sliced_rows=df.drop("_carry"))

    def _with_neighbour(self, values: Mapping[str, Column], backwards: bool) -> Series:
        offset_fn = lead if backwards else lag
        value_struct = struct(*(value.alias(name) for name, value in values.items()))
        df = self.sliced_rows.withColumn(
            "_neighbour", offset_fn(value_struct).over(self._window())
        )
        if self.is_sliced:
            boundary_fn = min_by if backwards != self.descending else max_by
            boundaries = self._per_slice(
                boundary_fn(value_struct, struct(*self.order)).alias("_edge")
            )
            df = self._join_carry(
                df,
                boundaries.withColumn(
                    "_carry", offset_fn("_edge").over(self._slice_window())
                ),
            )
            df = df.withColumn("_neighbour", coalesce("_neighbour", "_carry"))
        df = df.withColumns({name: col("_neighbour")[name] for name in values})
        return replace(self, sliced_rows=df.drop("_neighbour", "_carry"))

    def _preceding_values(self, value: Column, count: int) -> DataFrame:
        """Return a ``_carry`` array of the ``count`` values preceding each slice, nearest first."""
        reverse_order = [
            asc(name) if self.descending else desc(name) for name in self.order
        ]
        last_rows = top_n_per_group(
            self.hot_rows, self.slice_keys, reverse_order, count, "_back"
        )
        tail = sort_array(
            collect_list(struct("_back", value.alias("value"))), asc=False
        )["value"]
        tails = last_rows.groupBy(*self.slice_keys).agg(tail.alias("_tail"))
        preceding_tails = collect_list("_tail").over(
            self._slice_window().rowsBetween(-count, -1)
        )
        return tails.withColumn(
            "_carry", F.slice(reverse(flatten(preceding_tails)), 1, count)
        )

    def _window(self) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*self.slice_keys).orderBy(*map(direction, self.order))

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.hot_rows.groupBy(*self.slice_keys).agg(*aggregates)

    def _join_carry(self, df: DataFrame, carries: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per slice, and the slice count scales with the number of shuffle partitions.
        carries = broadcast(stage(carries.select(*self.slice_keys, "_carry")))
        return join_null_safe(df, carries, self.slice_keys, "left")
