"""Per-key sliding-window rate limiting, replayed over an event log.

Every decision depends on earlier decisions, which window functions cannot express, so each key's events are folded in
time order with ``aggregate``. Hot keys are split into slices that are processed in parallel. Each slice needs only the
final state of the previous slice. An idle gap of at least the window length resets that state, so only the sessions
between gaps are tracked across slices, in a single job that skips from one admitted event to the next.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    lag,
    last,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from priceloom.operators.joins import join_null_safe, join_aggregate
from priceloom.operators.series import Series
from priceloom.operators.slicing import SLICE, ShuffleStats
from priceloom.session import get_shuffle_partitions
from priceloom.sources.scratch import stage

# Accumulating every event's state in one fold would repeatedly copy a growing array, so slices are exploded in steps.
BLOCK_SIZES = (4096, 64, 1)
# Upper bound on the average events per task: larger logs get more tasks and slices rather than larger ones.
EVENTS_PER_TASK = 100_000


def apply_rate_limit(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    limit: int,
    span: int,
) -> DataFrame:
    """Admit an event if fewer than ``limit`` events with the same key were admitted less than ``span`` before it.

    Events are ordered by the integer ``time_col``, then ``id_col``. Returns those columns, the keys and the limiter
    state before each event: ``recent`` holds the unexpired admission times, oldest first, and ``refused`` counts the
    rejections since the last admission (null for a key's first event).
    """
    event_count = events.count()
    num_tasks = max(
        get_shuffle_partitions(events.sparkSession),
        math.ceil(event_count / EVENTS_PER_TASK),
    )
    series = Series.of(
        events.select(*keys, time_col, id_col),
        keys,
        [time_col, id_col],
        spread=ShuffleStats(event_count, num_tasks),
    )
    event = struct(col(time_col).alias("moment"), col(id_col).alias("id"))
    df = _collect_sorted_lists(
        series.sliced_rows, series.slice_keys, "_events", event, num_tasks
    )
    state = expr(
        "named_struct('recent', cast(array() AS array<bigint>), 'refused', cast(NULL AS bigint))"
    )
    if series.is_sliced:
        hot_slices = stage(
            _collect_sorted_lists(
                series.hot_rows, series.slice_keys, "times", col(time_col), num_tasks
            )
        )
        # Broadcast one row per slice. Staging or shuffling the events for the join would leave a few long-running tasks.
        entry_states = broadcast(
            stage(_compute_entry_states(hot_slices, keys, limit, span))
        )
        df = join_null_safe(df, entry_states, series.slice_keys, "left")
        state = coalesce("_entry", state)

    df = df.withColumn("_state", state)
    for block_size in BLOCK_SIZES:
        df = df.select(
            *keys,
            inline(_split_into_blocks(block_size, limit, span)).alias(
                "_events", "_state"
            ),
        )
    return df.select(
        *keys,
        expr("_events[0].moment").alias(time_col),
        expr("_events[0].id").alias(id_col),
        expr(_unexpired_admissions_sql("_state", "_events[0]", span)).alias("recent"),
        col("_state.refused").alias("refused"),
    )


def assign_fixed_windows(
    events: DataFrame, keys: Sequence[str], time_col: str, id_col: str, span: int
) -> DataFrame:
    """Assign events to windows of fixed length ``span``, opening a new window at an event when none is open.

    Adds ``window_end``, the zero-based position in the window (``place``) and a flag for each key's first event
    (``is_first``). The events that open windows are those that a rate limit of one would admit.
    """
    event_states = apply_rate_limit(events, keys, time_col, id_col, 1, span)
    return event_states.select(
        *keys,
        time_col,
        id_col,
        (coalesce(get("recent", 0), time_col) + span).alias("window_end"),
        when(size("recent") > 0, col("refused") + 1).otherwise(0).alias("place"),
        col("refused").isNull().alias("is_first"),
    )


def _collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    num_partitions: int,
) -> DataFrame:
    # These rows are small but expensive to process, so AQE, which sizes partitions by bytes, would use too few tasks.
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(value)).alias(output_col))
    )


def _unexpired_admissions_sql(state: str, event: str, span: int) -> str:
    return f"filter({state}.recent, admitted -> admitted > {event}.moment - {span:d})"


def _split_into_blocks(block_size: int, limit: int, span: int) -> Column:
    """Split ``_events`` into blocks of ``block_size``, each paired with the state after all preceding blocks.

    Written in SQL because nested Python lambdas take thousands of JVM calls to build. Calling ``transform`` on a
    single-element array binds the value to a name, so it is evaluated only once.
    """
    step_sql = f"""(before, event) -> transform(array({_unexpired_admissions_sql("before", "event", span)}), recent -> if(
        size(recent) < {limit:d},
        named_struct('recent', array_append(recent, event.moment), 'refused', 0L),
        named_struct('recent', recent, 'refused', before.refused + 1)
    ))[0]"""
    blocks_sql = f"""transform(
        sequence(0, size(_events) - 1, {block_size}),
        head -> transform(sequence(head, least(head + {block_size}, size(_events)) - 1), place -> _events[place])
    )"""
    states_sql = f"""aggregate(
        slice(blocks, 1, size(blocks) - 1),
        array(_state),
        (states, block) -> array_append(states, aggregate(block, element_at(states, -1), {step_sql}))
    )"""
    return expr(
        f"transform(array({blocks_sql}), blocks -> arrays_zip(blocks, {states_sql}))[0]"
    )


def _compute_entry_states(
    slices: DataFrame, keys: Sequence[str], limit: int, span: int
) -> DataFrame:
    """Compute each slice's initial state (``_entry``) from the sorted ``times``; null for a key's first slice."""
    times = col("times")
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    # Do not reference ``times`` in a lambda: Spark would inline its definition and rebuild the array for every element.
    next_times = F.slice(times, 2, size(times))
    last_gap_end = array_max(
        zip_with(times, next_times, lambda prev_ts, ts: when(ts - prev_ts >= span, ts))
    )
    slice_gaps = slices.select(
        *keys,
        SLICE,
        last_gap_end.alias("resumed"),
        monotonically_increasing_id().alias("slice_id"),
    )
    starts_session = col("resumed").isNotNull() | (row_number().over(slice_window) == 1)
    slice_gaps = slice_gaps.withColumn("stretch", when(starts_session, col("slice_id")))
    slice_sessions = stage(
        slice_gaps.withColumn(
            "stretch", last("stretch", ignorenulls=True).over(slice_window)
        )
    )

    times_since_gap = F.filter(times, lambda ts: ts >= coalesce("resumed", ts)).alias(
        "times"
    )
    slice_tails = join_aggregate(slices, slice_sessions, [*keys, SLICE]).select(
        "stretch", SLICE, "slice_id", times_since_gap
    )
    sorted_tails = slice_tails.repartition("stretch").sortWithinPartitions(
        "stretch", SLICE
    )
    schema = "slice_id bigint, recent array<bigint>, refused bigint"
    exit_states = sorted_tails.mapInArrow(
        partial(_compute_exit_states, limit, span), schema
    )
    entry_state = lag(struct("recent", "refused")).over(slice_window)
    return slice_sessions.join(exit_states, "slice_id").select(
        *keys, SLICE, entry_state.alias("_entry")
    )


def _compute_exit_states(
    limit: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's final state.

    Uses one binary search per admission, and there are at most ``limit`` admissions per span however hot the key is.
    """
    session_id, recent, refused = None, [], 0
    for batch in batches:
        for row in range(len(batch)):
            if batch["stretch"][row] != session_id:
                session_id, recent = batch["stretch"][row], []
            times = batch["times"][row].values.to_numpy()
            offset = 0
            while True:
                index = (
                    max(offset, np.searchsorted(times, recent[0] + span))
                    if len(recent) == limit
                    else offset
                )
                if index == len(times):
                    break
                recent = [*recent, times[index]][-limit:]
                offset = index + 1
                refused = 0
            refused += len(times) - offset
            yield pa.record_batch(
                {
                    "slice_id": [batch["slice_id"][row]],
                    "recent": [recent],
                    "refused": [refused],
                }
            )
