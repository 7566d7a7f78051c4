"""SCD Type 2 history built from change events, and point-in-time (as-of) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    max_by,
    octet_length,
    sort_array,
    struct,
    when,
)

from priceloom.operators.joins import union_all
from priceloom.operators.series import Series
from priceloom.operators.slicing import with_sorted_position
from priceloom.sources.scratch import stage

MAX_BROADCAST_BYTES_SETTING = "spark.priceloom.maxHistoryBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_OVERHEAD_BYTES_PER_VALUE = 16


def last_non_null(
    value_col: str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the last non-null ``value_col`` by ``order_by``, optionally filtered by ``condition``."""
    is_eligible = (
        col(value_col).isNotNull()
        if condition is None
        else col(value_col).isNotNull() & condition
    )
    return max_by(value_col, when(is_eligible, struct(*order_by)))


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build a Type 2 slowly changing dimension from partial updates.

    A null attribute in a change keeps its previous value. Changes with the same timestamp produce at most one
    version, and no-op changes produce none. ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null
    for the current version.
    """
    merged_changes = changes.groupBy(*keys, time_col).agg(
        *(last_non_null(name, [tiebreak_col]).alias(name) for name in attributes)
    )
    state = struct(*attributes)
    versions = (
        Series.of(merged_changes, keys, [time_col], like=changes)
        .with_last_known(**{name: col(name) for name in attributes})
        .with_previous(_before=state)
        .where(~col("_before").eqNullSafe(state))
        .with_next(valid_to=col(time_col))
    )
    return versions.rows.select(
        *keys, col(time_col).alias("valid_from"), "valid_to", *attributes
    )


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    like: DataFrame | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Join each row to the ``value_cols`` of its key's latest version with ``valid_from`` at or before ``time_col``.

    ``history`` must have one row per key and ``valid_from``. No rows are dropped or duplicated: unmatched rows get
    null values. The join never fans out to all versions of a key. A history whose measured size is small is
    broadcast and searched; a larger one is unioned with the rows and forward-filled in time order.

    Both inputs are read more than once, so they are staged first. Set ``is_stored`` if the history is already stored.
    To skip staging ``df``, pass as ``like`` a cheap DataFrame with the same keys and times for hot key detection.
    """
    valid_history = history.dropna(subset=[*keys, "valid_from"])
    versions = valid_history.select(
        *keys, col("valid_from").alias("_at"), struct(*value_cols).alias("_version")
    )
    versions = versions if is_stored else stage(versions)
    max_versions, size_bytes = _estimate_history_size(versions, keys, len(value_cols))
    if size_bytes <= int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    ):
        joined = _asof_join_broadcast(df, versions, keys, time_col, max_versions)
    else:
        joined = _asof_join_union(df, versions, keys, time_col, like)
    return joined.select(*df.columns, "_version.*")


def _estimate_history_size(
    versions: DataFrame, keys: Sequence[str], value_count: int
) -> tuple[int, int]:
    """Return the maximum number of versions per key and the estimated total in-memory size in bytes."""
    overhead = _OVERHEAD_BYTES_PER_VALUE * (len(keys) + 1 + value_count)
    row_bytes = octet_length(struct(*versions.columns).cast("string")) + overhead
    key_stats = versions.groupBy(*keys).agg(
        count("*").alias("versions"), F.sum(row_bytes).alias("bytes")
    )
    max_versions, size_bytes = key_stats.agg(F.max("versions"), F.sum("bytes")).first()
    return max_versions or 0, size_bytes or 0


def _asof_join_broadcast(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_versions: int,
) -> DataFrame:
    timeline = sort_array(collect_list(struct("_at", "_version")))
    timelines = versions.groupBy(*keys).agg(
        timeline["_at"].alias("_starts"), timeline["_version"].alias("_versions")
    )
    joined = df.join(broadcast(timelines), list(keys), "left")
    indexed = with_sorted_position(
        joined, "_begun", col("_starts"), col(time_col), max_versions
    )
    return indexed.withColumn("_version", get("_versions", col("_begun") - 1))


def _asof_join_union(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    like: DataFrame | None,
) -> DataFrame:
    def union_with_versions(probes: DataFrame) -> DataFrame:
        # Versions have a null _spread, so they sort before rows with the same timestamp. The hash salts hot timestamps.
        return union_all(
            [
                probes.withColumns(
                    {"_at": col(time_col), "_spread": F.hash(*probes.columns)}
                ),
                versions,
            ]
        )

    timeline = union_with_versions(df) if like else stage(union_with_versions(df))
    series = Series.of(
        timeline, keys, ["_at", "_spread"], like=like and union_with_versions(like)
    )
    return series.with_last_known(_version=col("_version")).rows.where(
        col("_spread").isNotNull()
    )
