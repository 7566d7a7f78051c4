"""Helpers for running NumPy kernels on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from priceloom.llm.arrays import sizes_to_offsets, find_run_offsets

GroupKernel = Callable[[pa.RecordBatch, np.ndarray], Iterable[Sequence]]

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 256


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts as a flat array, along with their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. This is the inverse of ``flatten_text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def record(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_batch_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to row slices holding about ``SLICE_BYTES`` of the first column.

    The UDF is marked nondeterministic only to prevent Spark from evaluating it twice when filtering on its result.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(columns[0].type)
            else pc.binary_length
        )
        row_sizes = length_fn(columns[0]).fill_null(0).to_numpy() + ROW_BYTES
        offsets = find_run_offsets(sizes_to_offsets(row_sizes)[:-1] // SLICE_BYTES)
        return pa.concat_arrays(
            [
                kernel(*(column[a:b] for column in columns))
                for a, b in zip(offsets, offsets[1:])
            ]
        )

    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_batches(
    rows: DataFrame, kernel: Callable[[Iterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a kernel that yields plain lists of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in kernel(batches)
        )

    return rows.mapInArrow(apply_kernel, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: GroupKernel,
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``kernel(batch, offsets)`` on batches of complete groups, avoiding a separate call for each small group.

    The keys must be non-null integers, and the caller must ensure that every group is bounded in size.
    """
    partitioned_df = (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )
    return map_partitioned_groups(partitioned_df, keys, kernel, schema)


def map_partitioned_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` as in ``map_groups``, without a shuffle. Each group must already be in a single partition."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from kernel(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from kernel(batch, np.array([0, len(batch)]))

    return map_batches(df.sortWithinPartitions(*keys), apply_to_groups, schema)


def iter_group_pairs(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs within each group, in chunks no larger than the batch."""
    group_ends = np.repeat(offsets[1:], np.diff(offsets))
    left = np.arange(offsets[-1])
    for gap in range(1, np.diff(offsets).max()):
        left = left[left + gap < group_ends[left]]
        yield left, left + gap
