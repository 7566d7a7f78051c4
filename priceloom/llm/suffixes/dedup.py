"""Exact substring deduplication by a merge sort of suffixes (Bingmann, Sanders, Schimek, 2020).

Each map task builds sorted runs of suffixes, range-partitions them at the splitters and front-codes the segments.
A single shuffle co-locates each bucket's segments, and loser trees merge them into a range of the suffix array with
its longest common prefix (LCP) array, which is used to find duplicates. Window equality is always determined by
comparing bytes, never hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod

from priceloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    find_run_offsets,
)
from priceloom.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_list_array,
    map_batches,
    map_partitioned_groups,
    record,
    flatten_text_bytes,
)
from priceloom.llm.suffixes.anchors import WindowConfig, SuffixBatch, expand_to_windows
from priceloom.llm.suffixes.merge import merge_runs
from priceloom.llm.suffixes.repeats import find_duplicate_spans
from priceloom.llm.suffixes.runs import decode, front_encode, build_sorted_runs
from priceloom.llm.suffixes.splitters import (
    SuffixPartitioner,
    build_partitioner,
    iter_suffixes,
)
from priceloom.llm.tables import deduplicate_by_key, stage_and_release
from priceloom.session import get_shuffle_partitions

MAX_LENGTH = 1024
# Each row holds either a front-coded run or duplicate spans already resolved map-side.
EXCHANGE_SCHEMA = "bucket bigint, headers binary, tails binary, settled binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = 50, suffixes_per_task: int = 200_000
) -> DataFrame:
    """Remove all bytes covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Reads ``doc_id`` and ``text`` (as UTF-8) and ignores other columns. Returns one row per document with ``doc_id``,
    ``n_bytes``, ``removed`` (the maximal removed spans as ``start`` and exclusive ``end``) and ``kept`` (the remaining
    bytes, as binary because a span boundary can fall inside a character). Substrings are matched against the original
    input and never cross document boundaries; duplicates within a single document are retained. Each task holds about
    ``suffixes_per_task`` suffixes at a time, regardless of text length.

    Null text is treated as empty. Rows are deduplicated by id, keeping the maximum text. Rows with a null id are
    excluded from matching and keep all their bytes. Empty input returns an empty result.
    """
    if not 1 <= min_length <= MAX_LENGTH:
        raise ValueError(f"min_length must lie between 1 and {MAX_LENGTH}")
    documents = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id", "text")
    valid_docs = documents.select(col("doc_id").cast("long"), "text").dropna()
    shape = WindowConfig(min_length)
    splitters = build_partitioner(valid_docs, shape, suffixes_per_task)
    runs = map_batches(
        valid_docs,
        partial(_emit_shuffle_runs, splitters, suffixes_per_task),
        EXCHANGE_SCHEMA,
    )
    # Buckets are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    n_partitions = min(
        get_shuffle_partitions(documents.sparkSession),
        len(splitters.keys) * splitters.folds,
    )
    partitioned = runs.repartitionById(
        n_partitions, pmod("bucket", lit(n_partitions)).cast("int")
    )
    spans = map_partitioned_groups(
        partitioned,
        ["bucket"],
        partial(_merge_buckets, shape),
        "doc_id bigint, span bigint",
    )
    spans_by_doc = stage_and_release(
        spans.groupBy("doc_id").agg(collect_list("span").alias("spans"))
    )
    remove_udf = make_batch_udf(
        _remove_spans,
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )
    joined = documents.join(spans_by_doc, "doc_id", "left")
    return joined.select("doc_id", remove_udf("text", "spans").alias("result")).select(
        "doc_id", "result.*"
    )


def _emit_shuffle_runs(
    splitters: SuffixPartitioner, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    shape = splitters.shape
    for run, duplicate_spans in build_sorted_runs(
        iter_suffixes(batches, shape), shape, size
    ):
        is_hot = splitters.is_hot(run)
        yield from _partition_run(
            run.where(~is_hot), duplicate_spans, splitters, shape.anchor_bytes
        )
        hot_rows, step = np.flatnonzero(is_hot), max(1, size // shape.length)
        windows = (
            expand_to_windows(run.take(hot_rows[i : i + step]), shape)
            for i in range(0, len(hot_rows), step)
        )
        for window_run, window_duplicate_spans in build_sorted_runs(
            windows, shape, size
        ):
            yield from _partition_run(
                window_run, window_duplicate_spans, splitters, shape.length
            )


def _partition_run(
    run: SuffixBatch,
    duplicate_spans: np.ndarray,
    splitters: SuffixPartitioner,
    key_bytes: int,
) -> Iterator[list]:
    buckets, is_duplicate = splitters.route(run, key_bytes)
    duplicate_spans = np.concatenate(
        [duplicate_spans, run.where(is_duplicate).spans(splitters.shape)]
    )
    if len(duplicate_spans):
        # Resolved spans can pass through any task; negative ids distinguish them from real buckets.
        yield [
            [-1 - duplicate_spans[0, 0] % 2**62],
            [None],
            [None],
            [duplicate_spans.tobytes()],
        ]
    order = np.flatnonzero(~is_duplicate)[
        np.argsort(buckets[~is_duplicate], kind="stable")
    ]
    if len(order):
        bounds = find_run_offsets(buckets[order])
        headers, tails = front_encode(run.take(order), bounds, splitters.shape)
        yield [buckets[order[bounds[:-1]]], headers, tails, [None] * len(headers)]


def _merge_buckets(
    shape: WindowConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    """Yield the document ids and duplicate spans of each bucket, with spans packed as ``start << 32 | end``."""
    for bucket in (
        batch[start:end].to_pydict() for start, end in zip(bounds, bounds[1:])
    ):
        if bucket["bucket"][0] < 0:
            spans = np.frombuffer(b"".join(bucket["settled"]), np.int64).reshape(-1, 3)
        else:
            suffixes, lcp, run_bounds = decode(
                bucket["headers"], bucket["tails"], shape
            )
            spans = find_duplicate_spans(
                suffixes,
                *merge_runs(suffixes.contexts[:, : shape.length], lcp, run_bounds),
                shape,
            )
        yield [spans[:, 0], spans[:, 1] << 32 | spans[:, 2]]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, bounds = flatten_text_bytes(texts)
    rows = offsets_to_group_ids(
        sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    # With the row index in the high bits, spans never merge across rows, and starts and ends can be sorted separately.
    starts, ends = (
        np.sort(rows << 32 | offsets)
        for offsets in np.divmod(spans.flatten().to_numpy(), 2**32)
    )
    follows_gap = starts > np.append(-1, ends)[:-1]
    (rows, starts), ends = (
        np.divmod(starts[follows_gap], 2**32),
        ends[np.roll(follows_gap, -1)] % 2**32,
    )
    segment_bounds = np.concatenate(
        [
            [0],
            (np.column_stack([starts, ends]) + bounds[rows, None]).ravel(),
            [len(data)],
        ]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds))
    ]
    span_bounds = np.searchsorted(rows, np.arange(len(bounds)))
    return record(
        n_bytes=np.diff(bounds),
        removed=to_list_array(record(start=starts, end=ends), span_bounds),
        kept=to_binary_array(
            retained_bytes, bounds - sizes_to_offsets(ends - starts)[span_bounds]
        ),
    )
