"""Range-partition suffixes into buckets small enough for a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from priceloom.llm.arrays import find_run_offsets, splitmix64_hash
from priceloom.llm.batches import to_binary_array, map_batches, flatten_text_bytes
from priceloom.llm.suffixes.anchors import (
    WindowConfig,
    SuffixBatch,
    extract_anchored_suffixes,
    as_byte_strings,
    expand_to_windows,
)
from priceloom.llm.suffixes.runs import build_sorted_runs

# Cap the sample size and the number of splitters, regardless of corpus size.
MAX_RANGES = 1024
SAMPLES_PER_RANGE = 128
# Oversample documents by this factor, then subsample their suffixes, so no single document dominates the sample.
SAMPLE_THINNING = 64
MIN_BUCKET_SUFFIXES = 10_000
NO_WITNESS = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SuffixPartitioner:
    """Sample-based range partitioner. The ranges affect only load balancing, never the results.

    Suffixes with the same anchor must be co-located in one bucket. Hot anchors, which are too frequent for that, are
    expanded into individual windows that can be split between any two distinct values. An equally frequent window
    becomes a splitter itself, and its witness (the minimum sampled document id containing it) identifies nearly all
    its occurrences as duplicates before the shuffle. If the corpus needs more than ``MAX_RANGES`` buckets, each range
    is hash-partitioned into ``folds`` buckets.
    """

    shape: WindowConfig
    hot_anchors: np.ndarray
    keys: np.ndarray
    witnesses: np.ndarray
    folds: int

    def is_hot(self, suffixes: SuffixBatch) -> np.ndarray:
        anchors = as_byte_strings(suffixes.contexts[:, : self.shape.anchor_bytes])
        return np.searchsorted(self.hot_anchors, anchors) < np.searchsorted(
            self.hot_anchors, anchors, "right"
        )

    def route(
        self, suffixes: SuffixBatch, key_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's bucket, based on its first ``key_bytes``, and whether a witness proves it a duplicate."""
        prefixes = suffixes.contexts[:, :key_bytes]
        keys = as_byte_strings(prefixes)
        buckets = np.searchsorted(self.keys, keys, "right") - 1
        is_duplicate = np.zeros(len(keys), bool)
        if key_bytes == self.shape.length:
            is_duplicate = (self.keys[buckets] == keys) & (
                self.witnesses[buckets] < suffixes.docs
            )
        if self.folds > 1:
            hashes = splitmix64_hash(
                np.einsum("ij,j->i", prefixes, splitmix64_hash(np.arange(key_bytes)))
            )
            buckets = buckets * self.folds + (hashes % self.folds).astype(np.int64)
        return buckets, is_duplicate


def iter_suffixes(
    batches: Iterator[pa.RecordBatch], shape: WindowConfig
) -> Iterator[SuffixBatch]:
    for batch in batches:
        yield from extract_anchored_suffixes(
            *flatten_text_bytes(batch["text"]), batch["doc_id"].to_numpy(), shape
        )


def build_partitioner(
    documents: DataFrame, shape: WindowConfig, bucket_size: int
) -> SuffixPartitioner:
    """Build a partitioner with about ``bucket_size`` suffixes per bucket, or fewer if that improves parallelism."""
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_suffixes = max(1, 2 * total_bytes // (shape.lead + 2))
    cores = documents.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(estimated_suffixes / bucket_size),
        min(2 * cores, estimated_suffixes // MIN_BUCKET_SUFFIXES),
    )
    sample_size = min(n_buckets, MAX_RANGES) * SAMPLES_PER_RANGE
    sample = _sample_suffixes(
        documents, shape, bucket_size, sample_size, estimated_suffixes
    )
    samples_per_bucket = sample_size / n_buckets

    anchors = as_byte_strings(sample.contexts[:, : shape.anchor_bytes])
    unique_anchors, inverse, counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    is_hot = counts >= max(3, samples_per_bucket / 2)
    windows = expand_to_windows(sample.where(is_hot[inverse]), shape)
    keys = np.concatenate(
        [
            as_byte_strings(windows.contexts[:, : shape.length]),
            anchors[~is_hot[inverse]],
            [b""],
        ]
    )
    doc_ids = np.pad(
        windows.docs, (0, len(keys) - len(windows.docs)), constant_values=NO_WITNESS
    )

    n_buckets = math.ceil(len(keys) / samples_per_bucket)
    n_ranges = min(n_buckets, MAX_RANGES)
    order = np.lexsort([doc_ids, keys])
    bounds = find_run_offsets(keys[order])
    split_rows = order[
        np.unique(
            bounds[
                np.searchsorted(
                    bounds, np.arange(n_ranges) * len(keys) // n_ranges, "right"
                )
                - 1
            ]
        )
    ]
    return SuffixPartitioner(
        shape,
        unique_anchors[is_hot],
        keys[split_rows],
        doc_ids[split_rows],
        math.ceil(n_buckets / n_ranges),
    )


def _sample_suffixes(
    documents: DataFrame,
    shape: WindowConfig,
    run_size: int,
    size: int,
    estimated_suffixes: int,
) -> SuffixBatch:
    """Sample about ``size`` of the suffixes that would be shuffled, capped at ``2 * size``."""
    document_fraction = min(1.0, SAMPLE_THINNING * size / estimated_suffixes)
    suffix_fraction = size / estimated_suffixes / document_fraction
    width = shape.length + shape.lead

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for run, _ in build_sorted_runs(iter_suffixes(batches, shape), shape, run_size):
            sample_keys = (
                splitmix64_hash(
                    splitmix64_hash(run.docs) + run.positions.astype(np.uint64)
                )
                / 2.0**64
            )
            sample = run.where(sample_keys < suffix_fraction)
            contexts = to_binary_array(
                sample.contexts.ravel(), np.arange(len(sample.docs) + 1) * width
            )
            yield [contexts, *sample[1:], sample_keys[sample_keys < suffix_fraction]]

    schema = "contexts binary, near smallint, far smallint, docs bigint, positions int, lot double"
    sampled_docs = documents.where(
        pmod(xxhash64("doc_id"), lit(2**40)) < document_fraction * 2**40
    )
    sample = (
        map_batches(sampled_docs, sample_partition, schema)
        .orderBy("lot")
        .limit(2 * size)
        .toArrow()
    )
    contexts = flatten_text_bytes(sample["contexts"].combine_chunks())[0].reshape(
        -1, width
    )
    return SuffixBatch(
        contexts, *(sample[name].to_numpy() for name in SuffixBatch._fields[1:])
    )
