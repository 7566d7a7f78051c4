"""Build sorted runs of suffixes and serialize them with front coding for the shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

from priceloom.llm.arrays import sizes_to_offsets, group_minimum, find_run_offsets
from priceloom.llm.suffixes.anchors import WindowConfig, SuffixBatch, as_byte_strings
from priceloom.llm.suffixes.merge import common_prefix_lengths

HEADER_DTYPE = np.dtype(
    [
        ("shared", "<i2"),
        ("near", "<i2"),
        ("far", "<i2"),
        ("doc", "<i8"),
        ("position", "<i4"),
    ]
)


def build_sorted_runs(
    batches: Iterable[SuffixBatch], shape: WindowConfig, size: int
) -> Iterator[tuple[SuffixBatch, np.ndarray]]:
    """Sort about ``size`` suffixes at a time, yielding each run with the duplicate spans found within it.

    Among suffixes with identical windows, only those with the minimum document id stay in the run; the others are
    duplicates regardless of the rest of the corpus. This map-side deduplication reduces shuffle volume.
    """
    for run in _rebatch_suffixes(batches, size):
        run = run.take(np.argsort(as_byte_strings(run.contexts)))
        is_duplicate = run.docs > group_minimum(
            run.docs, find_run_offsets(as_byte_strings(run.contexts), run.near, run.far)
        )
        run, duplicate_spans = run.where(~is_duplicate), run.where(is_duplicate).spans(
            shape
        )
        yield run, duplicate_spans


def front_encode(
    run: SuffixBatch, bounds: np.ndarray, shape: WindowConfig
) -> tuple[list[bytes], list[bytes]]:
    """Return the compressed headers and tails of each sorted segment of ``run``.

    A tail is a context without the prefix it shares with the previous one.
    """
    lcp = common_prefix_lengths(run.contexts[:, : shape.length])
    lcp[bounds[:-1]] = 0
    headers = (
        np.rec.fromarrays([lcp, *run[1:]], HEADER_DTYPE)
        .view(np.uint8, np.ndarray)
        .reshape(-1, HEADER_DTYPE.itemsize)
    )
    tails = run.contexts[shape.used(lcp, run.near, run.far)]
    tail_bounds = sizes_to_offsets(
        np.maximum(shape.length - run.near - lcp, 0) + run.far
    )[bounds]
    compress = zstandard.ZstdCompressor(level=1).compress
    return (
        [
            compress(headers[start:end].T.tobytes())
            for start, end in zip(bounds, bounds[1:])
        ],
        [
            compress(tails[start:end].tobytes())
            for start, end in zip(tail_bounds, tail_bounds[1:])
        ],
    )


def decode(
    headers: Sequence[bytes], tails: Sequence[bytes], shape: WindowConfig
) -> tuple[SuffixBatch, np.ndarray, np.ndarray]:
    """Decode front-coded runs into suffixes, their longest common prefix (LCP) lengths and the run offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(packed), np.uint8).reshape(HEADER_DTYPE.itemsize, -1)
        for packed in headers
    ]
    fields = np.frombuffer(np.hstack(byte_planes).T.tobytes(), HEADER_DTYPE)
    lcp, near, far, docs, positions = (
        fields[name].copy() for name in HEADER_DTYPE.names
    )
    contexts = np.zeros((len(fields), shape.length + shape.lead), np.uint8)
    contexts[shape.used(lcp, near, far)] = np.frombuffer(
        b"".join(map(decompress, tails)), np.uint8
    )
    target_rows = np.arange(len(fields))
    for column in range(lcp.max()):
        target_rows = target_rows[lcp[target_rows] > column]
        source_rows = np.maximum.accumulate(
            (target_rows - 1) * (np.diff(target_rows, prepend=-1) > 1)
        )
        contexts[target_rows, column] = contexts[source_rows, column]
    return (
        SuffixBatch(contexts, near, far, docs, positions),
        lcp,
        sizes_to_offsets([plane.shape[1] for plane in byte_planes]),
    )


def _rebatch_suffixes(
    batches: Iterable[SuffixBatch], size: int
) -> Iterator[SuffixBatch]:
    buffer, count = [], 0

    def flush() -> SuffixBatch:
        combined = SuffixBatch.concatenate(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        buffer.append(batch)
        count += len(batch.docs)
        if count >= size:
            count = 0
            yield flush()
    if count:
        yield flush()
