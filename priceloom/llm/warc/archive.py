"""Write pages to sharded, compressed WARC files and read them back.

Output is deterministic: the same pages produce byte-identical files. Tasks write each file under a temporary name and
rename it on completion, so retried or speculative tasks are idempotent. Writing the manifest commits the archive, and
readers open only the files it lists.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nvl2,
    pmod,
    sha2,
    struct,
)

from priceloom.llm.batches import map_batches
from priceloom.llm.key_ranges import sample_range_boundaries, with_range_id
from priceloom.llm.warc.records import (
    CaptureKey,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from priceloom.session import get_shuffle_partitions
from priceloom.sources.files import Folder, arrow_location
from priceloom.sources.scratch import stage

MANIFEST_DIR = "manifest"
MANIFEST_SCHEMA = "file_name string, records bigint, bytes bigint, sha256 string, first_page bigint, last_page bigint"
RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint,
    payload binary, file_name string"""
# Target number of shards per archive, subject to the minimum and maximum uncompressed shard sizes below.
TARGET_SHARD_COUNT = 512
MIN_SHARD_BYTES = 8 << 20
MAX_SHARD_BYTES = 4 << 30
HEADER_BYTES = 512
RECORDS_PER_BATCH = 128


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    max_file_bytes: int = 1 << 30,
    min_revisit_bytes: int = 100,
    shards: int | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row, ordered by ID, and return the manifest.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest ID becomes a response record and the rest become revisit records that refer to it. Each shard
    covers a range of IDs and rolls over to a new file before the compressed size would exceed ``max_file_bytes``. An
    oversized record is written to its own file.

    Null HTML is treated as empty, and a null or empty URL is written as ``about:blank``. Duplicate rows each get a
    record. A page with a null ID can go to any shard, is always a response and is never the target of a revisit. Other
    columns are ignored, and empty input produces no WARC files. Raises ``FileExistsError`` if ``location`` is not empty.
    """
    spark = pages.sparkSession
    folder = Folder(pages.sparkSession, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    index = stage(
        pages.select("page_id", "url", "digest", length("payload").alias("size"))
    )

    record_bytes = col("size") + HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    shards = shards or max(
        math.ceil(total_bytes / MAX_SHARD_BYTES),
        min(TARGET_SHARD_COUNT, math.ceil(total_bytes / MIN_SHARD_BYTES)),
    )
    boundaries = sample_range_boundaries(
        index, "page_id", record_bytes, total_bytes, shards
    )
    # Marker rows for duplicates sort directly before their pages, so payloads are shuffled once and never joined.
    rows = pages.unionByName(
        _find_duplicate_payloads(index, min_revisit_bytes), allowMissingColumns=True
    )
    fallback_shard = pmod(F.hash("url", "digest"), lit(len(boundaries) + 1))
    rows = with_range_id(rows, "shard", col("page_id"), boundaries)
    rows = rows.withColumn("shard", nvl2("page_id", "shard", fallback_shard))
    sort_keys = ["shard", "page_id", "digest", col("payload").isNotNull(), "url"]
    sorted_rows = rows.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions(*sort_keys)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    manifest = map_batches(
        sorted_rows,
        partial(_write_shards, folder.uri(), date, max_file_bytes),
        MANIFEST_SCHEMA,
    )

    temp_dir = f"_{MANIFEST_DIR}-{uuid.uuid4().hex}"
    manifest.write.parquet(f"{location}/{temp_dir}")
    folder.rename(temp_dir, MANIFEST_DIR)
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{location}/{MANIFEST_DIR}")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive's page records with the schema ``RECORD_SCHEMA``. Revisit records have a null ``payload``.

    Files are streamed. The job fails on a missing file, missing records or a record digest mismatch.
    """
    manifest = read_manifest(spark, location).repartition(
        get_shuffle_partitions(spark), "file_name"
    )
    return map_batches(
        manifest, partial(_read_files, Folder(spark, location).uri()), RECORD_SCHEMA
    )


def _find_duplicate_payloads(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload occurs more than once, each with the ID and URL of the ``original``."""
    eligible = index.where(col("page_id").isNotNull() & (col("size") >= min_bytes))
    original = F.min(struct("page_id", "url"))
    originals = eligible.groupBy("digest").agg(
        original.alias("original"), count("*").alias("n")
    )
    return eligible.join(stage(originals.where("n > 1")), "digest").select(
        "page_id", "digest", "original"
    )


def _write_shards(
    uri: str, date: str, max_file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    fs, folder = arrow_location(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        fs.create_dir(folder)
        file_records = _roll_files(
            _iter_compressed_records(shard_rows, date), shard, date, max_file_bytes
        )
        for name, members in groupby(file_records, itemgetter(0)):
            temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
            digest = hashlib.sha256()
            page_ids = []
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record_count, (_, page_id, member) in enumerate(members):
                    file.write(member)
                    digest.update(member)
                    page_ids = page_ids if page_id is None else [*page_ids[:1], page_id]
                size = file.tell()
            fs.move(temp_path, f"{folder}/{name}")
            yield [
                [name],
                [record_count],
                [size],
                [digest.hexdigest()],
                page_ids[:1] or [None],
                page_ids[-1:] or [None],
            ]


def _iter_compressed_records(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    for (page_id, digest), page_rows in groupby(rows, itemgetter("page_id", "digest")):
        original, copy_index = None, 0
        for row in page_rows:
            if row["original"]:
                original = CaptureKey(**row["original"], digest=digest)
            else:
                capture = CaptureKey(page_id, row["url"], digest, copy_index)
                copy_index = copy_index + 1
                yield page_id, build_page_record(
                    capture,
                    row["payload"],
                    None if capture == original else original,
                    date,
                )


def _roll_files(
    records: Iterable[tuple], shard: int, date: str, max_bytes: int
) -> Iterator[tuple[str, int | None, bytes]]:
    """Yield each record with its output file name, starting every file with a warcinfo record."""
    file_index, size = 0, math.inf
    for page_id, member in records:
        if size + len(member) > max_bytes:
            name = f"part-{shard:05d}-{file_index:05d}.warc.gz"
            warcinfo = build_warcinfo_record(name, date)
            file_index, size = file_index + 1, len(warcinfo)
            yield name, None, warcinfo
        size += len(member)
        yield name, page_id, member


def _read_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    fs, folder = arrow_location(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        name = entry["file_name"]
        remaining = entry["records"]
        with fs.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as file, gzip.open(file) as stream:
            for records in batched(parse_records(stream), RECORDS_PER_BATCH):
                remaining -= len(records)
                yield [*zip(*records), [name] * len(records)]
        if remaining:
            raise ValueError(
                f"{name} does not have the {entry['records']} records that the manifest lists"
            )
