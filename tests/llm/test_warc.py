import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from priceloom.llm.queries import web_archive_round_trip
from priceloom.llm.sql import WEB_ARCHIVE_ROUND_TRIP_SQL
from priceloom.llm.warc.archive import read_warc, write_warc
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpus import generate_text

SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (n, f"http://example.com/{n}", generate_text(n % 150, 60)) for n in range(-100, 100)
]


def read_warc_files(directory):
    return {path.name: path.read_bytes() for path in Path(directory).glob("*.warc.gz*")}


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        web_archive_round_trip(spark, data_dir), WEB_ARCHIVE_ROUND_TRIP_SQL, data_dir
    )


def test_edge_case_rows_round_trip(spark, frame, root):
    # The first case uses a synthetic URL and body that mimic WARC record framing.
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    threshold_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text(1, 300_000)
    cases = [
        ((1, "a b\r\nWARC-Type: x", injected_html), "a%20b%0D%0AWARC-Type:%20x", None),
        ((2, None, None), "about:blank", None),
        ((3, "", ""), "about:blank", None),
        *[((n, "u", short_html), "u", None) for n in (4, 5)],
        ((6, "u", threshold_html), "u", None),
        ((6, "u", threshold_html), "u", 6),
        ((6, "u", long_html), "u", None),
        ((7, "v", threshold_html), "v", 6),
        ((None, "w", threshold_html), "w", None),
    ]
    write_warc(
        frame([(*page, 0) for page, _, _ in cases], f"{SCHEMA}, payload int"),
        f"{root}/a b",
        shards=3,
    )
    expected = []
    for (page_id, _, html), url, original_id in cases:
        payload = (html or "").encode()
        payload_fields = (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            original_id,
            None if original_id else payload,
        )
        expected.append(
            (page_id, url, "revisit" if original_id else "response", *payload_fields)
        )
    assert_rows(read_warc(spark, f"{root}/a b").drop("file_name"), expected)


def test_files_are_sorted_size_capped_reproducible_and_match_manifest(frame, root):
    manifest = sorted(
        write_warc(
            frame(PAGES, SCHEMA), f"{root}/a", max_file_bytes=9000, shards=4
        ).collect()
    )
    write_warc(
        frame(PAGES[::-1], SCHEMA).repartition(7),
        f"{root}/b",
        max_file_bytes=9000,
        shards=4,
    )
    files = read_warc_files(f"{root}/a")
    assert (
        files == read_warc_files(f"{root}/b")
        and len({name[:10] for name in files}) > 2
        and len(files) > 12
    )
    assert {row.file_name: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert max(map(len, files.values())) <= 9000 and sum(
        row.records for row in manifest
    ) == len(PAGES)
    assert all(
        left.last_page + 1 == right.first_page
        for left, right in zip(manifest, manifest[1:])
    )

    records, remaining = [], b"".join(files.values())
    while remaining:
        decompressor = zlib.decompressobj(31)
        header = (
            decompressor.decompress(remaining)
            .partition(b"\r\n\r\n")[0]
            .decode()
            .splitlines()
        )
        records.append(dict(line.split(": ", 1) for line in header[1:]))
        remaining = decompressor.unused_data
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(records_by_id) == len(PAGES) + len(files) and len(revisits) == 50
    for revisit in revisits:
        assert (
            records_by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_ignores_unlisted_files_rejects_overwrite_and_detects_corruption(
    spark, frame, root
):
    Path(root, "_part-00000-00000.warc.gz.abandoned").write_bytes(b"half a file")
    write_warc(frame(PAGES, SCHEMA), root)
    assert read_warc(spark, root).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc(frame(PAGES, SCHEMA), root)
    file = Path(root, "part-00000-00000.warc.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"qui", b"qua", 1))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, root).count()


def test_empty_table_produces_empty_archive(spark, frame, root):
    assert (
        write_warc(frame([], SCHEMA), root).collect()
        == read_warc(spark, root).collect()
        == []
    )
