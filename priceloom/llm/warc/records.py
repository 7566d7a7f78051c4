"""Serialize, parse and validate individual WARC records."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension headers, permitted by the standard, that store page IDs.
PAGE_ID_HEADER = "WARC-Page-ID"
ORIGINAL_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"
PLACEHOLDER_URL = "about:blank"
COMPRESSION_LEVEL = 3


class CaptureKey(NamedTuple):
    """Unique key of a record. ``copy`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    digest: str
    copy: int = 0

    @property
    def uri(self) -> str:
        """The target URI, with characters that could break a header percent-encoded."""
        return quote(self.url or PLACEHOLDER_URL, safe=string.punctuation)


class WarcRecord(NamedTuple):
    page_id: int | None
    url: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_gzip_record(
        "warcinfo",
        _record_id(file_name),
        date,
        headers,
        b"format: WARC File Format 1.1\r\n",
    )


def build_page_record(
    capture: CaptureKey, payload: bytes, original: CaptureKey | None, date: str
) -> bytes:
    """Build a response record, or a revisit record containing only the HTTP header if ``original`` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Target-URI": capture.uri,
        PAGE_ID_HEADER: capture.page_id,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _build_gzip_record(
            "response", _record_id(*capture), date, headers, block + payload
        )
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID_HEADER: original.page_id,
    }
    return _build_gzip_record("revisit", _record_id(*capture), date, headers, block)


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield page records from an uncompressed stream. Raises ``ValueError`` on invalid framing or a digest mismatch."""
    while version := stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        headers = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = version == VERSION_LINE and stream.read(4) == b"\r\n\r\n"
        if not has_valid_framing or headers.get("WARC-Block-Digest") != _digest(block):
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is damaged")
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_header, _, payload = block.partition(b"\r\n\r\n")
        is_response = headers["WARC-Type"] == "response"
        if is_response and headers["WARC-Payload-Digest"] != _digest(payload):
            raise ValueError(
                f"the payload of record {headers['WARC-Record-ID']} does not match its digest"
            )
        yield WarcRecord(
            page_id=int(headers[PAGE_ID_HEADER]) if PAGE_ID_HEADER in headers else None,
            url=headers["WARC-Target-URI"],
            record_type=headers["WARC-Type"],
            payload_bytes=int(http_header.rpartition(b"Content-Length: ")[2]),
            payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha256:"),
            refers_to=None if is_response else int(headers[ORIGINAL_PAGE_ID_HEADER]),
            payload=payload if is_response else None,
        )


def _build_gzip_record(
    record_type: str,
    record_id: str,
    date: str,
    headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to any record."""
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    headers |= {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([VERSION_LINE, header_text.encode(), b"\r\n", block, b"\r\n\r\n"]),
        COMPRESSION_LEVEL,
        31,
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"
