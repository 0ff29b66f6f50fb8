"""Serialize and parse WARC 1.1 records (ISO 28500) for web pages. Serialization is deterministic."""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or does not match its digests or manifest."""


class Page(NamedTuple):
    """An archived page. For a revisit, ``payload`` is None and ``refers_to`` is the id of the page that stores it."""

    page_id: int
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def build_warcinfo_record(file_id: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Record-ID": f"<urn:tideline:file:{file_id}>",
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        "warcinfo",
        date,
        headers,
        b"software: tideline\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(page: Page, date: str) -> bytes:
    """Build the ``response`` or ``revisit`` record for a page. Invalid URL characters are percent-encoded."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}"
    headers = {
        "WARC-Record-ID": _format_record_id(page.page_id, page.payload_digest),
        "WARC-Target-URI": quote(page.url or _UNKNOWN_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page.refers_to is None:
        return _build_record(
            "response",
            date,
            headers,
            http_headers.encode() + _BLANK_LINE + page.payload,
        )
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(page.refers_to, page.payload_digest),
    }
    return _build_record("revisit", date, headers, http_headers.encode() + _BLANK_LINE)


def read_pages(stream: BinaryIO) -> Iterator[Page]:
    """Yield the pages from an uncompressed stream of records built by this module, verifying their digests."""
    for headers, block in _read_records(stream):
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        page_id = _parse_page_id(headers["WARC-Record-ID"])
        url = headers["WARC-Target-URI"]
        url = None if url == _UNKNOWN_URL else url
        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if headers["WARC-Type"] == "revisit":
            payload_bytes = int(re.search(rb"Content-Length: (\d+)", http_headers)[1])
            yield Page(
                page_id,
                url,
                payload_bytes,
                digest,
                _parse_page_id(headers["WARC-Refers-To"]),
                None,
            )
        elif hashlib.sha256(payload).hexdigest() == digest:
            yield Page(page_id, url, len(payload), digest, None, payload)
        else:
            raise CorruptArchiveError(
                f"the payload of page {page_id} does not match its digest"
            )


def _build_record(
    record_type: str, date: str, headers: Mapping[str, str], block: bytes
) -> bytes:
    fields = {"WARC-Type": record_type, "WARC-Date": date, **headers}
    fields |= {
        "WARC-Block-Digest": _block_digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or headers.get(
            "WARC-Block-Digest"
        ) != _block_digest(block):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} does not match its length or digest"
            )
        yield headers, block


def _block_digest(block: bytes) -> str:
    return f"sha256:{hashlib.sha256(block).hexdigest()}"


def _format_record_id(page_id: int, payload_digest: str) -> str:
    return f"<urn:tideline:page:{page_id}:{payload_digest}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.split(":")[3])
