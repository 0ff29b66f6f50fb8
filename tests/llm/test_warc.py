"""Test WARC archive round trips, deterministic output and commit behavior."""

from __future__ import annotations

import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, with_conflicting_columns
from tests.support import make_df, values
from tideline.llm.warc import read_warc, write_warc
from tideline.llm.warc_records import (
    CorruptArchiveError,
    Page,
    build_page_record,
    read_pages,
)
from tideline.sources.files import Files

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_OPTIONS = {"file_bytes": 4_000, "min_shards": 3}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    warc_edge_cases = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        "a" * 99,
        "a" * 100,
        "\N{EURO SIGN}" * 34,
    ]
    incompressible = [rng.randbytes(size).hex() for size in [*range(100), 9_000]]
    bodies = (
        [*EDGE_CASE_TEXTS, *warc_edge_cases] * 2 + incompressible + ["hot" * 50] * 200
    )
    return [
        (index - 7, f"https://example.org/{index}?q=%20", html)
        for index, html in enumerate(bodies)
    ]


def _read_archives(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, rows):
    output_dir = str(tmp_path / "with space")
    dirty_rows = [
        *rows,
        *rows[::5],
        (None, "https://example.org/", "no id"),
        (rows[4][0], "https://example.org/", None),
    ]
    write_warc(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, dirty_rows)),
        output_dir,
        **SMALL_FILE_OPTIONS,
    )
    first_page_ids, expected = {}, []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        metadata = (page_id, url, len(payload), hashlib.sha256(payload).hexdigest())
        if (
            len(payload) >= 100
            and first_page_ids.setdefault(payload, page_id) != page_id
        ):
            expected.append((*metadata, first_page_ids[payload], None, "revisit"))
        else:
            expected.append((*metadata, None, payload, "response"))
    assert values(read_warc(spark, output_dir)) == expected


def test_files_are_sorted_size_limited_in_manifest_and_independent_of_partitioning(
    spark, tmp_path, rows
):
    manifest = collect_by_key(
        write_warc(
            make_df(spark, PAGES_SCHEMA, rows).coalesce(1),
            str(tmp_path / "a"),
            **SMALL_FILE_OPTIONS,
        ),
        "file",
    )
    write_warc(
        make_df(spark, PAGES_SCHEMA, rows[::-1]).repartition(5),
        str(tmp_path / "b"),
        **SMALL_FILE_OPTIONS,
    )
    files = _read_archives(tmp_path / "a")
    all_page_ids = []
    assert files == _read_archives(tmp_path / "b")
    assert files.keys() == manifest.keys()
    assert {name.split("-")[1] for name in files} == {"00000", "00001", "00002"}
    for name, content in files.items():
        page_ids = [
            page.page_id for page in read_pages(io.BytesIO(gzip.decompress(content)))
        ]
        expected_entry = [
            name,
            len(page_ids),
            len(content),
            hashlib.sha256(content).hexdigest(),
            page_ids[0],
            page_ids[-1],
        ]
        assert list(manifest[name].values()) == expected_entry
        assert len(content) <= 4_000 or len(page_ids) == 1
        all_page_ids += page_ids
    assert all_page_ids == [page_id for page_id, *_ in rows]


def test_write_can_be_retried_before_commit_but_not_after(spark, tmp_path, monkeypatch):
    def fail_rename(*_) -> None:
        raise OSError("planned")

    pages_df = make_df(spark, PAGES_SCHEMA, [(1, None, "a"), (2, "", "b")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(Files, "rename", fail_rename)
        write_warc(pages_df, str(tmp_path))
    uncommitted_files = _read_archives(tmp_path)
    (tmp_path / "stray.warc.gz").write_bytes(b"not in the manifest")
    assert (
        collect_by_key(write_warc(pages_df, str(tmp_path)), "file").keys()
        == uncommitted_files.keys()
    )
    assert values(read_warc(spark, str(tmp_path)), "page_id", "url", "payload") == [
        (1, None, b"a"),
        (2, None, b"b"),
    ]
    assert list(tmp_path.glob(".draft-*")) == []
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_read_fails_when_file_is_missing_records(spark, tmp_path):
    [name] = collect_by_key(
        write_warc(make_df(spark, PAGES_SCHEMA, [(1, None, "a")]), str(tmp_path)),
        "file",
    )
    (tmp_path / name).write_bytes(b"")
    with pytest.raises(PythonException, match="as many records"):
        read_warc(spark, str(tmp_path)).collect()


def test_record_follows_warc_format_and_corruption_is_detected():
    digest = hashlib.sha256(b"<p>").hexdigest()
    record = build_page_record(
        Page(5, "http://a/b c\r\nWARC-Type: x", 3, digest, None, b"<p>"),
        "2025-01-01T00:00:00Z",
    )
    header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
    assert (
        block
        == b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\n<p>"
    )
    assert header.decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2025-01-01T00:00:00Z",
        f"WARC-Record-ID: <urn:tideline:page:5:{digest}>",
        "WARC-Target-URI: http://a/b%20c%0D%0AWARC-Type:%20x",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Content-Length: {len(block)}",
    ]
    for corrupt_record in (
        record[:-1],
        record[:40],
        record.replace(b"<p>", b"<b>"),
        b"junk" + record,
    ):
        with pytest.raises(CorruptArchiveError):
            list(read_pages(io.BytesIO(corrupt_record)))
