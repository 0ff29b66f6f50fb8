"""Write web pages to a directory of WARC files and read them back. Output is byte-identical on any cluster.

Tasks access the directory through PyArrow, so it must be on HDFS, S3, GCS, Azure or a mounted file system.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    length,
    lit,
    log,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.arrays import Batches, split_batches_by_bytes
from tideline.llm.frames import (
    limit_arrow_batch_bytes,
    deduplicate_by_key,
    get_bucket_index,
    salted_join,
    store,
)
from tideline.llm.warc_records import (
    CorruptArchiveError,
    Page,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from tideline.sources.files import Files

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
_PAGE_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"

# Shard boundaries use at most _MAX_SHARDS * _SAMPLES_PER_SHARD ids. Beyond that, shards grow and roll more files.
_MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500
_READ_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 100_000_000,
    shard_bytes: int = 512 << 20,
    min_shards: int = 16,
    compression_level: int = 6,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in ``folder``, and return the manifest, one row per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Pages are range-partitioned by id into shards of about
    ``shard_bytes`` and written in order, one gzip member per record, all stamped with ``date``. A file is
    rolled before its compressed size would exceed ``file_bytes``; a page over that limit gets its own file.

    Each task writes to a temporary file and renames it to a content-addressed name, so retries and reruns
    after a crash are idempotent. The manifest is committed last, by rename, and only the files it lists
    belong to the archive. Raises ``FileExistsError`` if ``folder`` already has a manifest.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows with a null id are
    dropped, and for duplicate ids the row with the greatest html is kept. Other columns are ignored. Empty
    input produces an empty manifest.
    """
    spark = pages.sparkSession
    hadoop_fs = Files(pages.sparkSession, folder)
    if hadoop_fs.exists(_MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")
    url = make_valid_utf8(col("url").cast("string"))
    html = coalesce(col("html").cast("string"), lit(""))
    payloads = pages.select(
        col("page_id").cast("long"),
        url.alias("url"),
        html.cast("binary").alias("payload"),
    )
    payloads = deduplicate_by_key(
        limit_arrow_batch_bytes(payloads), "page_id", "payload"
    )
    digests = payloads.select(
        "page_id",
        length("payload").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    digests = store(digests, "payload-digests")
    boundaries = _compute_shard_boundaries(digests, shard_bytes, min_shards)

    # Union the revisit markers and sort each next to its page. A join would need an extra shuffle of all payloads.
    sorted_df = (
        payloads.unionByName(
            _find_revisits(digests, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", get_bucket_index(col("page_id"), boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("page_id", asc_nulls_first("refers_to"))
    )
    uri = hadoop_fs.uri()
    schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "payload")
            for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_files(
                _iter_pages(shard_rows), uri, shard, date, file_bytes, compression_level
            )
            yield pa.RecordBatch.from_pylist(list(entries), schema)

    hadoop_fs.make_folder()
    staging_dir = hadoop_fs.new_folder(f".{_MANIFEST}")
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.json(staging_dir.path)
    hadoop_fs.rename(staging_dir.name, _MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the committed files of an archive, with their sizes, digests, record counts and id ranges."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        Files(spark, folder).path(_MANIFEST), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's files incrementally, failing on any that does not match its digests or the manifest.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-256 in hex), ``refers_to``,
    ``payload`` and ``record_type``. A revisit record has the original payload's size and digest, but a null payload.
    """
    uri = Files(spark, folder).uri()
    schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

    def read_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for pages in _read_file(uri, entry["file"], entry["records"]):
                yield pa.record_batch(
                    [list(values) for values in zip(*pages)], schema=schema
                )

    manifest = read_manifest(spark, folder)
    records = manifest.repartition(min(manifest.count(), _MAX_SHARDS) or 1).mapInArrow(
        read_files, _PAGE_SCHEMA
    )
    return records.withColumn(
        "record_type", when(col("refers_to").isNull(), "response").otherwise("revisit")
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``refers_to`` for pages that duplicate the payload of a page with a smaller id."""
    candidates = digests.where(col("bytes") >= min_bytes)
    groups = candidates.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("size")
    )
    duplicates = salted_join(
        candidates,
        store(groups.where("size > 1"), "shared-payloads"),
        "digest",
        ["page_id"],
    )
    return duplicates.where("page_id != refers_to").select("page_id", "refers_to")


def _compute_shard_boundaries(
    digests: DataFrame, shard_bytes: int, min_shards: int
) -> list[int]:
    """Return the starting id of each shard after the first, using a deterministic, size-weighted sample of ids.

    Spark's range partitioner is unsuitable because its sample depends on the physical layout of the input.
    """
    weight = col("bytes").cast("long") + _HEADER_BYTES
    total_bytes = digests.agg(F.sum(weight)).first()[0] or 0
    num_shards = min(max(math.ceil(total_bytes / shard_bytes), min_shards), _MAX_SHARDS)
    sample_size = num_shards * _SAMPLES_PER_SHARD
    sample_key = (
        -log((shiftrightunsigned(xxhash64("page_id"), 11) + 1) / 2**53) / weight
    )
    # Prefilter to about four times the sample size to keep the input of the top-k task small.
    sample = (
        digests.where(sample_key * total_bytes < 4 * sample_size)
        .orderBy(sample_key, "page_id")
        .limit(sample_size)
    )
    ids = sorted(sample.select("page_id").toArrow()["page_id"].to_pylist())
    return ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _iter_pages(rows: Iterable[dict]) -> Iterator[Page]:
    """Merge each page row with the revisit marker that follows it, if any."""
    for page_id, (row, *revisits) in groupby(rows, itemgetter("page_id")):
        payload = row["payload"]
        page = Page(
            page_id,
            row["url"],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            None,
            payload,
        )
        yield (
            page._replace(refers_to=revisits[0]["refers_to"], payload=None)
            if revisits
            else page
        )


def _write_files(
    pages: Iterator[Page], uri: str, shard: int, date: str, file_bytes: int, level: int
) -> Iterator[dict]:
    """Write the pages of one shard, and yield the manifest entry of each file."""

    def compress(record: bytes) -> bytes:
        return zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS)

    filesystem, root = _resolve_filesystem(uri)
    members = (
        (page.page_id, compress(build_page_record(page, date))) for page in pages
    )
    page_id, member = next(members)
    file_index = 0
    while member:
        file_id = f"{shard:05d}-{file_index:05d}"
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        warcinfo = compress(build_warcinfo_record(file_id, date))
        digest = hashlib.sha256(warcinfo)
        entry = {"records": 0, "bytes": len(warcinfo), "first_page_id": page_id}
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not entry["records"] or entry["bytes"] + len(member) <= file_bytes
            ):
                stream.write(member)
                digest.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_page_id=page_id,
                )
                page_id, member = next(members, (None, None))
        filename = f"pages-{file_id}-{digest.hexdigest()[:16]}.warc.gz"
        if filesystem.get_file_info(f"{root}/{filename}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{root}/{filename}")
        yield {"file": filename, "sha256": digest.hexdigest(), **entry}
        file_index += 1


def _read_file(uri: str, filename: str, expected_records: int) -> Iterator[list[Page]]:
    """Yield the pages of one file in batches of a few megabytes, and validate the record count."""
    filesystem, root = _resolve_filesystem(uri)
    pages, batch_bytes = [], 0
    with filesystem.open_input_stream(f"{root}/{filename}", compression=None) as stream:
        for page in read_pages(
            io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"))
        ):
            pages.append(page)
            expected_records, batch_bytes = (
                expected_records - 1,
                batch_bytes + _HEADER_BYTES + len(page.payload or b""),
            )
            if batch_bytes >= _READ_BYTES:
                yield pages
                pages, batch_bytes = [], 0
    if expected_records:
        raise CorruptArchiveError(
            f"{filename} does not hold as many records as the manifest says"
        )
    if pages:
        yield pages


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
