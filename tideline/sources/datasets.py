"""Read declared tables from a data directory containing ``<table>.parquet`` files or directories."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    regexp_replace,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from tideline.sources.files import Files
from tideline.sources.schemas import TOPIC_PARTITIONS, EventSource, Table
from tideline.sources.tables import is_append_table

START_POSITIONS = ("earliest", "latest")

_HEAD_FILE = "head.json"
_URI_SCHEME = r"^[^/]*:/+"

# Number of most recent files used to mark the head of a table. All older files are backlog.
_HEAD_FILES = 256


def table_path(data_dir: str, table: Table | EventSource) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: Table | EventSource
) -> DataFrame:
    """Read ``table`` as a batch DataFrame using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_stream(
    spark: SparkSession, data_dir: str, table: Table | EventSource
) -> DataFrame:
    """Read ``table`` as a stream. Existing files form the first micro-batch, and new files follow in later ones."""
    return stream_files(spark, table_path(data_dir, table), table.schema)


def validate_start_position(start: str) -> str:
    """Return ``start``, or raise ``ValueError`` if it is not a supported start position."""
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, got {start!r}")
    return start


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start: str = "earliest",
    folder: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file or directory, or a table that another job appends to.

    ``start="latest"`` skips the backlog, meaning the files that exist when the job first
    starts. A fixed-size marker is persisted in the job's ``folder``, so a restart resumes from the job's
    own position instead of the new head. Skipped files are pruned by their metadata and never opened.

    ``options`` are passed to Spark's file source. Use ``maxBytesPerTrigger`` to split a large backlog into batches.
    """
    # The file source rejects a single-file path but accepts a glob that matches only that file.
    pattern = (
        re.sub(r"([^/]+)/*$", r"{\1}", path) if Files(spark, path).is_file() else path
    )
    reader = spark.readStream.schema(schema).options(**(options or {}))
    stream = reader.parquet(
        pattern, recursiveFileLookup=is_append_table(spark, pattern) or None
    )
    if validate_start_position(start) == "earliest":
        return stream
    if folder is None:
        raise ValueError(
            "starting from 'latest' needs the job's folder, to remember where the head was"
        )
    job_fs = Files(spark, folder)
    if not job_fs.exists(_HEAD_FILE):
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select(_file_fingerprint().alias("mark"))
        )
        job_fs.write_json(
            _HEAD_FILE,
            [
                fingerprint
                for (fingerprint,) in files_df.orderBy(desc("mark")).take(_HEAD_FILES)
            ],
        )
    return stream.filter(~_is_backlog(job_fs.read_json(_HEAD_FILE)))


def _file_fingerprint() -> Column:
    """When a row's file was written, in epoch milliseconds, and a hash of its path."""
    path_hash = xxhash64(regexp_replace("_metadata.file_path", _URI_SCHEME, ""))
    return array(unix_millis("_metadata.file_modification_time"), path_hash)


def _is_backlog(head_fingerprints: list[list[int]]) -> Column:
    """Return whether a row's source file is in ``head_fingerprints`` or older than all of those files.

    A single timestamp cutoff is not enough: a file still being written when the job starts becomes visible
    later, with a modification time earlier than that of the newest file.
    """
    is_head_file = _file_fingerprint()[1].isin(
        [path_hash for _, path_hash in head_fingerprints]
    )
    if len(head_fingerprints) < _HEAD_FILES:
        return is_head_file
    return is_head_file | (
        _file_fingerprint() < lit(head_fingerprints[-1]).cast("array<long>")
    )


def read_declared_partitions(
    spark: SparkSession, data_dir: str, source: EventSource
) -> list[int]:
    """Return the partitions of the source's topic, including empty ones.

    They are safe to collect because they are configuration and do not grow with data volume.
    """
    partitions_df = read_table(spark, data_dir, TOPIC_PARTITIONS).filter(
        col("topic") == source.topic
    )
    return sorted({row.partition_no for row in partitions_df.collect()})
