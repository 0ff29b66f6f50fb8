"""Exactly-once streaming sinks that append final rows or upsert updated rows to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tideline.sources.datasets import stream_files
from tideline.sources.schemas import EventSource
from tideline.sources.tables import AppendTable, KeyedTable
from tideline.streaming.job import BatchSink, StreamJob


def output_path(folder: str) -> str:
    """Return the output table path for the job in ``folder``."""
    return f"{folder}/output"


def late_path(folder: str) -> str:
    """Return the path of the :class:`AppendTable` that stores late rows for the job in ``folder``."""
    return f"{folder}/late"


def append_to_table(stream: DataFrame, folder: str) -> StreamJob:
    """Write an append-only stream to a Parquet table using Spark's built-in file sink."""
    path = output_path(folder)
    return StreamJob(
        stream,
        folder,
        sink=lambda df: df.writeStream.format("parquet").option("path", path),
        result=lambda: stream.sparkSession.read.schema(stream.schema).parquet(path),
    )


def append_batches(
    stream: DataFrame, folder: str, divided_by: str | None = None
) -> StreamJob:
    """Append a stream to an :class:`AppendTable` that downstream jobs can consume batch by batch."""
    output_table = AppendTable(
        stream.sparkSession, output_path(folder), stream.schema, divided_by
    )
    return for_each_batch(
        stream,
        folder,
        output_table,
        lambda batch_df, batch_id: output_table.append(batch_id, batch_df),
    )


def replicate_table(
    spark: SparkSession,
    path: str,
    source: EventSource,
    folder: str,
    starting_position: str = "earliest",
) -> StreamJob:
    """Incrementally replicate an event table, starting from ``earliest``, or from ``latest`` to skip the backlog.

    On restart, the job resumes from its checkpoint, regardless of what has been added since.
    """
    return append_to_table(
        stream_files(spark, path, source.schema, starting_position, folder), folder
    )


def upsert_to_table(
    stream: DataFrame, folder: str, keys: Sequence[str], segment: Column | None = None
) -> StreamJob:
    """Upsert an update-mode stream into a :class:`KeyedTable`. Each batch writes only its changes."""
    output_table = KeyedTable(
        stream.sparkSession, output_path(folder), keys, stream.schema, segment
    )
    return for_each_batch(
        stream,
        folder,
        output_table,
        lambda batch_df, batch_id: output_table.upsert(batch_id, batch_df),
        mode="update",
    )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    output_table: AppendTable | KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    reuse: bool = False,
) -> StreamJob:
    """Run ``process_batch(batch_df, batch_id)`` on every micro-batch, with batch-scoped temporary storage.

    ``process_batch`` must commit ``batch_id`` to ``output_table`` last, after any other table. This makes
    retries idempotent: a batch replayed after a failure is either skipped or completed, never applied twice.

    Set ``reuse`` if ``process_batch`` reads the batch more than once. This caches the batch so that the
    source is read, and any state updated, only once.
    """
    return StreamJob(
        stream,
        folder,
        BatchSink(output_table, process_batch, reuse),
        output_table.read,
        mode,
    )
