"""Streaming jobs that publish to, consume from and copy between topics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp

from tideline.functions.bitsets import get_bitmap_bucket, count_distinct_in_bucket
from tideline.operators.ordering import with_sort_position
from tideline.operators.windows import (
    Windows,
    aggregate_windows,
    cascade_windows,
    tumble,
)
from tideline.sources.records import decode, encode
from tideline.sources.schemas import EventSource
from tideline.sources.scratch import materialize
from tideline.sources.tables import AppendTable
from tideline.sources.topics import Topic
from tideline.streaming.job import StreamJob
from tideline.streaming.ordered import copy_first_arrivals
from tideline.streaming.sinks import append_batches, for_each_batch, output_path
from tideline.streaming.watermarks import declare_watermark

_POSITION_COLUMNS = ["partition_no", "log_offset"]
_ARRIVAL_COLUMNS = ["seq", "arrival_time"]


def _append_to_topic(records: DataFrame, folder: str, target: Topic) -> StreamJob:
    return StreamJob(
        records, folder, target.write_stream, lambda: target.read(records.sparkSession)
    )


def publish_stream(
    events: DataFrame,
    folder: str,
    source: EventSource,
    target: Topic,
    partitions: Sequence[int] = (),
) -> StreamJob:
    """Append a stream of typed events to ``target`` as the source's keyed JSON records."""
    return _append_to_topic(encode(events, source, partitions), folder, target)


def write_event_log(
    events: DataFrame,
    folder: str,
    source: EventSource,
    partitions: Sequence[int] = (),
    limit: int | None = None,
) -> StreamJob:
    """Append events, or only the first ``limit``, as JSON records to a log stored in the job's output table.

    ``seq`` and ``arrival_time`` are stored with each record, so :func:`read_event_log` gives the downstream job
    identical events, and offsets are preserved however many logs the events pass through.
    """
    records = encode(events, source, partitions, keep=_ARRIVAL_COLUMNS)
    if limit is None:
        return append_batches(records, folder, divided_by="partition_no")
    return copy_first_arrivals(records, folder, limit, divided_by="partition_no")


def read_event_log(writer: StreamJob, source: EventSource) -> DataFrame:
    """Read the log of a :func:`write_event_log` job from its earliest offset, as a stream of typed events."""
    return decode(writer.appended(), source, keep=_ARRIVAL_COLUMNS).select(
        *source.schema.names
    )


def relay(
    spark: SparkSession,
    folder: str,
    source: Topic,
    target: Topic,
    start: str = "earliest",
) -> StreamJob:
    """Copy one topic to another, preserving keys, values and timestamps byte for byte."""
    return _append_to_topic(source.read_stream(spark, folder, start), folder, target)


def ingest_topic(
    records: DataFrame, folder: str, source: EventSource, as_events: bool = False
) -> StreamJob:
    """Decode a source's records into a typed table, deduplicating by partition and offset and skipping malformed ones.

    Duplicates are detected however late they arrive, without per-record state. Each batch records the
    maximum offset so far for every partition. A new batch is compared only with batches that reached
    its offset range, which for a log read in order is at most the previous one. The first batch, which
    contains the whole backlog, needs no comparison and is read only once.

    ``as_events`` adds the columns that downstream jobs require. ``seq`` numbers the rows from 1, ordered within a batch
    by offset and then partition regardless of their magnitude, and ``arrival_time`` is the batch's processing time.
    """
    topic_records = records.filter(col("topic") == source.topic).drop("record_key")
    passthrough_columns = ["arrival_time"] if as_events else []
    if as_events:
        topic_records = topic_records.withColumn("arrival_time", current_timestamp())
    decoded_stream = decode(topic_records, source, passthrough_columns)
    schema = (
        decoded_stream.withColumn("seq", col("log_offset"))
        if as_events
        else decoded_stream
    ).schema
    output = AppendTable(records.sparkSession, output_path(folder), schema)

    def drop_already_ingested(batch_df: DataFrame) -> DataFrame:
        min_offsets = _get_partition_offsets(batch_df.persist(), F.min)

        def may_contain_duplicates(version: int) -> bool:
            max_offsets = output.notes(version + 1)["heads"]
            return any(
                max_offsets[partition] >= min_offsets[partition]
                for partition in max_offsets.keys() & min_offsets.keys()
            )

        versions = output.commits.versions
        overlapping = list(takewhile(may_contain_duplicates, reversed(versions)))
        return batch_df.join(
            output.read(None if len(overlapping) == len(versions) else overlapping),
            _POSITION_COLUMNS,
            "left_anti",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = output.notes(batch_id)
        prev_offsets = metadata.get("heads", {})
        rows_written = metadata.get("count", 0)

        def merge_max_offsets(written_df: DataFrame) -> dict[str, int]:
            max_offsets = _get_partition_offsets(written_df, F.max)
            return prev_offsets | {
                partition: max(offset, prev_offsets.get(partition, offset))
                for partition, offset in max_offsets.items()
            }

        decoded_df = decode(
            (
                drop_already_ingested(batch_df) if prev_offsets else batch_df
            ).dropDuplicates(_POSITION_COLUMNS),
            source,
            passthrough_columns,
        )
        if as_events:
            numbered_df = with_sort_position(
                materialize(decoded_df, "decoded"),
                ["log_offset", "partition_no"],
                rows_written + 1,
            )
            output.append(
                batch_id,
                numbered_df.toDF(*schema.names),
                heads=merge_max_offsets,
                count=rows_written + count("*"),
            )
        else:
            output.append(batch_id, decoded_df, heads=merge_max_offsets)

    return for_each_batch(topic_records, folder, output, process_batch)


def _get_partition_offsets(
    records: DataFrame, agg_func: Callable[[str], Column]
) -> dict[str, int]:
    return dict(
        records.groupBy(col("partition_no").cast("string"))
        .agg(agg_func("log_offset"))
        .collect()
    )


def consume_topic(
    records: DataFrame,
    folder: str,
    source: EventSource,
    build_job: Callable[[DataFrame], StreamJob],
) -> StreamJob:
    """Feed a log's events to the job created by ``build_job``, deduplicating redelivered records.

    The events are stored in ``folder``; see :func:`ingest_topic` for their ``seq`` and ``arrival_time``.
    """
    ingest_job = ingest_topic(records, folder, source, as_events=True)
    return ingest_job.feeding(
        build_job(ingest_job.appended().select(*source.schema.names))
    )


def count_records(
    records: DataFrame, source: EventSource, windows: Windows
) -> DataFrame:
    """Return the final ``record_count`` of each window, excluding malformed records and duplicate deliveries.

    Duplicates share a timestamp, so the deduplication state expires with the watermark. Unlike with
    ``dropDuplicates``, they are merged before the shuffle, and one state entry covers up to 64 records.
    """
    offset = col("log_offset")
    watermarked_df = declare_watermark(
        decode(records, source).withColumn("block", get_bitmap_bucket(offset)),
        source.delay,
    )
    bucket_counts_df = cascade_windows(
        watermarked_df,
        tumble(windows.pane),
        ["partition_no", "block"],
        records=count_distinct_in_bucket(offset),
    )
    return aggregate_windows(bucket_counts_df, windows, record_count=F.sum("records"))
