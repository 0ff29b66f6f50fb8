"""Deduplicate an at-least-once stream into a table with one row per event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tideline.operators.dedup import deduplicate_events
from tideline.sources.tables import AppendTable
from tideline.streaming.job import StreamJob
from tideline.streaming.sinks import for_each_batch, output_path


def deduplicate_stream(stream: DataFrame, folder: str, id_col: str) -> StreamJob:
    """Append the first occurrence of each event, ordered by ``seq``. Rows with a null ``id_col`` are all kept.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all duplicates to one task.
    Instead, an aggregation picks the lowest ``seq`` before the shuffle, and its result is appended only in the
    batch where the ID first appears. Duplicates can arrive arbitrarily far apart, so state retains every ID.
    """
    # In a streaming query this is the batch start time, which Spark checkpoints with the offsets and reuses on retry.
    timestamped_df = stream.withColumn("_batch", current_timestamp())
    deduplicated_df = deduplicate_events(
        timestamped_df, id_col, ["seq"], _is_new=F.min("_batch") == F.max("_batch")
    )
    output = AppendTable(stream.sparkSession, output_path(folder), stream.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append(batch_id, batch_df.filter("_is_new").select(*stream.columns))

    return for_each_batch(deduplicated_df, folder, output, process_batch, mode="update")
