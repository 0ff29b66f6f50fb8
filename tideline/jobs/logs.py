"""Batch jobs that publish a table to a log and load a log into a table with strict validation."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, when, zeroifnull

from tideline.operators.offsets import POSITION_COLUMNS
from tideline.operators.scans import position
from tideline.operators.slicing import slice_events
from tideline.sources.loads import ReadPosition, find_pending_loads
from tideline.sources.records import STATUS_OK, encode, assign_partition, validate
from tideline.sources.schemas import EventSource
from tideline.sources.scratch import materialize, scratch_scope
from tideline.sources.tables import AppendTable, write_snapshot
from tideline.sources.topics import FileTopic


def publish_table(
    df: DataFrame, source: EventSource, partitions: Sequence[int], path: str
) -> FileTopic:
    """Append ``df`` to the log at ``path``, assigning zero-based offsets per partition in ``seq`` order.

    ``seq`` is stored with each record. Failed runs are safe to retry, and later runs append only newly arrived
    rows. Offset assignment is parallelized within each partition, even a heavily skewed one.
    """
    schema = encode(df, source, partitions, keep=["seq"]).schema
    log_table = AppendTable(df.sparkSession, path, schema, divided_by="partition_no")
    start_position = ReadPosition(*log_table.notes().get("position", ()))
    end_offsets = log_table.notes().get("ends", {})

    def get_next_offsets(written_df: DataFrame) -> dict[str, int]:
        offsets_df = written_df.groupBy(col("partition_no").cast("string")).agg(
            F.max("log_offset") + 1
        )
        return end_offsets | dict(offsets_df.collect())

    *_, end_position = (
        start_position,
        *find_pending_loads(df, start_position, "1 day").values(),
    )
    if end_position != start_position or not log_table.commits.versions:
        pending_df = df.filter(start_position.is_ahead()).withColumn(
            "partition_no", assign_partition(source, partitions)
        )
        numbered_df = slice_events(pending_df, ["seq"], ["partition_no"]).scan(
            place=position()
        )
        base_offset = from_json(lit(json.dumps(end_offsets)), "map<string, long>")[
            col("partition_no").cast("string")
        ]
        records_df = encode(numbered_df, source, partitions, keep=["seq", "place"])
        records_df = records_df.withColumn(
            "log_offset", zeroifnull(base_offset) + col("place") - 1
        ).drop("place")
        version = max(log_table.commits.versions, default=-1) + 1
        log_table.append(
            version, records_df, position=end_position, ends=get_next_offsets
        )
    return FileTopic(path, source.topic, schema)


def load_with_quarantine(
    log_df: DataFrame, source: EventSource, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the source's records, split them into ``valid`` and ``quarantine`` tables, and return both.

    Valid records are decoded. Invalid records keep their log position and raw bytes, with the reason in ``verdict``.
    """
    is_valid = col("verdict") == STATUS_OK
    rejected_bytes = {
        name: when(~is_valid, col(name)) for name in ("record_key", "record_value")
    }
    decoded_cols = [
        "partition_no",
        "log_offset",
        *source.payload.names,
        col("record_time").alias("event_time"),
    ]
    with scratch_scope():
        validated_df = materialize(
            validate(log_df.dropDuplicates(POSITION_COLUMNS), source).withColumns(
                rejected_bytes
            ),
            "verdicts",
        )
        return (
            write_snapshot(
                validated_df.filter(is_valid).select(*decoded_cols),
                f"{output_dir}/valid",
            ),
            write_snapshot(
                validated_df.filter(~is_valid).select(*log_df.columns, "verdict"),
                f"{output_dir}/quarantine",
            ),
        )
