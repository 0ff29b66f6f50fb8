"""Batch queries that sort stored clicks or select them by arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tideline.jobs.watermark_reports import write_sorted
from tideline.operators.ordering import get_first_arrivals, with_sort_position
from tideline.sources.datasets import read_table
from tideline.sources.schemas import CLICKS, KEYED_CLICKS
from tideline.sources.scratch import scratch_path
from tideline.sources.tables import AppendTable


def copy_first_clicks(
    spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 500
) -> DataFrame:
    """Copy the first ``limit`` clicks in arrival order to a new table with partition key 1."""
    clicks = read_table(spark, data_dir, CLICKS)
    first_clicks = get_first_arrivals(clicks, limit).withColumn(
        "partition_key", lit(1).cast("long")
    )
    table = AppendTable(spark, folder or scratch_path(spark, "first-clicks"))
    table.append(
        0, first_clicks.select("seq", *KEYED_CLICKS.payload.names, "event_time")
    )
    return table.read()


def event_time_sort(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all clicks to a table, globally sorted by event time with nulls first."""
    clicks = read_table(spark, data_dir, CLICKS).select(
        "seq", "user_id", "url", "event_time"
    )
    sorted_clicks = write_sorted(clicks, folder or scratch_path(spark, "sorted-clicks"))
    return sorted_clicks.select("seq", "sort_position", "user_id", "url", "event_time")


def sort_clicks_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each click a sort position by click ID. This sort is possible in batch but not on a stream."""
    sorted_clicks = with_sort_position(
        read_table(spark, data_dir, CLICKS), ["click_id", "seq"]
    )
    return sorted_clicks.select(
        "seq", "sort_position", *CLICKS.payload.names, "event_time"
    )
