"""Tag, sort and split stored event logs using the watermark a streaming consumer would have seen."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_millis

from tideline.functions.times import Duration, timestamp_literal, subtract_duration
from tideline.jobs.together import run_concurrently
from tideline.operators.lateness import late_count_aggregates, split_late
from tideline.operators.ordering import with_sort_position
from tideline.operators.watermarks import with_watermark
from tideline.sources.schemas import EventSource, validate_schema
from tideline.sources.scratch import scratch_scope
from tideline.sources.tables import write_snapshot


def write_sorted(
    df: DataFrame, path: str, observation: Observation | None = None
) -> DataFrame:
    """Write ``df`` globally sorted by event time, with a ``sort_position`` column, and return the written table.

    If given, ``observation`` collects the table's ``row_count`` during the write.
    """
    sorted_df = with_sort_position(df)
    if observation is not None:
        sorted_df = sorted_df.observe(observation, count("*").alias("row_count"))
    return write_snapshot(sorted_df, path)


def write_late_split(
    df: DataFrame, delay: Duration, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to either the ``on_time`` or the ``late`` table under ``output_dir``, and return both."""
    with scratch_scope():
        on_time_df, late_df = split_late(with_watermark(df, delay))
        return write_snapshot(on_time_df, f"{output_dir}/on_time"), write_snapshot(
            late_df, f"{output_dir}/late"
        )


def write_watermark_reports(
    inputs: Sequence[tuple[EventSource, DataFrame]], output_dir: str
) -> DataFrame:
    """Write two tables per source, using that source's watermark delay, and return one summary row per source.

    ``<name>/tagged`` contains all rows with their watermark. ``<name>/released`` contains the rows at or before
    the final watermark, in event-time order. All input schemas are validated before anything is written. A rerun
    overwrites the tables.
    """
    if not inputs or len({source.name for source, _ in inputs}) < len(inputs):
        raise ValueError("expected one or more sources with different names")
    validated_inputs = [
        (source, validate_schema(df, source.schema, source.name))
        for source, df in inputs
    ]
    spark = inputs[0][1].sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, lambda pair: _report(*pair, output_dir), validated_inputs
        ),
    )


def _report(source: EventSource, df: DataFrame, output_dir: str) -> DataFrame:
    """Write one source's tables and return metrics observed during the writes. Retried tasks count only once."""
    folder = f"{output_dir}/{source.name}"
    tagged_observation = Observation()
    released_observation = Observation()
    observed_df = with_watermark(df, source.delay).observe(
        tagged_observation,
        *late_count_aggregates(),
        count("event_time").alias("timed_events"),
        unix_millis(subtract_duration(F.max("event_time"), source.delay)).alias(
            "final_watermark"
        ),
    )
    tagged_df = write_snapshot(observed_df, f"{folder}/tagged")
    metrics = tagged_observation.get
    final_watermark = timestamp_literal(metrics["final_watermark"])
    write_sorted(
        tagged_df.filter(col("event_time") <= final_watermark),
        f"{folder}/released",
        released_observation,
    )
    released_count = released_observation.get["row_count"]
    return df.sparkSession.range(1, numPartitions=1).select(
        lit(source.name).alias("source_name"),
        lit(metrics["total_events"]).cast("long").alias("total_events"),
        lit(metrics["late_events"]).cast("long").alias("late_events"),
        final_watermark.alias("final_watermark"),
        lit(released_count).cast("long").alias("released_events"),
        lit(metrics["timed_events"] - released_count).cast("long").alias("held_events"),
    )
