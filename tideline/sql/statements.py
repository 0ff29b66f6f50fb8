"""Run Spark SQL over the stored tables, or continuously over streams."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.times import Duration
from tideline.operators.watermarks import with_watermark
from tideline.sources.datasets import read_table, table_path
from tideline.sources.files import Files
from tideline.sources.schemas import EVENT_SOURCES, TABLES
from tideline.sql.functions import register_functions
from tideline.streaming.job import StreamJob
from tideline.streaming.sinks import append_to_table, upsert_to_table


def register_views(
    spark: SparkSession, data_dir: str, delays: Mapping[str, Duration] | None = None
) -> None:
    """Register the window functions and a temporary view for each declared table found in ``data_dir``.

    Event tables listed in ``delays`` get a ``wm`` column: the watermark at each row's arrival, using that delay.
    """
    delays = delays or {}
    existing_tables = [
        table for table in TABLES if Files(spark, table_path(data_dir, table)).exists()
    ]
    if unknown_tables := delays.keys() - {
        table.name for table in existing_tables if table.name in EVENT_SOURCES
    }:
        raise ValueError(
            f"{data_dir} has no event table called {', '.join(sorted(unknown_tables))}"
        )
    register_functions(spark)
    for table in existing_tables:
        df = read_table(spark, data_dir, table)
        if table.name in delays:
            df = with_watermark(df, delays[table.name])
        df.createOrReplaceTempView(table.name)


def materialize_streaming_query(
    spark: SparkSession,
    statement: str,
    streams: Mapping[str, DataFrame],
    folder: str,
    keys: Sequence[str] | None = None,
) -> StreamJob:
    """Materialize a ``SELECT`` over the named ``streams`` as a table.

    Without ``keys``, result rows are appended and must be final, as in a projection, a filter, or an aggregation
    of a watermarked stream by Spark's ``window``. Any other aggregation produces updates, which are upserted
    by its grouping ``keys``. Pass empty ``keys`` for a global aggregation.
    """
    register_functions(spark)
    for name, stream in streams.items():
        stream.createOrReplaceTempView(name)
    result_df = spark.sql(statement)
    if keys is None:
        return append_to_table(result_df, folder)
    if missing_keys := set(keys) - set(result_df.columns):
        raise ValueError(
            f"the statement does not return the key {', '.join(sorted(missing_keys))}"
        )
    return upsert_to_table(result_df, folder, keys)
