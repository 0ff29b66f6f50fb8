"""CLI subcommands for batch queries and jobs on stored tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tideline.cli.arguments import add_command, add_source_argument, duration
from tideline.functions.times import to_millis
from tideline.jobs.hourly_loads import LatestOrders, MinuteTotals
from tideline.jobs.logs import load_with_quarantine
from tideline.jobs.order_analytics import write_order_analytics
from tideline.jobs.watermark_reports import write_watermark_reports
from tideline.plans import get_query_catalog
from tideline.sources.definitions import describe_source, find_source
from tideline.sources.schemas import EventSource
from tideline.sources.tables import open_table, read_result
from tideline.sources.topics import open_topic
from tideline.sql.statements import register_views

_INCREMENTAL_TABLES = {"latest-orders": LatestOrders, "minute-totals": MinuteTotals}


def _deliver(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    query = get_query_catalog()[options.name]
    if options.folder and "folder" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} keeps no tables, so it takes no --folder")
    query_kwargs = {"folder": options.folder} if options.folder else {}
    _deliver(query(spark, options.data, **query_kwargs), options.output)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement, which may use tumble, hop and cumulate, over the tables of a data folder."""
    register_views(spark, options.data, dict(options.delay))
    _deliver(spark.sql(options.statement), options.output)


def _describe_source(spark: SparkSession, options: Namespace) -> None:
    """Show a source's columns, record key and watermark."""
    print(describe_source(find_source(options.source)))


def _read_table(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current rows of a table that a job wrote."""
    _deliver(read_result(spark, options.table), options.output)


def _list_unused_versions(spark: SparkSession, options: Namespace) -> None:
    """List a table's folders of superseded or failed versions, which are safe to delete."""
    for folder in open_table(spark, options.table).unused_folders():
        print(folder)


def _run_order_analytics(spark: SparkSession, options: Namespace) -> None:
    """Write the eight standard order analyses, replacing those of an earlier run."""
    write_order_analytics(spark.read.parquet(options.input), options.output).show()


def _resolve_source(name: str, delay: str | None) -> EventSource:
    source = find_source(name)
    return source if delay is None else replace(source, delay=duration(delay))


def _run_watermark_reports(spark: SparkSession, options: Namespace) -> None:
    """Write each source's rows with their watermark and in event-time order, replacing an earlier run."""
    delays = dict(options.delay)
    if unknown_sources := delays.keys() - dict(options.source).keys():
        raise ValueError(
            f"--delay names no given source: {', '.join(sorted(unknown_sources))}"
        )
    inputs = [
        (_resolve_source(name, delays.get(name)), spark.read.parquet(path))
        for name, path in options.source
    ]
    write_watermark_reports(inputs, options.output).show(truncate=False)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the finished hours of arrived orders into a stored table, skipping those that it already has."""
    complete_until = datetime.now(UTC) - timedelta(
        milliseconds=to_millis(options.settle)
    )
    target_table = _INCREMENTAL_TABLES[options.table](spark, options.output)
    target_table.apply_all(spark.read.parquet(options.input), complete_until)


def _validate_topic(spark: SparkSession, options: Namespace) -> None:
    """Load the records of a topic that fit their schema, and quarantine the others."""
    topic = open_topic(options.input)
    source = replace(find_source(options.source), topic=topic.name)
    _, quarantine_df = load_with_quarantine(topic.read(spark), source, options.output)
    quarantine_df.groupBy("verdict").count().show()


def _add_delay_argument(parser: ArgumentParser, help_text: str) -> None:
    parser.add_argument(
        "--delay",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "DURATION"),
        help=help_text,
    )


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    add_source_argument(add_command(subparsers, "describe", _describe_source))
    query = add_command(subparsers, "query", _query)
    query.add_argument(
        "name",
        choices=get_query_catalog(),
        metavar="NAME",
        help="one of the names that 'list' shows",
    )
    query.add_argument(
        "--folder",
        help="where the query keeps its tables and checkpoint, to resume from next time",
    )
    sql = add_command(subparsers, "sql", _run_sql)
    sql.add_argument("statement")
    _add_delay_argument(
        sql, "give this table the column wm, each row's watermark on arrival"
    )
    read = add_command(subparsers, "read", _read_table)
    for parser in (read, add_command(subparsers, "unused", _list_unused_versions)):
        parser.add_argument("table", help="the table's folder")
    for parser in (query, sql):
        parser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
    for parser in (query, sql, read):
        parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )

    analytics = add_command(subparsers, "order-analytics", _run_order_analytics)
    merge = add_command(subparsers, "merge", _merge)
    merge.add_argument("table", choices=_INCREMENTAL_TABLES)
    merge.add_argument(
        "--settle",
        type=duration,
        default="5 minutes",
        help="time for an order to reach the input",
    )
    for parser in (analytics, merge):
        parser.add_argument(
            "--input", required=True, help="Parquet table of order events"
        )

    reports = add_command(subparsers, "watermark-reports", _run_watermark_reports)
    reports.add_argument(
        "--source", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )
    _add_delay_argument(reports, "a watermark delay in place of the source's own")

    validate = add_command(subparsers, "validate", _validate_topic)
    add_source_argument(validate)
    validate.add_argument(
        "--input", required=True, help="PATH#TOPIC or kafka://SERVERS#TOPIC"
    )
    for parser in (analytics, merge, reports, validate):
        parser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
