"""CLI subcommands for streaming jobs. Rerunning with the same ``--folder`` resumes from the checkpoint."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tideline.cli.arguments import add_command, add_source_argument, duration
from tideline.functions.draws import jitter
from tideline.functions.times import interval_text
from tideline.jobs import pipelines, shop_streams
from tideline.sources.datasets import START_POSITIONS, stream_files
from tideline.sources.definitions import find_source
from tideline.sources.generators import (
    EVENTS_PER_SECOND,
    stream_arrivals,
    with_click_payload,
    with_order_payload,
)
from tideline.sources.schemas import CLICKS, ORDERS, EventSource
from tideline.sources.topics import Topic, open_topic
from tideline.sql.statements import materialize_streaming_query
from tideline.streaming.job import StreamJob
from tideline.streaming.logs import consume_topic, ingest_topic, publish_stream, relay
from tideline.streaming.ordered import (
    copy_first_arrivals,
    sort_stream,
    stream_row_changes,
)
from tideline.streaming.partitions import alert_on_idle_partitions
from tideline.streaming.rules import PerPartitionStrategy, WatermarkStrategy
from tideline.streaming.sinks import append_to_table
from tideline.streaming.watermarks import (
    count_late_per_block,
    divert_late_rows,
    publish_late_totals,
    tag_with_watermark,
    trace_watermark,
    try_delays,
)

_TOPIC_HELP = "PATH#TOPIC or kafka://SERVERS#TOPIC"
_PAYLOAD_GENERATORS = {ORDERS.name: with_order_payload, CLICKS.name: with_click_payload}


@dataclass(frozen=True)
class _JobSpec:
    """A job builder, called with the events, the job folder and the values of the options named in ``settings``."""

    build: Callable[..., StreamJob]
    settings: tuple[str, ...] = ("delay",)


def _build_late_output_job(
    orders: DataFrame, folder: str, delay: str | WatermarkStrategy
) -> StreamJob:
    return shop_streams.counts_with_late_output(orders, folder, delay).job


def _build_late_count_job(
    events: DataFrame, folder: str, delay: str, count: int
) -> StreamJob:
    return count_late_per_block(events, folder, delay, count, limit=count)


def _build_sql_job(
    events: DataFrame,
    folder: str,
    name: str,
    delay: str,
    statement: str,
    *keys: list[str],
) -> StreamJob:
    streams = {name: events.withWatermark("event_time", interval_text(delay))}
    return materialize_streaming_query(
        events.sparkSession, statement, streams, folder, *keys
    )


def _make_partition_watermark_spec(
    build_job: Callable[[DataFrame, str, WatermarkStrategy], StreamJob],
) -> _JobSpec:
    return _JobSpec(
        lambda events, folder, *strategy_args: build_job(
            events, folder, PerPartitionStrategy(*strategy_args)
        ),
        ("delay", "partitions", "idle_timeout", "heartbeat"),
    )


JOBS = {
    "copy": _JobSpec(append_to_table, ()),
    "copy-first": _JobSpec(copy_first_arrivals, ("count",)),
    "sql": _JobSpec(_build_sql_job, ("source", "delay", "statement")),
    "updating-sql": _JobSpec(_build_sql_job, ("source", "delay", "statement", "keys")),
    "sort": _JobSpec(sort_stream),
    "sort-partitioned": _make_partition_watermark_spec(sort_stream),
    "row-changes": _JobSpec(stream_row_changes, ("delay", "value", "keys")),
    "idle-alerts": _JobSpec(
        alert_on_idle_partitions, ("partitions", "idle_timeout", "heartbeat")
    ),
    "tag-watermark": _JobSpec(tag_with_watermark),
    "trace-watermark": _JobSpec(trace_watermark),
    "try-delays": _JobSpec(try_delays, ("delays",)),
    "divert-late": _JobSpec(divert_late_rows),
    "late-totals": _JobSpec(publish_late_totals),
    "late-among-first": _JobSpec(_build_late_count_job, ("delay", "count")),
    "late-per-block": _JobSpec(count_late_per_block, ("delay", "count")),
    "disorder-and-count": _JobSpec(pipelines.disorder_and_count, ("partitions",)),
    "copy-and-sort": _JobSpec(pipelines.copy_and_sort, ("idle_timeout", "count")),
    "page-counts": _JobSpec(shop_streams.page_counts),
    "final-counts": _JobSpec(shop_streams.final_counts),
    "updating-counts": _JobSpec(shop_streams.updating_counts, ()),
    "count-changelog": _JobSpec(shop_streams.count_changelog, ()),
    "counts-with-late-output": _JobSpec(_build_late_output_job),
    "counts-partitioned": _make_partition_watermark_spec(_build_late_output_job),
    "count-changes": _JobSpec(shop_streams.count_changes),
    "cumulated-revenue": _JobSpec(shop_streams.cumulated_revenue),
    "minute-peaks": _JobSpec(shop_streams.minute_peaks),
    "top-products": _JobSpec(shop_streams.top_products, ("delay", "count")),
    "price-changes": _JobSpec(shop_streams.price_changes),
    "watched-prices": _JobSpec(shop_streams.watched_prices, ("product", "delay")),
    "first-orders": _JobSpec(shop_streams.first_orders, ()),
    "latest-orders": _JobSpec(shop_streams.latest_orders, ()),
    "latest-order-changelog": _JobSpec(shop_streams.latest_order_changelog, ()),
    "latest-products": _JobSpec(shop_streams.latest_products, ()),
    "unique-orders": _JobSpec(shop_streams.unique_orders, ()),
}


def _parse_partition_range(text: str) -> range:
    return range(int(text))


def _open_input_topic(options: Namespace) -> Topic:
    return open_topic(options.input, dict(options.option))


def _run_on_events(
    spark: SparkSession, options: Namespace, build_job: Callable[[DataFrame], StreamJob]
) -> None:
    """Build and run a job on the input events. Topic input is staged in FOLDER/events first."""
    source = find_source(options.source)

    def build_filtered_job(events: DataFrame) -> StreamJob:
        return build_job(events.filter(options.where) if options.where else events)

    if "#" in options.input:
        topic = _open_input_topic(options)
        staging_dir = f"{options.folder}/events"
        records_df = topic.read_stream(spark, staging_dir, options.start)
        job = consume_topic(
            records_df,
            staging_dir,
            replace(source, topic=topic.name),
            build_filtered_job,
        )
    else:
        reader_options = dict(options.option)
        job = build_filtered_job(
            stream_files(
                spark,
                options.input,
                source.schema,
                options.start,
                options.folder,
                reader_options,
            )
        )
    job.run(options.every)


def _run_stream_job(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a stream of events. Its result is the table FOLDER/output."""
    source = find_source(options.source)
    spec = JOBS[options.job]
    resolved_options = {
        **vars(options),
        "source": source.name,
        "delay": options.delay or source.delay,
    }
    if missing := [
        f"--{name.replace('_', '-')}"
        for name in spec.settings
        if resolved_options[name] is None
    ]:
        raise ValueError(f"{options.job} needs {' and '.join(missing)}")
    resolved_options["heartbeat"] = (
        stream_arrivals(spark, rate=1) if options.heartbeat else None
    )
    job_args = [resolved_options[name] for name in spec.settings]
    _run_on_events(
        spark, options, lambda events: spec.build(events, options.folder, *job_args)
    )


def _ingest_topic(spark: SparkSession, options: Namespace) -> None:
    """Decode a topic into the typed table FOLDER/output, once per record and past damaged ones."""
    topic = _open_input_topic(options)
    source = replace(find_source(options.source), topic=topic.name)
    ingest_topic(
        topic.read_stream(spark, options.folder, options.start), options.folder, source
    ).run(options.every)


def _run_order_streams(spark: SparkSession, options: Namespace) -> None:
    """Follow an order topic, keeping its window counts, price changes and first and latest orders under FOLDER."""
    topic = _open_input_topic(options)
    records_df = topic.read_stream(spark, options.folder, options.start)
    pipelines.order_streams(
        records_df, options.folder, replace(ORDERS, topic=topic.name)
    ).run(options.every)


def _build_publish_job(
    events: DataFrame, source: EventSource, options: Namespace
) -> StreamJob:
    return publish_stream(
        events, options.folder, source, open_topic(options.to), options.partitions or ()
    )


def _publish_events(spark: SparkSession, options: Namespace) -> None:
    """Publish a stream of events to a topic as keyed JSON records, reshaped or put out of order if asked."""

    def transform_and_publish(events: DataFrame) -> StreamJob:
        for column, expression in options.set:
            events = events.withColumn(column, expr(expression))
        if options.jitter:
            events = events.withColumn(
                "event_time", jitter("event_time", col("seq"), options.jitter)
            )
        return _build_publish_job(
            events, find_source(options.shape or options.source), options
        )

    _run_on_events(spark, options, transform_and_publish)


def _generate_events(spark: SparkSession, options: Namespace) -> None:
    """Publish made-up orders or clicks to a topic until stopped."""
    events = _PAYLOAD_GENERATORS[options.source](stream_arrivals(spark, options.rate))
    _build_publish_job(events, find_source(options.source), options).run(options.every)


def _relay_topic(spark: SparkSession, options: Namespace) -> None:
    """Copy one topic to another, keeping keys, values and times."""
    relay(
        spark,
        options.folder,
        _open_input_topic(options),
        open_topic(options.to),
        options.start,
    ).run(options.every)


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    stream = add_command(subparsers, "stream", _run_stream_job)
    ingest = add_command(subparsers, "ingest", _ingest_topic)
    orders = add_command(subparsers, "order-streams", _run_order_streams)
    publish = add_command(subparsers, "publish", _publish_events)
    generate = add_command(subparsers, "generate", _generate_events)
    copy = add_command(subparsers, "relay", _relay_topic)

    stream.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    stream.add_argument(
        "--delay", type=duration, help="watermark delay; by default the source's own"
    )
    stream.add_argument(
        "--delays", type=duration, nargs="+", help="the watermark delays to try"
    )
    stream.add_argument(
        "--idle-timeout",
        type=duration,
        help="silence after which a partition counts as idle",
    )
    stream.add_argument(
        "--heartbeat",
        action="store_true",
        help="let idle timeouts run out by the wall clock too",
    )
    stream.add_argument(
        "--count", type=int, help="how many of the first or top rows to take"
    )
    stream.add_argument("--product", help="the product whose prices are watched")
    stream.add_argument("--statement", help="a SELECT over the source, by its name")
    stream.add_argument(
        "--keys",
        nargs="*",
        metavar="COLUMN",
        help="what the rows are grouped by, possibly nothing",
    )
    stream.add_argument(
        "--value",
        metavar="COLUMN",
        help="the column to compare with the previous row's",
    )
    publish.add_argument(
        "--as",
        dest="shape",
        metavar="SOURCE",
        help="write the records of another source",
    )
    publish.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("COLUMN", "SQL")
    )
    publish.add_argument(
        "--jitter",
        type=int,
        metavar="SECONDS",
        help="move event times forward by up to this",
    )
    generate.add_argument("source", choices=_PAYLOAD_GENERATORS)
    generate.add_argument(
        "--rate", type=int, default=EVENTS_PER_SECOND, help="events per second"
    )

    for parser in (stream, ingest, publish):
        add_source_argument(parser)
    for parser in (stream, publish):
        parser.add_argument(
            "--where",
            metavar="SQL",
            help="read only these rows; others do not move the watermark",
        )
    for parser in (stream, ingest, orders, publish, copy):
        input_help = (
            f"Parquet table, {_TOPIC_HELP}"
            if parser in (stream, publish)
            else _TOPIC_HELP
        )
        parser.add_argument("--input", required=True, help=input_help)
        parser.add_argument(
            "--start",
            choices=START_POSITIONS,
            default="earliest",
            help="where a new job begins",
        )
        parser.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option of the source, such as maxBytesPerTrigger or maxOffsetsPerTrigger",
        )
    for parser in (publish, generate, copy):
        parser.add_argument("--to", required=True, help=_TOPIC_HELP)
    for parser in (stream, publish, generate):
        parser.add_argument(
            "--partitions",
            type=_parse_partition_range,
            help="how many partitions the topic has",
        )
    for parser in (stream, ingest, orders, publish, generate, copy):
        parser.add_argument(
            "--folder",
            required=True,
            help="the job's own folder, for its checkpoint and tables",
        )
        parser.add_argument(
            "--every", type=duration, help="keep running, with a batch this often"
        )
    generate.set_defaults(every="1 second")
