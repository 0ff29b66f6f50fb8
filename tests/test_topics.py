"""Tests for topics, starting offsets, and conversion to and from Spark's Kafka connector schema."""

from __future__ import annotations

import os
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import expr, isnull, lit

from tests.support import FileStreamSource, at, make_df, values
from tideline.sources import datasets
from tideline.sources.schemas import CLICKS, TOPIC_LOG
from tideline.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tideline.streaming.logs import consume_topic, ingest_topic, relay
from tideline.streaming.sinks import append_to_table, replicate_table

# The malformed value is synthetic test data.
RECORDS = [
    ("clicks", 3, 7, b"\x00key", b"{broken", 1.5),
    ("clicks", 3, 7, None, None, None),
]


def _make_record(offset: int, partition_no: int = 0) -> dict:
    value = f'{{"user_id":{offset}}}'.encode()
    return {
        "topic": "clicks",
        "partition_no": partition_no,
        "log_offset": offset,
        "record_value": value,
    }


def _to_consumer_records(messages_df):
    """Add the broker metadata that the Kafka connector returns on read, with the timestamp at second 99."""
    metadata = {
        "topic": lit("clicks"),
        "partition": lit(3),
        "offset": lit(7),
        "timestamp": lit(at(99)),
    }
    return messages_df.withColumns(metadata)


def test_record_time_round_trips_through_kafka_header(spark):
    records_df = make_df(spark, TOPIC_LOG.schema, RECORDS)
    assert values(from_kafka(_to_consumer_records(to_kafka(records_df)))) == values(
        records_df
    )


@pytest.mark.parametrize(
    "headers", ["NULL", "array()", "array(struct('trace', binary('x')))"]
)
def test_external_messages_fall_back_to_kafka_timestamp(spark, headers):
    messages_df = to_kafka(make_df(spark, TOPIC_LOG.schema, RECORDS[:1]))
    external_df = messages_df.withColumn(
        "headers", expr(headers).cast("array<struct<key string, value binary>>")
    )
    assert values(from_kafka(_to_consumer_records(external_df)), "record_time") == [
        (99,)
    ]


def test_kafka_topic_passes_starting_offsets_and_options_to_connector(spark):
    mock_spark = MagicMock()
    KafkaTopic("broker:9092", "clicks", {"kafka.group.id": "shop"}).read_stream(
        mock_spark, "unused", "latest"
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_spark.readStream.format.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "shop",
        "includeHeaders": "true",
        "startingOffsets": "latest",
        "subscribe": "clicks",
    }


def test_open_topic_parses_uri():
    assert open_topic("kafka://a:1,b:2#orders") == KafkaTopic("a:1,b:2", "orders")
    assert open_topic("kafka://a:1?maxOffsetsPerTrigger=9#orders").options == {
        "maxOffsetsPerTrigger": "9"
    }
    assert open_topic("hdfs:///logs/shop#orders") == FileTopic(
        "hdfs:///logs/shop", "orders"
    )
    with pytest.raises(ValueError, match="expected"):
        open_topic("/logs/shop")


@pytest.mark.parametrize(
    ("start", "expected"), [("earliest", [1, 2, 3]), ("latest", [2, 3])]
)
def test_reader_resumes_from_checkpoint_instead_of_latest_position(
    spark, tmp_path, start, expected
):
    source = FileStreamSource(spark, tmp_path / "all clicks", CLICKS.schema)
    job_args = (spark, str(source.path), CLICKS, str(tmp_path / "job"), start)
    source.add([{"seq": 1}])
    query = replicate_table(*job_args).start("0 seconds")
    try:
        source.add([{"seq": 2}])
        query.processAllAvailable()
    finally:
        query.stop()
    source.add([{"seq": 3}])
    assert values(replicate_table(*job_args).drain(), "seq") == [
        (seq,) for seq in expected
    ]


def test_bounded_start_marker_distinguishes_backlog_from_in_flight_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "_HEAD_FILES", 4)
    source = FileStreamSource(spark, tmp_path / "clicks", CLICKS.schema)

    def add_file(seq: int, mtime: int) -> None:
        source.add([{"seq": seq}])
        os.utime(source.path / f"{seq}.parquet", (mtime, mtime))

    for seq in range(1, 31):
        add_file(seq, mtime=10**9 + seq // 10)
    (source.path / "1.parquet").write_bytes(b"a backlog file is never opened")
    os.utime(source.path / "1.parquet", (10**9, 10**9))
    job = replicate_table(
        spark, str(source.path), CLICKS, str(tmp_path / "job"), "latest"
    )
    assert (tmp_path / "job/head.json").stat().st_size < 200
    add_file(31, mtime=10**9 + 2.5)
    add_file(32, mtime=10**9 + 3)
    assert values(job.drain(), "seq") == [(31,), (32,)]


def test_rejects_unknown_start_position(spark, tmp_path):
    with pytest.raises(ValueError, match="earliest"):
        replicate_table(spark, str(tmp_path), CLICKS, str(tmp_path / "job"), "newest")


def test_relayed_topic_is_ingested_incrementally(spark, tmp_path):
    source = FileTopic(str(tmp_path / "first"), "clicks")
    target = FileTopic(str(tmp_path / "second"), "clicks")

    def relay_and_ingest(*records: dict) -> list[tuple]:
        source.write(make_df(spark, TOPIC_LOG.schema, records))
        relay(spark, str(tmp_path / "relay"), source, target).run()
        job_dir = str(tmp_path / "ingest")
        ingested_df = ingest_topic(
            target.read_stream(spark, job_dir), job_dir, CLICKS
        ).drain()
        return values(ingested_df, "partition_no", "user_id")

    assert relay_and_ingest(
        _make_record(5), _make_record(5), _make_record(5, partition_no=1)
    ) == [(0, 5), (1, 5)]
    assert relay_and_ingest(_make_record(9)) == [(0, 5), (0, 9), (1, 5)]
    assert relay_and_ingest(_make_record(5), _make_record(2)) == [
        (0, 2),
        (0, 5),
        (0, 9),
        (1, 5),
    ]


@pytest.mark.parametrize("backlog", [[], [_make_record(1)]])
def test_relay_from_latest_offset_skips_backlog(spark, tmp_path, backlog):
    source = FileTopic(str(tmp_path / "source"), "clicks")
    target = FileTopic(str(tmp_path / "target"), "copy")
    source.write(make_df(spark, TOPIC_LOG.schema, backlog))
    job = relay(spark, str(tmp_path / "job"), source, target, "latest")
    job.run()
    source.write(make_df(spark, TOPIC_LOG.schema, [_make_record(2, partition_no=4)]))
    assert values(job.drain(), "topic", "partition_no", "log_offset") == [
        ("copy", 4, 2)
    ]


def test_consumed_events_match_table_schema(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "log", TOPIC_LOG.schema)
    job_dir = str(tmp_path / "job")
    job = consume_topic(
        source.stream(),
        f"{job_dir}/events",
        CLICKS,
        lambda df: append_to_table(df, job_dir),
    )
    source.add(
        [
            _make_record(2),
            _make_record(1),
            _make_record(1, partition_no=1),
            _make_record(2),
        ]
    )
    job.run()
    source.add([_make_record(2**63 - 1, partition_no=2**31), _make_record(1)])
    events = job.drain()
    assert events.schema.toNullable() == CLICKS.schema
    assert values(events, "seq", "partition_no", "user_id") == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 0, 2),
        (4, 2**31, 2**63 - 1),
    ]
    assert events.filter(isnull("arrival_time")).isEmpty()
