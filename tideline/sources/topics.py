"""A common interface for topics backed by Kafka or Parquet files.

Both backends read and write records in the ``TOPIC_LOG`` schema, so every job runs on either.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    timestamp_millis,
    try_element_at,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from tideline.sources.datasets import validate_start_position, stream_files
from tideline.sources.schemas import TOPIC_LOG

TIME_HEADER = "event_time_ms"

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """A named, partitioned log of records."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(
        self, spark: SparkSession, folder: str, start: str = "earliest"
    ) -> DataFrame:
        """Read the topic as a stream for the job in ``folder``. ``start`` applies only to the job's first run."""

    def write(self, records: DataFrame) -> None:
        """Append a batch of records."""

    def write_stream(self, records: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of records with at-least-once delivery."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet log, with one directory per partition and exactly-once writes.

    Records keep their original partition and offset. Spark's file sink needs exclusive use of its
    directory, so only one job may stream to a log; any number may read it. ``options`` are passed to
    Spark's streaming file source.
    """

    path: str
    name: str
    schema: StructType = field(default_factory=lambda: TOPIC_LOG.schema)
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own(spark.read.schema(self.schema).parquet(self.path))

    def read_stream(
        self, spark: SparkSession, folder: str, start: str = "earliest"
    ) -> DataFrame:
        # A stream that starts on an empty log resolves columns by position, and partition columns come last.
        read_schema = StructType(
            sorted(self.schema, key=lambda column: column.name == "partition_no")
        )
        return self._own(
            stream_files(spark, self.path, read_schema, start, folder, self.options)
        )

    def write(self, records: DataFrame, mode: str = "append") -> None:
        self._named(records).write.mode(mode).partitionBy("partition_no").parquet(
            self.path
        )

    def write_stream(self, records: DataFrame) -> DataStreamWriter:
        return (
            self._named(records)
            .writeStream.format("parquet")
            .partitionBy("partition_no")
            .option("path", self.path)
        )

    def _own(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(col("topic") == self.name).select(*self.schema.names)

    def _named(self, records: DataFrame) -> DataFrame:
        return records.withColumn("topic", lit(self.name)).select(*self.schema.names)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Kafka partitions records by key and assigns offsets. Spark's Kafka sink cannot set the record
    timestamp, so the record time is sent in the ``TIME_HEADER`` header, which takes precedence on read.
    ``options`` are additional connector options, such as ``kafka.group.id`` or security settings.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka")
            .options(**self._options(subscribe=self.name))
            .load()
        )

    def read_stream(
        self, spark: SparkSession, folder: str, start: str = "earliest"
    ) -> DataFrame:
        options = self._options(
            subscribe=self.name, startingOffsets=validate_start_position(start)
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def write(self, records: DataFrame) -> None:
        to_kafka(records).write.format("kafka").mode("append").options(
            **self._options(topic=self.name)
        ).save()

    def write_stream(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self._options(topic=self.name))
        )

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **extra_options,
            **self.options,
        }


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records. An empty time header represents a null timestamp."""
    header = try_element_at(
        F.filter("headers", lambda entry: entry["key"] == TIME_HEADER), lit(-1)
    )
    header_time = timestamp_millis(header["value"].cast("string").try_cast("long"))
    return messages.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("log_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        when(header.isNull(), col("timestamp"))
        .otherwise(header_time)
        .alias("record_time"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink."""
    millis = coalesce(unix_millis("record_time").cast("string"), lit("")).cast("binary")
    return records.select(
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        array(struct(lit(TIME_HEADER).alias("key"), millis.alias("value"))).alias(
            "headers"
        ),
    )


def open_topic(uri: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open the topic at ``<Parquet log path>#<name>`` or ``kafka://<servers>[?<option>=<value>&...]#<name>``."""
    options = dict(options or {})
    location, _, name = uri.rpartition("#")
    if not location or not name:
        raise ValueError(
            f"expected '<path>#<topic>' or 'kafka://<servers>#<topic>', got {uri!r}"
        )
    if not location.startswith(_KAFKA_SCHEME):
        return FileTopic(location, name, options=options)
    servers, _, query_string = location.removeprefix(_KAFKA_SCHEME).partition("?")
    return KafkaTopic(servers, name, dict(parse_qsl(query_string)) | options)
