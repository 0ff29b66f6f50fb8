"""Schema definitions for the shop's event streams and the topic log that carries them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tideline.functions.times import Duration

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_BYTES = BinaryType()
_INSTANT = TimestampType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def validate_schema(df: DataFrame, expected_schema: StructType, name: str) -> DataFrame:
    """Select the expected columns from ``df``, or raise :class:`SchemaMismatchError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected_schema.names)


@dataclass(frozen=True)
class Table:
    """A stored table with a fixed schema."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class EventSource:
    """An event stream, available as JSON records on ``topic`` and as the typed table ``name``.

    ``payload`` is the schema of the JSON value; event time is stored separately as the record timestamp.
    ``delay`` is the watermark delay for out-of-order events. The record key is the field ``key``,
    serialized as a string or as a JSON object.
    """

    name: str
    topic: str
    payload: StructType
    delay: Duration
    key: str | None = None
    json_key: bool = False
    partitioned: bool = True

    @property
    def schema(self) -> StructType:
        """The schema of the typed table."""
        fields = {field.name: field.dataType for field in self.payload}
        partition_fields = {"partition_no": _INTEGER} if self.partitioned else {}
        return _build_schema(
            seq=_INTEGER,
            **fields,
            event_time=_INSTANT,
            arrival_time=_INSTANT,
            **partition_fields,
        )


ORDERS = EventSource(
    name="order_events",
    topic="orders",
    payload=_build_schema(
        order_id=_TEXT, customer_id=_INTEGER, product_id=_TEXT, price=_NUMBER
    ),
    delay="5 seconds",
    key="order_id",
)
CLICKS = EventSource(
    name="click_events",
    topic="clicks",
    payload=_build_schema(click_id=_TEXT, user_id=_INTEGER, url=_TEXT),
    delay="5 seconds",
    key="user_id",
)
KEYED_CLICKS = EventSource(
    name="keyed_clicks",
    topic="keyed_clicks",
    payload=_build_schema(partition_key=_INTEGER, user_id=_INTEGER, url=_TEXT),
    delay="5 seconds",
    key="partition_key",
    json_key=True,
)
SHIFTED_CLICKS = EventSource(
    name="shifted_clicks",
    topic="shifted_clicks",
    payload=_build_schema(user_id=_INTEGER, url=_TEXT),
    delay="1 second",
    partitioned=False,
)
EVENT_SOURCES = {
    source.name: source for source in (ORDERS, CLICKS, KEYED_CLICKS, SHIFTED_CLICKS)
}

TOPIC_LOG = Table(
    "topic_log",
    _build_schema(
        topic=_TEXT,
        partition_no=_INTEGER,
        log_offset=_INTEGER,
        record_key=_BYTES,
        record_value=_BYTES,
        record_time=_INSTANT,
    ),
)
TOPIC_PARTITIONS = Table(
    "topic_partitions", _build_schema(topic=_TEXT, partition_no=_INTEGER)
)
READER_COMMITS = Table(
    "reader_commits",
    _build_schema(
        commit_no=_INTEGER,
        reader_group=_TEXT,
        topic=_TEXT,
        partition_no=_INTEGER,
        next_offset=_INTEGER,
        commit_time=_INSTANT,
    ),
)
TABLES = (*EVENT_SOURCES.values(), TOPIC_LOG, TOPIC_PARTITIONS, READER_COMMITS)
