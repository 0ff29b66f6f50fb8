"""Serialize typed rows to and from keyed JSON log records. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tideline.sources.json_objects import (
    to_variant_schema,
    has_type,
    is_absent,
    is_unreadable,
    with_json_object,
)
from tideline.sources.schemas import EventSource

STATUS_OK = "ok"

_PAYLOAD = "_payload"


def _to_json_bytes(*fields: str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def _record_key(source: EventSource) -> Column:
    if source.key is None:
        return lit(None).cast("binary")
    return (
        _to_json_bytes(source.key)
        if source.json_key
        else col(source.key).cast("string").cast("binary")
    )


def routing_hash(source: EventSource) -> Column:
    """Return the partitioning hash of a row's record key, or of ``seq`` if the key is null."""
    key = _record_key(source)
    return when(key.isNull(), xxhash64("seq")).otherwise(xxhash64(key))


def assign_partition(source: EventSource, partitions: Sequence[int]) -> Column:
    """Assign each row to one of ``partitions``, or to partition 0 if none are given.

    Assignment depends only on the key, so equal keys map to the same partition across batches and restarts.
    Records without a key are distributed evenly.
    """
    partition_ids = sorted(set(partitions)) or [0]
    return get(
        lit(partition_ids),
        pmod(routing_hash(source), lit(len(partition_ids))).cast("int"),
    ).cast("long")


def encode(
    df: DataFrame,
    source: EventSource,
    partitions: Sequence[int] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a log record with a JSON payload, ``event_time`` as record time and ``seq`` as offset.

    The partition is chosen by :func:`assign_partition`. The ``keep`` columns are passed through unchanged.
    """
    return df.select(
        lit(source.topic).alias("topic"),
        assign_partition(source, partitions).alias("partition_no"),
        col("seq").alias("log_offset"),
        _record_key(source).alias("record_key"),
        _to_json_bytes(*source.payload.names).alias("record_value"),
        col("event_time").alias("record_time"),
        *keep,
    )


def _parse_payload(
    records: DataFrame, source: EventSource, schema: StructType
) -> DataFrame:
    return with_json_object(
        records.filter(col("topic") == source.topic), _PAYLOAD, "record_value", schema
    )


def decode(
    records: DataFrame, source: EventSource, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode the source's records into partition, offset, ``keep`` columns, payload fields and ``event_time``.

    Decoding is lenient: records whose value is not a JSON object are dropped, and missing or mistyped
    fields become null.
    """
    parsed_df = _parse_payload(records, source, source.payload).filter(
        isnotnull(_PAYLOAD)
    )
    fields = [f"{_PAYLOAD}.{name}" for name in source.payload.names]
    return parsed_df.select(
        "partition_no",
        "log_offset",
        *keep,
        *fields,
        col("record_time").alias("event_time"),
    )


def validate(records: DataFrame, source: EventSource) -> DataFrame:
    """Strictly validate the source's records against its schema, adding a ``verdict`` and the payload fields.

    ``verdict`` is the first matching status of ``no_value``, ``not_object``, ``wrong_type``,
    ``missing_field`` and ``no_time``, or ``ok`` otherwise. Payload fields are null for invalid records.
    """
    variants = {field: col(_PAYLOAD)[field.name] for field in source.payload}
    type_mismatches = [
        ~is_absent(value) & ~has_type(value, field.dataType)
        for field, value in variants.items()
    ]
    type_mismatches += [
        is_unreadable(value, "record_value", field.name)
        for field, value in variants.items()
    ]
    status = (
        when(zeroifnull(octet_length("record_value")) == 0, "no_value")
        .when(isnull(_PAYLOAD), "not_object")
        .when(reduce(or_, type_mismatches), "wrong_type")
        .when(reduce(or_, map(is_absent, variants.values())), "missing_field")
        .when(isnull("record_time"), "no_time")
        .otherwise(STATUS_OK)
    )
    is_valid = col("verdict") == STATUS_OK
    fields = [
        when(is_valid, value.try_cast(field.dataType)).alias(field.name)
        for field, value in variants.items()
    ]
    validated_df = _parse_payload(
        records, source, to_variant_schema(source.payload)
    ).withColumn("verdict", status)
    return validated_df.select(*records.columns, "verdict", *fields)
