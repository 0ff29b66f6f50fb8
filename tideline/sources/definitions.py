"""Find an event source by its name, or read its definition from a TOML file such as ``readings.toml``::

    topic = "sensor-readings"
    payload = "sensor_id INT, celsius DOUBLE"
    delay = "30 seconds"
    key = "sensor_id"

The settings are the fields of :class:`~tideline.sources.schemas.EventSource`. The name defaults to the file's.
"""

from __future__ import annotations

import tomllib
from dataclasses import MISSING, fields
from pathlib import Path

from pyspark.sql.types import StructType

from tideline.functions.times import to_millis
from tideline.sources.schemas import EVENT_SOURCES, TOPIC_LOG, EventSource

_RESERVED_COLUMNS = {"seq", "event_time", "arrival_time", "wm", *TOPIC_LOG.schema.names}


def find_source(name: str) -> EventSource:
    """Return a built-in source by name, or load one from a TOML path. Loading requires an active SparkSession."""
    if name.endswith(".toml"):
        return _read_definition(Path(name))
    if name not in EVENT_SOURCES:
        raise ValueError(
            f"unknown source {name!r}; give a .toml file or one of {', '.join(EVENT_SOURCES)}"
        )
    return EVENT_SOURCES[name]


def _read_definition(path: Path) -> EventSource:
    settings = {"name": path.stem, **tomllib.loads(path.read_text(encoding="utf-8"))}
    if unknown_keys := settings.keys() - {field.name for field in fields(EventSource)}:
        raise ValueError(
            f"{path} has the unknown setting {', '.join(sorted(unknown_keys))}"
        )
    if (
        missing_keys := {
            field.name for field in fields(EventSource) if field.default is MISSING
        }
        - settings.keys()
    ):
        raise ValueError(f"{path} lacks the setting {', '.join(sorted(missing_keys))}")
    to_millis(str(settings["delay"]))
    payload_schema = StructType.fromDDL(settings["payload"])
    if conflicting_cols := _RESERVED_COLUMNS & {
        name.lower() for name in payload_schema.names
    }:
        raise ValueError(
            f"{path} uses the reserved column name {', '.join(sorted(conflicting_cols))}"
        )
    if settings.get("key") not in (None, *payload_schema.names):
        raise ValueError(
            f"{path} has a key that is not in its payload: {settings['key']}"
        )
    return EventSource(**settings | {"payload": payload_schema})


def describe_source(source: EventSource) -> str:
    """Return a text description of the source's columns, their origins and its watermark."""
    origins = {
        **dict.fromkeys(source.payload.names, "JSON field"),
        source.key: f"JSON field, and the record key as {'JSON' if source.json_key else 'text'}",
        "seq": "arrival number",
        "event_time": f"record time; the watermark trails it by {source.delay}",
        "arrival_time": "when the record reached the log",
        "partition_no": "log partition",
    }
    column_lines = [
        f"  {field.name:16} {field.dataType.simpleString():10} {origins[field.name]}"
        for field in source.schema
    ]
    return "\n".join([f"{source.name} (topic {source.topic})", *column_lines])
