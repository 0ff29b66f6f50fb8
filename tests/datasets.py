"""Generators for small test datasets. All rows, including malformed payloads, are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import BASE_TIME, make_arrow_table
from tideline.sources.schemas import (
    CLICKS,
    EVENT_SOURCES,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
    TABLES,
)

Tables = dict[str, list[dict]]

# Two topics have a declared but empty partition, and partition 7 has rows but is not declared.
PARTITIONS = {
    ORDERS.topic: [0, 1, 2],
    CLICKS.topic: [0, 2, 5],
    KEYED_CLICKS.topic: [0, 1, 2, 3],
}
_PARTITION_CHOICES = {
    ORDERS.topic: [0, 1, 7],
    CLICKS.topic: [0, 0, 2, 5, 7],
    KEYED_CLICKS.topic: [0, 0, 0, 0, 1, 2, 7],
}

# Burst start times in seconds from midnight. The first burst spans midnight; the second follows an empty hour.
_BURST_START_TIMES = (-100, 7_500)
_ARRIVAL_GAPS = (0, 0, 0.001, 0.199, 0.2, 0.2, 0.8, 1, 1, 5, 10, 15, 60)
_DELAYS = (
    0,
    0,
    0,
    0,
    0.001,
    0.2,
    1,
    4.999,
    5,
    5.001,
    60,
    300,
    600,
    7_000,
    -1,
    -5,
    -5.001,
    -30,
)

# Every Nth event simulates a clock reset, with a timestamp just before or after the Unix epoch.
_RESET_EVERY = 45

_URLS = (
    "/",
    "/",
    "/",
    "/",
    "/a",
    "/a",
    "/A",
    "/a ",
    "",
    None,
    '/q?"x"\\y\n',
    "/caf\u00e9",
    "/cafe\u0301",
    "/" * 3000,
)
_USERS = (3000, 3000, 3000, 3001, 3004, 3005, 0, -1, 2**40, None)
_PRODUCTS = (
    "1000",
    "1000",
    "1000",
    "1000",
    "1001",
    "01000",
    "1000 ",
    "",
    "\U0001f600",
    "\uffee",
    None,
)
_PRICES = (10.0, 10.0, 10.0, 9.99, 9.5, 12.35, 0.0, 0.1, 9_999.99, None)
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b" ",
    b"{}",
    b'{"price": 1',
    b"{'price': 1}",
    b"[{}]",
    b"7",
    b"null",
    b"\xff\xfe{}",
    b"{} x",
)
_WRONG_TYPE_VALUES = ("7", 7, None, 2**63 - 1)


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table.schema, tables.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def _payload(rng: Random, field_names: list[str]) -> dict:
    event_id = rng.choice([None, "hot", "HOT", "", *[f"id-{rng.randrange(150)}"] * 8])
    user_id = rng.choice(_USERS)
    fields = {
        "order_id": event_id,
        "click_id": event_id,
        "customer_id": user_id,
        "user_id": user_id,
        "product_id": rng.choice(_PRODUCTS),
        "price": rng.choice(_PRICES),
        "url": rng.choice(_URLS),
        "partition_key": rng.choice([1, 1, 2, None]),
    }
    return {name: fields[name] for name in field_names}


def _generate_events(rng: Random, source_name: str, rows_per_burst: int) -> list[dict]:
    source = EVENT_SOURCES[source_name]
    events = []
    seq = 2**32 - 50
    for arrival_time in _BURST_START_TIMES:
        for i in range(rows_per_burst):
            seq += rng.choice([1, 1, 1000])
            arrival_time = round(arrival_time + rng.choice(_ARRIVAL_GAPS), 3)
            event_time = round(
                arrival_time - rng.choice(_DELAYS), rng.choice([0, 3, 3])
            )
            if i % _RESET_EVERY == 0:
                event_time = i - 100.5 - BASE_TIME.timestamp()
            event = {
                "seq": seq,
                **_payload(rng, source.payload.names),
                "arrival_time": arrival_time,
            }
            event["event_time"] = None if i == 0 or rng.random() < 0.04 else event_time
            if source.partitioned:
                event["partition_no"] = rng.choice(_PARTITION_CHOICES[source.topic])
            events.append(event)
    return events


def _generate_record_value(rng: Random, field_names: list[str]) -> bytes | None:
    fields = _payload(rng, field_names)
    match rng.randrange(8):
        case 0:
            return rng.choice(_MALFORMED_PAYLOADS)
        case 1:
            fields[rng.choice(field_names)] = rng.choice(_WRONG_TYPE_VALUES)
        case 2:
            renamed_field = rng.choice(field_names)
            fields["nested"] = {renamed_field: 1}
            fields[renamed_field.upper()] = fields.pop(renamed_field)
    return json.dumps(
        fields, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    ).encode()


def _generate_topic_log(rng: Random, records_per_topic: int) -> list[dict]:
    log = []
    for source in EVENT_SOURCES.values():
        for offset, event in enumerate(
            _generate_events(
                rng, source.name, records_per_topic // len(_BURST_START_TIMES)
            )
        ):
            record = {
                "topic": source.topic if offset % 30 else source.topic.upper(),
                "partition_no": event.get("partition_no", 0),
                "log_offset": 10 + 3 * offset,
                "record_key": rng.choice([None, b"", b"\x00\xff", b"3000"]),
                "record_value": _generate_record_value(rng, source.payload.names),
                "record_time": event["event_time"],
            }
            log += [record] * rng.choice([1, 1, 1, 1, 2, 3])
    return log


def _commits() -> list[dict]:
    commits = [
        ("rewinder", ORDERS.topic, 0, 300),
        ("rewinder", ORDERS.topic, 0, 101),
        ("rewinder", ORDERS.topic, 1, 10**9),
        ("Rewinder", CLICKS.topic, 2, 0),
        ("stray", CLICKS.topic, 99, 5),
        ("stray", "no_such_topic", 0, 5),
        ("stray", SHIFTED_CLICKS.topic, 0, 100),
    ]
    columns = ("reader_group", "topic", "partition_no", "next_offset")
    return [
        {
            "commit_no": commit_no,
            "commit_time": -commit_no,
            **dict(zip(columns, commit, strict=True)),
        }
        for commit_no, commit in enumerate(commits)
    ]


def generate_edge_case_tables(seed: int = 1, rows_per_burst: int = 150) -> Tables:
    """Generate tables with ties, nulls, hot keys, duplicate deliveries, malformed records and boundary timestamps."""
    rng = Random(seed)
    declared_partitions = [
        {"topic": topic, "partition_no": partition}
        for topic, partitions in PARTITIONS.items()
        for partition in partitions
    ]
    return {
        **{name: _generate_events(rng, name, rows_per_burst) for name in EVENT_SOURCES},
        "topic_log": _generate_topic_log(rng, rows_per_burst),
        "topic_partitions": declared_partitions,
        "reader_commits": _commits(),
    }
