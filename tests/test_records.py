"""Test JSON record decoding against Python's parser, and lossless round trips through a topic log.

All malformed payloads in this module are synthetic test data.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from tests.datasets import PARTITIONS, generate_edge_case_tables, write_tables
from tests.support import make_df, values
from tideline.plans.logs.writing import (
    copy_clicks_to_keyed_log,
    publish_click_log,
    publish_order_log,
)
from tideline.sources.datasets import read_table
from tideline.sources.records import decode, encode, validate
from tideline.sources.schemas import (
    CLICKS,
    KEYED_CLICKS,
    ORDERS,
    SHIFTED_CLICKS,
    TOPIC_LOG,
)

VALID_FIELDS = {
    "order_id": '"a\\"b"',
    "customer_id": "7",
    "product_id": '""',
    "price": "12.5",
}
JSON_TYPES = {
    "order_id": (str,),
    "customer_id": (int,),
    "product_id": (str,),
    "price": (int, float),
}
FIELD_VALUES = [
    *(
        "null",
        "true",
        "0",
        "-12",
        "1.0",
        "1e3",
        "0.30000000000000004",
        str(2**63 - 1),
        str(2**63),
        str(10**40),
    ),
    *(
        '"7"',
        '"1.5"',
        '"NaN"',
        '" x "',
        '"\\u00e9\\n\\ud83d\\ude00"',
        "[]",
        "[1,[2]]",
        "{}",
        '{"price":{"a":[1]}}',
    ),
    *(
        "NaN",
        "Infinity",
        "01",
        "+1",
        ".5",
        "1.",
        "0x1",
        "'a'",
        "tru",
        '"\\x"',
        '"a\tb"',
        '"open',
        "[1,]",
        "{a:1}",
        "",
    ),
    *('{"a":1,"a":2}', '"a\n'),
]


def _build_json_object(fields: dict[str, str]) -> str:
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


def _build_sample_payloads() -> list[bytes | None]:
    valid_json = _build_json_object(VALID_FIELDS)
    texts = [
        *[valid_json[:length] for length in range(len(valid_json) + 1)],
        *[valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))],
        *[
            _build_json_object({**VALID_FIELDS, name: value})
            for name in (*VALID_FIELDS, "extra")
            for value in FIELD_VALUES
        ],
        *[
            prefix + valid_json + suffix
            for prefix in ("", " \n\t", "[", "﻿")
            for suffix in ("", "\r\n", "]", ",", "x")
        ],
        *(
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
            f'{valid_json},{{"_end_of_record":1}}]',
            valid_json.upper(),
            "/**/" + valid_json,
        ),
        '{"customer_id":1,"price":2,"product_id":"p","order_id":"a\n}',
        *(
            "{}",
            "{ }",
            "{,}",
            '{"a":1,}',
            "null",
            "7",
            '"{}"',
            "[]",
            '{"price":1,"price":2}',
            valid_json.replace('"', "'"),
        ),
    ]
    return [
        None,
        b"\xff\xfe",
        b'{"order_id":"\xc3"}',
        valid_json.encode("utf-16"),
        *[text.encode() for text in texts],
    ]


def _parse_json_object(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _matches_field_type(name: str, value) -> bool:
    return type(value) in JSON_TYPES[name] and (
        name != "customer_id" or -(2**63) <= value < 2**63
    )


def _get_expected_status(payload: bytes | None) -> str:
    if not payload:
        return "no_value"
    if (fields := _parse_json_object(payload)) is None:
        return "not_object"
    if any(
        fields.get(name) is not None and not _matches_field_type(name, fields[name])
        for name in VALID_FIELDS
    ):
        return "wrong_type"
    return (
        "missing_field"
        if any(fields.get(name) is None for name in VALID_FIELDS)
        else "ok"
    )


def _make_log_df(spark, payloads: list[bytes | None], time: float | None = 1):
    rows = [
        (ORDERS.topic, 0, offset, None, payload, time)
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, TOPIC_LOG.schema, rows)


def test_permissive_decoding_keeps_exactly_the_json_objects(spark):
    payloads = _build_sample_payloads()
    decoded = {
        payloads[row.log_offset]: row
        for row in decode(_make_log_df(spark, payloads), ORDERS).collect()
    }
    assert decoded.keys() == {
        payload for payload in payloads if _parse_json_object(payload) is not None
    }
    for payload, row in decoded.items():
        for name in VALID_FIELDS:
            value = _parse_json_object(payload).get(name)
            if _matches_field_type(name, value):
                assert row[name] == (
                    float(value) if name == "price" else value
                ), payload
            elif value is None or str not in JSON_TYPES[name]:
                assert row[name] is None, payload
            elif type(value) is int:
                assert row[name] == str(value), payload


def test_strict_validation_reports_first_matching_status(spark):
    payloads = _build_sample_payloads()
    validated = {
        payloads[row.log_offset]: row
        for row in validate(_make_log_df(spark, payloads), ORDERS).collect()
    }
    assert {payload: row.verdict for payload, row in validated.items()} == {
        payload: _get_expected_status(payload) for payload in payloads
    }
    for payload, row in validated.items():
        fields = (
            _parse_json_object(payload)
            | {"price": float(_parse_json_object(payload)["price"])}
            if row.verdict == "ok"
            else {}
        )
        assert [row[name] for name in VALID_FIELDS] == [
            fields.get(name) for name in VALID_FIELDS
        ], payload


def test_missing_timestamp_is_checked_last(spark):
    null_timestamp_df = _make_log_df(
        spark, [_build_json_object(VALID_FIELDS).encode(), b"{}"], time=None
    )
    assert values(validate(null_timestamp_df, ORDERS), "log_offset", "verdict") == [
        (0, "no_time"),
        (1, "missing_field"),
    ]


@pytest.mark.parametrize(
    ("source", "key", "value"),
    [
        (CLICKS, b"42", {"click_id": None, "user_id": 42, "url": "/a"}),
        (
            KEYED_CLICKS,
            b'{"partition_key":1}',
            {"partition_key": 1, "user_id": 42, "url": "/a"},
        ),
        (SHIFTED_CLICKS, None, {"user_id": 42, "url": "/a"}),
    ],
)
def test_encoded_value_contains_only_payload_fields(spark, source, key, value):
    click_df = make_df(
        spark,
        source.schema,
        [{"seq": 9, "partition_key": 1, "user_id": 42, "url": "/a", "event_time": 2}],
    )
    [(topic, partition_no, offset, record_key, record_value, record_time)] = values(
        encode(click_df, source)
    )
    assert (topic, partition_no, offset, record_key, record_time) == (
        source.topic,
        0,
        9,
        key,
        2,
    )
    assert json.loads(record_value) == value


def _assert_one_partition_per_key(published, declared_partitions: list[int]) -> None:
    partitions_by_key = defaultdict(set)
    for key, partition_no in values(published, "record_key", "partition_no"):
        partitions_by_key[key].add(partition_no)
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )
    assert set().union(*partitions_by_key.values()) == set(declared_partitions)


def test_published_orders_round_trip_with_contiguous_offsets(spark, awkward_dir):
    published = publish_order_log(spark, awkward_dir).toArrow()
    columns = ["seq", *ORDERS.payload.names, "event_time"]
    assert values(published, *columns) == values(
        read_table(spark, awkward_dir, ORDERS), *columns
    )
    assert published["record_key"] == published["order_id"]
    _assert_one_partition_per_key(published, PARTITIONS[ORDERS.topic])
    offsets_by_partition = defaultdict(list)
    for _, partition_no, offset in values(
        published, "seq", "partition_no", "log_offset"
    ):
        offsets_by_partition[partition_no].append(offset)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_published_clicks_round_trip(spark, awkward_dir):
    published = publish_click_log(spark, awkward_dir).toArrow()
    columns = [*CLICKS.payload.names, "event_time"]
    assert values(published, "log_offset", *columns) == values(
        read_table(spark, awkward_dir, CLICKS), "seq", *columns
    )
    keys = values(published, "record_key", "user_id")
    assert all(
        key == (None if user_id is None else str(user_id)) for key, user_id in keys
    )
    _assert_one_partition_per_key(published, PARTITIONS[CLICKS.topic])


def test_constant_key_leaves_one_of_two_partitions_empty(spark, awkward_dir):
    copied = copy_clicks_to_keyed_log(spark, awkward_dir).toArrow()
    columns = ["user_id", "url", "event_time"]
    assert values(copied, "log_offset", *columns) == values(
        read_table(spark, awkward_dir, CLICKS), "seq", *columns
    )
    [(partition_no, record_key, partition_key)] = set(
        values(copied, "partition_no", "record_key", "partition_key")
    )
    assert partition_no in (0, 1)
    assert (record_key, partition_key) == ('{"partition_key":1}', 1)


def test_topic_without_declared_partitions_uses_partition_zero(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {ORDERS.name: generate_edge_case_tables()[ORDERS.name][:20]}
    )
    assert values(
        publish_order_log(spark, input_dir), "partition_no", "log_offset"
    ) == [(0, n) for n in range(20)]
