"""Tests that user-defined TOML sources work in CLI commands like the built-in sources."""

from __future__ import annotations

import pytest

from tests.support import make_df, values
from tideline.cli import main
from tideline.sources.definitions import find_source
from tideline.sources.schemas import TOPIC_LOG
from tideline.sources.tables import read_result
from tideline.sources.topics import FileTopic

SOURCE_DEFINITION = """
topic = "sensors"
payload = "sensor_id INT, celsius DOUBLE"
delay = "30 seconds"
key = "sensor_id"
"""

# (timestamp, value) pairs. The last two values are deliberately invalid: INT overflow and truncated JSON.
READINGS = [
    (20, b'{"sensor_id": 1, "celsius": 21.5}'),
    (10, b'{"sensor_id": 1, "celsius": 20}'),
    (50, b'{"sensor_id": 2147483648, "celsius": 0}'),
    (99, b'{"sensor_id": 1, "cels'),
]


@pytest.fixture
def definition(spark, tmp_path):
    path = tmp_path / "readings.toml"
    path.write_text(SOURCE_DEFINITION)
    return path


@pytest.fixture
def address(spark, tmp_path):
    records = [
        ("sensors", 0, offset, None, value, timestamp)
        for offset, (timestamp, value) in enumerate(READINGS)
    ]
    FileTopic(f"{tmp_path}/log", "sensors").write(
        make_df(spark, TOPIC_LOG.schema, records)
    )
    return f"{tmp_path}/log#sensors"


def test_describe_shows_key_and_watermark(definition, capsys):
    main(["describe", str(definition)])
    lines = [" ".join(line.split()) for line in capsys.readouterr().out.splitlines()]
    assert lines[0] == "readings (topic sensors)"
    assert "sensor_id int JSON field, and the record key as text" in lines
    assert (
        "event_time timestamp record time; the watermark trails it by 30 seconds"
        in lines
    )


def test_job_decodes_payload_and_applies_watermark_delay(
    spark, definition, address, tmp_path
):
    options = [
        "--value",
        "celsius",
        "--keys",
        "sensor_id",
        "--folder",
        f"{tmp_path}/job",
    ]
    main(["stream", "row-changes", str(definition), "--input", address, *options])
    assert values(
        read_result(spark, f"{tmp_path}/job/output"), "event_time", "diff"
    ) == [(10, None), (20, 1.5)]


def test_integer_overflow_is_quarantined(spark, definition, address, tmp_path):
    main(
        ["validate", str(definition), "--input", address, "--output", f"{tmp_path}/out"]
    )
    assert values(
        read_result(spark, f"{tmp_path}/out/valid"), "sensor_id", "celsius"
    ) == [(1, 20), (1, 21.5)]
    rejected_df = read_result(spark, f"{tmp_path}/out/quarantine")
    assert values(rejected_df, "log_offset", "verdict") == [
        (2, "wrong_type"),
        (3, "not_object"),
    ]


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("topic =", "subject =", "unknown setting subject"),
        ("delay =", "# delay =", "lacks the setting delay"),
        ('"30 seconds"', "30", "expected a duration"),
        ("celsius", "Event_Time", "reserved column name event_time"),
        ('key = "sensor_id"', 'key = "room"', "not in its payload: room"),
    ],
)
def test_invalid_definition_raises_descriptive_error(
    definition, right, wrong, complaint
):
    definition.write_text(SOURCE_DEFINITION.replace(right, wrong))
    with pytest.raises(ValueError, match=complaint):
        find_source(str(definition))


def test_unknown_source_error_lists_available_sources():
    with pytest.raises(ValueError, match="order_events, click_events"):
        find_source("orders")
