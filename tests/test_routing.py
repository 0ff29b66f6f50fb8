"""Tests for record key distribution across partitions and per-partition lateness by offset."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from tests.support import make_df, values
from tideline.operators.offsets import compute_late_rates_by_offset
from tideline.operators.routing import (
    summarize_key_distribution,
    simulate_partition_loads,
)
from tideline.plans.logs.keys import partition_key_advice
from tideline.sources.datasets import read_table
from tideline.sources.records import encode
from tideline.sources.schemas import KEYED_CLICKS, TOPIC_LOG


def _make_record(partition_no: int, log_offset: int, **fields) -> dict:
    return {
        "topic": "t",
        "partition_no": partition_no,
        "log_offset": log_offset,
        **fields,
    }


def test_partition_key_advice_matches_published_distribution(spark, awkward_dir):
    clicks_df = read_table(spark, awkward_dir, KEYED_CLICKS)
    advice = values(partition_key_advice(spark, awkward_dir))
    assert len(advice) == 12
    for key, num_partitions, num_empty, max_load, skew_ratio in advice:
        loads = Counter(
            values(
                encode(
                    clicks_df, replace(KEYED_CLICKS, key=key), range(num_partitions)
                ),
                "partition_no",
            )
        )
        assert (num_empty, max_load) == (
            num_partitions - len(loads),
            max(loads.values()),
        )
        assert skew_ratio == pytest.approx(max_load * num_partitions / loads.total())


def test_constant_key_routes_all_records_to_one_partition(spark):
    clicks_df = make_df(
        spark,
        KEYED_CLICKS.schema,
        [{"seq": seq, "partition_key": 1} for seq in range(10)],
    )
    loads_df = simulate_partition_loads(
        clicks_df, KEYED_CLICKS, ["partition_key"], [1, 2, 7]
    )
    assert values(loads_df.drop("key_name")) == [
        (1, 0, 10, 1.0),
        (2, 1, 10, 2.0),
        (7, 6, 10, 7.0),
    ]


def test_key_distribution_detects_split_keys_and_deduplicates_records(spark):
    records = [_make_record(0, 0, record_key=b"a")] * 3 + [
        _make_record(1, 0, record_key=b"a"),
        _make_record(1, 1),
    ]
    records += [_make_record(0, offset, record_key=b"") for offset in (63, 64, 2**40)]
    assert values(
        summarize_key_distribution(make_df(spark, TOPIC_LOG.schema, records))
    ) == [("t", 2, 5, 3, 1, 2)]


def test_lateness_by_offset_matches_sequential_partition_scan(spark):
    rng, tick_sizes = Random(5), [1, 4, 6]
    # Use two offset ranges that are many spans and slices apart.
    offsets = rng.sample([*range(-20, 40), *range(2**40, 2**40 + 60)], 80)
    timestamps = {
        (partition_no, offset): rng.choice([None, *range(30)])
        for partition_no in (0, 1)
        for offset in offsets
    }
    records = [
        _make_record(*position, record_time=ts) for position, ts in timestamps.items()
    ]
    log_df = make_df(
        spark,
        TOPIC_LOG.schema,
        [*records, *records[::3], _make_record(0, -99, topic="other", record_time=99)],
    )

    def is_late(position: tuple[int, int], size: int) -> bool:
        partition_no, offset = position
        prior_timestamps = [
            ts
            for (other_partition, other_offset), ts in timestamps.items()
            if other_partition == partition_no and other_offset // size < offset // size
        ]
        return timestamps[position] is not None and any(
            ts is not None and timestamps[position] <= ts - 2 for ts in prior_timestamps
        )

    late_rates_df = compute_late_rates_by_offset(log_df, {"t": "2 seconds"}, tick_sizes)
    expected = [
        (
            "t",
            size,
            len(timestamps),
            sum(is_late(position, size) for position in timestamps),
        )
        for size in tick_sizes
    ]
    assert values(late_rates_df.drop("late_percent")) == expected


@pytest.mark.parametrize("sizes", [[], [0, 10], [9_973, 10_007]])
def test_rejects_tick_sizes_without_small_common_multiple(spark, sizes):
    with pytest.raises(ValueError, match="tick sizes"):
        compute_late_rates_by_offset(
            make_df(spark, TOPIC_LOG.schema, []), {"t": "1 second"}, sizes
        )
