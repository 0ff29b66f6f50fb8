"""Test shared keys and their first occurrences against a dict-based reference implementation."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.support import make_df, settings, values
from tideline.llm import occurrences
from tideline.llm.frames import store

SCHEMA = "key long, doc_id long, position int"


@pytest.mark.parametrize("batch_rows", ["200", "10000"])
def test_long_runs_preserve_all_positions_and_first_occurrence(spark, batch_rows):
    rng = Random(1)
    run_lengths = [1, 2, 3, 127, 128, 129, 256, 257, 1_500, 4, 700]
    rows = [
        (key, rng.randrange(50), position)
        for key, length in enumerate(run_lengths)
        for position in range(length)
    ]
    rows += [(-1, position % 2, position) for position in range(600)]
    locations_by_key = defaultdict(list)
    for key, *location in sorted(rows):
        locations_by_key[key].append(location)
    shared_keys = {
        key
        for key, locations in locations_by_key.items()
        if len({doc_id for doc_id, _ in locations}) >= 3
    }
    expected = sorted(
        (*row, *locations_by_key[row[0]][0]) for row in rows if row[0] in shared_keys
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        shared_df = occurrences.find_shared_occurrences(
            make_df(spark, SCHEMA, rows), min_documents=3
        )
    flattened_df = shared_df.selectExpr(
        "key",
        "doc_id",
        "position",
        "first.doc_id AS first_id",
        "first.position AS first_place",
    )
    assert values(flattened_df) == expected


def test_hot_key_is_stored_in_bounded_size_rows(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(
        occurrences,
        "store",
        lambda df, label: stored.setdefault(label, store(df, label)),
    )
    hot_key_df = spark.range(30_000).selectExpr(
        "7L AS key", "id AS doc_id", "0 AS position"
    )
    shared_df = occurrences.find_shared_occurrences(hot_key_df, min_documents=2)
    assert values(shared_df.groupBy("first.doc_id").count()) == [(0, 30_000)]
    assert values(stored["runs"].agg(F.max(size("places")))) == [(128,)]
