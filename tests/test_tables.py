"""Tests for result tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnull, raise_error

from tests.support import make_df, settings, values
from tideline.sources.commits import CommitLog
from tideline.sources.files import Files
from tideline.sources.scratch import materialize, scratch_path, scratch_scope
from tideline.sources.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    open_table,
    read_result,
    write_snapshot,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key bigint, value string", rows).coalesce(1)


def _list_version_dirs(path: Path) -> list[Path]:
    return sorted(path.glob("v*"))


def test_append_is_idempotent_per_version(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path))
    table.append(0, pairs((1, "a"), (2, "b")), highest=F.max("key"), label="first")
    table.append(0, pairs((3, "c")))
    reopened = AppendTable(spark, str(tmp_path))
    reopened.append(0, pairs((4, "d")))
    reopened.append(5, pairs((5, "e")), label="second")
    assert values(read_result(spark, str(tmp_path))) == [(1, "a"), (2, "b"), (5, "e")]
    assert reopened.notes() == {"label": "second"}
    assert reopened.notes(before=5) == {"highest": 2, "label": "first"}
    assert reopened.notes(before=0) == {}


def test_append_table_reads_as_plain_parquet_excluding_failed_writes(
    spark, tmp_path, pairs
):
    table = AppendTable(spark, str(tmp_path))
    table.append(0, pairs((1, "a")))
    with pytest.raises(SparkRuntimeException):
        table.append(
            1, pairs((2, "b")).withColumn("value", raise_error("no").cast("string"))
        )
    table.append(1, pairs((3, "c")))
    assert values(spark.read.parquet(str(tmp_path))) == [(1, "a", 0), (3, "c", 1)]
    assert values(pq.read_table(tmp_path), "key") == [(1,), (3,)]


def test_uncommitted_batch_is_reused_only_if_complete(spark, tmp_path, pairs):
    pairs((1, "a")).write.parquet(str(tmp_path / "batch=0"))
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(OSError, match="batch=0 incomplete"):
        table.append(0, pairs((1, "a"), (2, "b")))
    table.append(0, pairs((1, "a")))
    assert values(table.read()) == [(1, "a")]
    assert table.unused_folders() == []


def test_failed_write_preserves_previous_snapshot(spark, tmp_path, pairs):
    write_snapshot(pairs((1, "old")), str(tmp_path))
    failing_df = spark.range(4, numPartitions=2).selectExpr(
        "id AS key", "if(id < 3, 'x', raise_error('no')) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        write_snapshot(failing_df, str(tmp_path))
    assert values(read_result(spark, str(tmp_path))) == [(1, "old")]
    assert values(write_snapshot(pairs((2, "new")), str(tmp_path))) == [(2, "new")]


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, pairs):
    write_snapshot(pairs((0, "earlier run")), str(tmp_path))
    [previous_run_dir] = _list_version_dirs(tmp_path)
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(1, 6):
        table.replace(pairs((version, "this run")))
    assert previous_run_dir.exists()
    assert len(_list_version_dirs(tmp_path)) == 4
    assert open_table(spark, str(tmp_path)).unused_folders() == [str(previous_run_dir)]
    assert values(table.read(before=5)) == [(4, "this run")]


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, pairs
):
    change_batches = [
        {1: "a", 2: "b", None: "n"},
        {2: None, 3: "c"},
        {},
        {None: "m", 1: None},
        {2: "back", 9: None},
        {3: "d"},
    ]
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_layers=2), {}
    for version, changes in enumerate(change_batches):
        table.upsert(version, pairs(*changes.items()), deleted=isnull("value"))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        actual = values(table.read())
        assert (len(actual), dict(actual)) == (len(expected), expected)
    assert dict(values(read_result(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("few_keys", [False, True])
def test_lookup_returns_latest_row_per_key_as_of_version(
    spark, tmp_path, pairs, few_keys
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(0, pairs((None, "null"), (0, "zero"), (1, "old"), (2, "gone")))
    table.upsert(1, pairs((1, "new"), (2, None)), deleted=isnull("value"))
    lookup_df = pairs((None, "?"), (1, "?"), (2, "?"), (3, "?"))
    current_df, previous_df = (
        table.with_stored(lookup_df, before, few_keys) for before in (None, 1)
    )
    assert values(current_df, "key", "stored.value") == [
        (None, "null"),
        (1, "new"),
        (2, None),
        (3, None),
    ]
    assert values(previous_df, "key", "stored.value") == [
        (None, "null"),
        (1, "old"),
        (2, "gone"),
        (3, None),
    ]


def test_unaffected_segments_are_neither_read_nor_written(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"], segment=expr("key div 10"))
    table.upsert(0, pairs((1, "a"), (11, "b"), (21, "c")))
    changes_df = pairs((12, "d"))
    assert {
        Path(file).parent.name for file in table.with_stored(changes_df).inputFiles()
    } == {"segment=1"}
    table.upsert(1, changes_df)
    assert [
        segment.name for segment in _list_version_dirs(tmp_path)[1].glob("segment=*")
    ] == ["segment=1"]
    assert values(table.read(), "key") == [(1,), (11,), (12,), (21,)]


def test_compacting_small_changes_skips_large_layer_and_preserves_deletes(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=2)
    table.upsert(
        0, spark.range(10_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    [large_layer_dir] = _list_version_dirs(tmp_path)
    for version in range(1, 6):
        table.upsert(
            version, pairs((version, None), (0, str(version))), deleted=isnull("value")
        )
    assert large_layer_dir.exists()
    assert values(table.read().filter("key < 6")) == [(0, "5")]


@pytest.mark.parametrize("keys", [100, 1_000])
def test_point_lookups_read_about_one_parquet_page_per_key(spark, tmp_path, keys):
    stored_df = spark.range(10**6).selectExpr("nullif(id, 0) AS key", "id AS value")
    KeyedTable(spark, str(tmp_path), ["key"], for_lookups=True).upsert(0, stored_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup_df = spark.range(0, 10**6, 10**6 // keys).selectExpr(
            "nullif(id, 0) AS key"
        )
        result_df = (
            open_table(spark, str(tmp_path))
            .with_stored(lookup_df, few_keys=True)
            .select("stored.value")
        )
        assert sorted(result_df.collect()) == [
            (value,) for value in range(0, 10**6, 10**6 // keys)
        ]
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    [parquet_scan] = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    assert keys <= parquet_scan.metrics().apply("numOutputRows").value() < 500 * keys


def test_opening_table_lists_only_recent_commits(spark, tmp_path, monkeypatch):
    for version in range(10_150):
        commit_dir = tmp_path / f"_commits/{version // 10_000}/{version // 100}"
        commit_dir.mkdir(parents=True, exist_ok=True)
        (commit_dir / f"v{version:012d}-{'0' * 32}.json").write_text(
            f'{{"notes": {{"batch": {version}}}}}'
        )
    listed_dirs, list_names = [], Files.names
    monkeypatch.setattr(
        Files,
        "names",
        lambda fs, folder="": listed_dirs.append(folder) or list_names(fs, folder),
    )
    table = AppendTable(spark, str(tmp_path))
    assert listed_dirs == ["_commits", "_commits/1", "_commits/1/101", "_commits/1/100"]
    assert table.notes() == {"batch": 10_149}
    with pytest.raises(LookupError):
        table.notes(before=5)


def test_writer_expires_only_its_own_old_commits(spark, tmp_path):
    for start, end in [(0, 1), (1, 320)]:
        commit_log = CommitLog(Files(spark, str(tmp_path)))
        for version in range(start, end):
            commit_log.add(f"v{version:012d}-{'0' * 32}", {})
    assert sorted(commit_dir.name for commit_dir in tmp_path.glob("_commits/0/*")) == [
        "0",
        "2",
        "3",
    ]
    assert (
        CommitLog(Files(spark, str(tmp_path))).versions
        == commit_log.versions
        == list(range(220, 320))
    )


def test_empty_batch_creates_no_directory_and_uncommitted_batch_is_ignored(
    spark, tmp_path, pairs
):
    table = AppendTable(spark, str(tmp_path))
    table.append(0, pairs((1, "a")))
    table.append(1, pairs(), count=count("*"))
    pairs((2, "b")).write.parquet(str(tmp_path / "batch=2"))
    assert sorted(batch_dir.name for batch_dir in tmp_path.glob("batch=*")) == [
        "batch=0",
        "batch=2",
    ]
    assert (values(table.read()), values(table.read([1])), table.notes()) == (
        [(1, "a")],
        [],
        {"count": 0},
    )


def test_keyed_table_rejects_out_of_order_versions(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(2, pairs((1, "a")))
    with pytest.raises(ValueError, match="older"):
        table.upsert(1, pairs((1, "b")))


def test_unwritten_table_reads_as_empty_only_with_schema(spark, tmp_path, pairs):
    assert values(AppendTable(spark, str(tmp_path), pairs().schema).read()) == []
    with pytest.raises(FileNotFoundError):
        AppendTable(spark, str(tmp_path)).read()


def test_scratch_scope_removes_only_its_own_directories(spark, pairs):
    with scratch_scope():
        outer_df = materialize(pairs((1, "a")), "outer")
        with scratch_scope():
            [inner_file] = materialize(pairs((2, "b")), "inner").inputFiles()
        assert not Files(spark, inner_file).exists()
        assert values(outer_df) == [(1, "a")]


def _mock_cluster_session(spark, checkpoint_dir: str | None):
    """Return a mock cluster session backed by the local session's file systems."""
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_path_uses_shared_checkpoint_directory(spark, tmp_path):
    assert (
        Path(scratch_path(_mock_cluster_session(spark, str(tmp_path)), "work")).parent
        == tmp_path
    )


def test_scratch_path_requires_checkpoint_directory_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(_mock_cluster_session(spark, None), "work")


@pytest.mark.parametrize("few_keys", [False, True])
def test_lookup_handles_existing_new_and_null_segments(
    spark, tmp_path, pairs, few_keys
):
    table = KeyedTable(spark, str(tmp_path), ["key"], segment=floor(col("key") / 10))
    table.upsert(0, pairs((None, "a"), (-5, "b"), (11, "c"), (12, "d")))
    with scratch_scope():
        joined_df = table.with_stored(
            pairs((None, "e"), (-5, "f"), (13, "g"), (99, "h")), few_keys=few_keys
        )
        assert values(joined_df, "key", "stored.value") == [
            (None, "a"),
            (-5, "b"),
            (13, None),
            (99, None),
        ]
        assert values(
            table.with_stored(pairs((99, "h")), few_keys=few_keys),
            "key",
            "stored.value",
        ) == [(99, None)]
