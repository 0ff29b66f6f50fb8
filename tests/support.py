"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema

BASE_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def data_dir(name: str) -> str:
    """Return the directory of a shared test dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return (
        None
        if seconds is None
        else BASE_TIME + timedelta(milliseconds=round(seconds * 1000))
    )


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows with timestamps in seconds after ``BASE_TIME``. Omitted columns are null."""
    timestamp_cols = {
        field.name for field in schema if field.dataType == TimestampType()
    }
    converted = [
        {
            name: at(value) if name in timestamp_cols else value
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or column-ordered tuples, with timestamps in seconds after ``BASE_TIME``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        base_micros = int(BASE_TIME.timestamp()) * 1_000_000
        return [
            None if micros is None else (micros - base_micros) / 1e6
            for micros in column.cast(pa.int64()).to_pylist()
        ]

    # Sort by floating-point columns last because rounding can differ between engines.
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*map(to_python_values, table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def values(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in seconds after ``BASE_TIME``."""
    return _to_sorted_tuples(_to_arrow(data.select(list(columns)) if columns else data))


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def _get_column_types(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]


def _values_match(kind: str, left, right) -> bool:
    if kind == "double" and None not in (left, right):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    dtypes = _get_column_types(actual_table)
    assert actual_table.column_names == expected_table.column_names
    assert dtypes == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual_table), _to_sorted_tuples(expected_table), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, dtypes, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan for ``df``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def track_row_reads(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds its row count to the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema.toNullable())


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[..., Any]
) -> Iterator[Callable[..., Any]]:
    """Submit ``run_case(**params)`` to a thread pool for every selected test that uses the calling fixture.

    Small Spark jobs mostly wait, so running them concurrently makes the suite several times faster. Use this as
    a fixture body: it yields a function that takes the same parameters and blocks until the result is ready.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count() or 1, 8))
    futures = {
        case: pool.submit(run_case, **dict(case))
        for case in dict.fromkeys(frozenset(c.items()) for c in cases)
    }
    yield lambda **params: futures[frozenset(params.items())].result()
    pool.shutdown(cancel_futures=True)


class FileStreamSource:
    """A source directory to which a test adds one file at a time."""

    def __init__(self, spark: SparkSession, path: Path, schema: StructType):
        path.mkdir(parents=True)
        self.path = path
        self._spark = spark
        self._schema = schema
        self._files = 0

    def add(self, rows: Sequence[dict]) -> None:
        """Atomically write ``rows`` as a single Parquet file."""
        self._files += 1
        temp_path = self.path / f".{self._files}"
        pq.write_table(make_arrow_table(self._schema, rows), temp_path)
        temp_path.rename(self.path / f"{self._files}.parquet")

    def stream(self) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return self._spark.readStream.schema(self._schema).parquet(str(self.path))

    def table(self) -> DataFrame:
        """Read all files written so far as a batch DataFrame."""
        return self._spark.read.schema(self._schema).parquet(str(self.path))
