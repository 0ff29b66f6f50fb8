"""Compare catalog queries with their reference SQL on regular, edge-case and empty tables."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.support import assert_tables_equal, data_dir, run_cases_concurrently, run_sql
from tideline.plans import get_query_catalog, get_sql_definition
from tideline.sources.scratch import scratch_scope

QUERIES = get_query_catalog()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    return {"ordinary": data_dir("sf0.001"), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def query_result(request, spark, folders):
    def run_query(name: str, tables: str) -> pa.Table:
        with scratch_scope():
            return QUERIES[name](spark, folders[tables]).toArrow()

    yield from run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(query_result, folders, name, tables):
    assert_tables_equal(
        query_result(name=name, tables=tables),
        run_sql(folders[tables], get_sql_definition(QUERIES[name])),
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(query_result, name, tables):
    assert query_result(name=name, tables=tables).num_rows == 0


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
