"""Predefined queries over the shop's tables.

A query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables or
run a stream also take a working directory, ``folder``, which defaults to a new scratch directory.
When rerun with the same directory, a stream or hourly load resumes where it stopped and incrementally
processes any data added to its source tables since.

Queries that can be expressed in SQL have a reference ``<query>.sql`` file in the same package, in
DuckDB's dialect, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries keyed by name, grouped by subject area."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
