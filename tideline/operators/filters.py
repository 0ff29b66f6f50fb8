"""Row filters that support predicate pushdown."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Supports streaming and, unlike ``dropna``, is pushed down."""
    return df.filter(reduce(and_, [col(name).isNotNull() for name in columns]))
