"""Event-time windows as SQL table functions.

::

    SELECT * FROM order_events, LATERAL hop(event_time, size => INTERVAL 1 MINUTE, slide => INTERVAL 15 SECONDS)

Each function returns the same ``window_start``, ``window_end`` and ``window_time`` as
:func:`~tideline.operators.windows.assign_windows`. Spark inlines them into the scan stage of both
batch and streaming queries, so no join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_WINDOW_FUNCTION_TEMPLATE = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(time TIMESTAMP, {parameters})
    RETURNS TABLE (window_start TIMESTAMP, window_end TIMESTAMP, window_time TIMESTAMP)
    RETURN SELECT timestamp_millis({start}), timestamp_millis(end_ms), timestamp_millis(end_ms - 1)
           FROM explode(if({is_valid}, {ends}, raise_error('{name} needs {requirement}'))) AS ends(end_ms)
"""

# SQL expressions that convert the function parameters to milliseconds.
_TIME_MILLIS = "unix_millis(time)"
_SIZE, _SLIDE, _STEP = (
    f"(`{name}` div INTERVAL '0.001' SECOND)" for name in ("size", "slide", "step")
)


def _floor_to_multiple_sql(millis: str, width: str) -> str:
    return f"({millis} - pmod({millis}, {width}))"


_PERIOD_START = _floor_to_multiple_sql(_TIME_MILLIS, _SIZE)

_TUMBLE_SQL = _WINDOW_FUNCTION_TEMPLATE.format(
    name="tumble",
    parameters="size INTERVAL DAY TO SECOND",
    is_valid=f"{_SIZE} > 0",
    requirement="a positive size",
    start=f"end_ms - {_SIZE}",
    ends=f"sequence({_PERIOD_START} + {_SIZE}, {_PERIOD_START} + {_SIZE})",
)
_HOP_SQL = _WINDOW_FUNCTION_TEMPLATE.format(
    name="hop",
    parameters="size INTERVAL DAY TO SECOND, slide INTERVAL DAY TO SECOND",
    is_valid=f"{_SLIDE} > 0 AND {_SLIDE} <= {_SIZE}",
    requirement="a positive slide that is no longer than the size",
    start=f"end_ms - {_SIZE}",
    ends=f"sequence({_floor_to_multiple_sql(_TIME_MILLIS, _SLIDE)} + {_SIZE}, {_TIME_MILLIS} + 1, -{_SLIDE})",
)
_CUMULATE_SQL = _WINDOW_FUNCTION_TEMPLATE.format(
    name="cumulate",
    parameters="size INTERVAL DAY TO SECOND, step INTERVAL DAY TO SECOND",
    is_valid=f"{_STEP} > 0 AND {_SIZE} > 0 AND try_mod({_SIZE}, {_STEP}) = 0",
    requirement="a size that is a multiple of a positive step",
    start=_PERIOD_START,
    ends=f"sequence({_PERIOD_START} + {_SIZE}, {_TIME_MILLIS} + 1, -{_STEP})",
)


def register_functions(spark: SparkSession) -> None:
    """Register ``tumble(time, size)``, ``hop(time, size, slide)`` and ``cumulate(time, size, step)`` in the session."""
    for definition in (_TUMBLE_SQL, _HOP_SQL, _CUMULATE_SQL):
        spark.sql(definition)
