"""Argument parsing helpers shared by the CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from tideline.functions.times import to_millis
from tideline.sources.schemas import EVENT_SOURCES


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand and return its parser. The handler's docstring is used as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_source_argument(parser: ArgumentParser) -> None:
    """Add the positional ``source`` argument, which specifies the input's event type."""
    parser.add_argument(
        "source",
        help=f"{', '.join(EVENT_SOURCES)}, or a .toml file that defines a source",
    )


def duration(text: str) -> str:
    """Validate a duration string such as ``"5 seconds"`` and return it unchanged."""
    to_millis(text)
    return text
