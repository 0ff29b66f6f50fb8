"""Run queries, batch jobs and streaming jobs from the command line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tideline.cli import batch, streams
from tideline.plans import get_query_catalog
from tideline.session import build_session
from tideline.sources.scratch import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Subcommands that need Spark set a ``run(spark, options)`` handler."""
    parser = argparse.ArgumentParser(prog="tideline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and clean up its scratch space."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name:38}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tideline").setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.run(build_session(), options)
    except KeyboardInterrupt:
        parser.exit(130)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
