"""Command-line interface with one subcommand per job. ``@FILE`` reads extra arguments from a file, one per line."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallywatch.cli import batch, streams
from tallywatch.cli.options import Invocation
from tallywatch.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallywatch",
        description="Find, store and report unusual general-ledger postings.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.commands, *streams.commands):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if the handler returns False, otherwise 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    succeeded = args.handler(Invocation(spark or build_session(), args))
    return 1 if succeeded is False else 0
