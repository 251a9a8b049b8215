"""Shared CLI options and helpers that resolve them to tables and run parameters."""

from __future__ import annotations

import argparse
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch import schemas
from tallywatch.config import (
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_SENDER,
    DEFAULT_SETTING_KEY,
    DEFAULT_THRESHOLD,
    Run,
)
from tallywatch.operators.ledger import Ledger
from tallywatch.plans.daily import Outputs
from tallywatch.sources.dataset import CATALOG_PREFIX, read_ledger, read_table
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History
from tallywatch.sources.settings import Settings


def day_count(text: str) -> int:
    """Parse a non-negative integer."""
    if not (text.isascii() and text.isdigit()):
        raise ValueError(text)
    return int(text)


def percentage(text: str) -> float:
    """Parse a finite float."""
    if not math.isfinite(float(text)):
        raise ValueError(text)
    return float(text)


def local_time(text: str) -> datetime:
    """Parse an ISO timestamp, rejecting values with a time zone."""
    if datetime.fromisoformat(text).tzinfo:
        raise ValueError(text)
    return datetime.fromisoformat(text)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, value = text.split("=", 1)
    return key, value


_TABLE_HELP = "Parquet path, or table:NAME for a catalog table"
_REPEATABLE_ARG = {"action": "append", "default": []}
_DATE_RANGE_ARG = {"nargs": 2, "type": date.fromisoformat, "metavar": ("FIRST", "LAST")}

OPTIONS: dict[str, dict[str, Any]] = {
    "postings": {"help": f"the ledger postings ({_TABLE_HELP})"},
    "accounts": {"help": f"the account catalogue ({_TABLE_HELP})"},
    "settings": {"help": "the settings table"},
    "profiles": {"help": f"the run profiles ({_TABLE_HELP})"},
    "changes": {"help": f"the log of setting changes ({_TABLE_HELP})"},
    "staged": {"help": f"the rows offered to history ({_TABLE_HELP})"},
    "lines": {"help": f"raw export lines ({_TABLE_HELP})"},
    "files": {"help": "a folder of ledger export text files"},
    "inbox": {"help": "the folder in which Parquet files keep arriving"},
    "data": {"help": "a dataset folder with one NAME.parquet per table"},
    "history": {"help": "the folder of the history table"},
    "output": {"help": "the folder that this job writes to"},
    "name": {"help": "the name of the table, view, batch or query"},
    "company": {"help": "the name stamped on results"},
    "as-of": {
        "type": local_time,
        "help": "the run's clock (default: now); repeat it to restart a run",
    },
    "lookback-days": {
        "type": day_count,
        "default": DEFAULT_LOOKBACK_DAYS,
        "help": "length of the window",
    },
    "setting-key": {
        "default": DEFAULT_SETTING_KEY,
        "help": "the key that holds the threshold",
    },
    "threshold": {
        "type": percentage,
        "default": DEFAULT_THRESHOLD,
        "help": "percent above the mean",
    },
    "value": {"help": "the setting's new value"},
    "sender": {"default": DEFAULT_SENDER, "help": "the alert's From line"},
    "recipient": {
        **_REPEATABLE_ARG,
        "dest": "recipients",
        "help": "an address to alert; may be repeated",
    },
    "no-alerts": {
        "action": "store_false",
        "dest": "alerts_enabled",
        "help": "store only; queue no alert",
    },
    "first-day": {"type": date.fromisoformat, "help": "the first day to run"},
    "last-day": {"type": date.fromisoformat, "help": "the last day to run"},
    "run-time": {
        "type": time.fromisoformat,
        "default": time(9),
        "help": "the runs' time of day",
    },
    "redo": {"action": "store_true", "help": "replace days that are already finished"},
    "day": {
        **_REPEATABLE_ARG,
        "type": date.fromisoformat,
        "help": "only this run date; may be repeated",
    },
    "run-dates": {
        **_DATE_RANGE_ARG,
        "help": "the days on which the anomalies were detected",
    },
    "transaction-dates": {
        **_DATE_RANGE_ARG,
        "help": "the days on which their postings are dated",
    },
    "account": {"type": int, "help": "the id of their account"},
    "url": {"help": "the database's JDBC address"},
    "jdbc-option": {
        **_REPEATABLE_ARG,
        "type": key_and_value,
        "help": "KEY=VALUE; keep passwords in an @FILE",
    },
    "table": {
        **_REPEATABLE_ARG,
        "type": key_and_value,
        "help": "postings=, accounts=, settings= or history=NAME",
    },
    "connections": {"type": int, "default": 8, "help": "connections to use at once"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
    },
}

ALERT_OPTIONS = ("sender", "recipient", "no-alerts")


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments passed to a command handler."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, option: str, schema: StructType) -> DataFrame:
        """Read the table specified by ``option``."""
        return read_table(self.spark, getattr(self.args, option), schema)

    def accounts(self) -> DataFrame:
        """Read the current account catalogue."""
        return self.table("accounts", schemas.ACCOUNTS_SCHEMA)

    def ledger(self) -> Ledger:
        """Read the postings and their account catalogue."""
        return read_ledger(self.spark, self.args.postings, self.args.accounts)

    def settings_store(self) -> Settings:
        """Return the writable settings store."""
        if self.args.settings.startswith(CATALOG_PREFIX):
            raise SystemExit(
                "settings in a catalog table can only be read; give a folder to change them"
            )
        return Settings(Folder(self.spark, self.args.settings))

    def settings(self) -> DataFrame:
        """Read the current settings."""
        if self.args.settings.startswith(CATALOG_PREFIX):
            return self.table("settings", schemas.SETTINGS_SCHEMA)
        return self.settings_store().read()

    def history(self) -> History:
        """Return the history table."""
        return History(Folder(self.spark, self.args.history))

    def output(self) -> Folder:
        """Return the job's output folder."""
        return Folder(self.spark, self.args.output)

    def outputs(self) -> Outputs:
        """Return the output locations for a detection run."""
        return Outputs(self.history(), self.output())

    def clock(self) -> datetime:
        """Return ``--as-of``, or the current time truncated to seconds so that any database stores it losslessly."""
        return getattr(self.args, "as_of", None) or datetime.now().replace(
            microsecond=0
        )

    def run(self) -> Run:
        """Build the run configuration from the parsed arguments."""
        params = {
            field.name: getattr(self.args, field.name)
            for field in fields(Run)
            if field.name in self.args
        }
        return Run(
            **{
                **params,
                "as_of": self.clock(),
                "recipients": tuple(params.get("recipients", ())),
            }
        )


Handler = Callable[[Invocation], bool | None]


@dataclass(frozen=True)
class Command:
    """A subcommand. Its name and help text come from its handler, which returns False on failure."""

    handler: Handler
    required: Sequence[str]
    optional: Sequence[str]

    def add_to(self, subparsers: Any) -> None:
        """Add the command and its options to ``subparsers``."""
        summary = self.handler.__doc__
        parser = subparsers.add_parser(
            self.handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        for option in (*self.required, *self.optional):
            parser.add_argument(
                f"--{option}", required=option in self.required, **OPTIONS[option]
            )
        parser.set_defaults(handler=self.handler)


class CommandRegistry(list[Command]):
    """The commands registered by one module."""

    def add(
        self, *required: str, optional: Sequence[str] = ()
    ) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a handler with the given option names."""

        def register(handler: Handler) -> Handler:
            self.append(Command(handler, required, optional))
            return handler

        return register
