"""Commands that run a batch job."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from tallywatch import schemas
from tallywatch.cli.options import ALERT_OPTIONS, CommandRegistry, Invocation
from tallywatch.config import Coverage, days_before, year_before
from tallywatch.operators.detection import find_anomalies
from tallywatch.operators.settings import profile_keys
from tallywatch.plans import incremental, quarantine, setup, views
from tallywatch.plans.archive import Archive
from tallywatch.plans.backfill import Backfill, get_daily_run_times
from tallywatch.plans.cases import CaseStore, ReportedPostings
from tallywatch.plans.daily import DailyJob, RunSummary
from tallywatch.plans.database import TableNames, detect_in_database
from tallywatch.plans.ingest import LandingZone
from tallywatch.plans.profiles import run_profiles
from tallywatch.queries import all_queries
from tallywatch.sources.database import Database
from tallywatch.sources.dataset import CATALOG_PREFIX, create_empty_df

commands = CommandRegistry()
_LEDGER_OPTIONS = ("postings", "accounts")
_DAILY_OPTIONS = ("as-of", "lookback-days", "setting-key", *ALERT_OPTIONS)


def _report_summary(summary: RunSummary, **run_identifiers: object) -> bool:
    """Print the run summary as one line of JSON and return whether its status is ok."""
    print(json.dumps({**run_identifiers, **summary.record()}, default=str))
    return summary.status == "ok"


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


@commands.add("history", "name", "company", "settings", optional=["profiles"])
def install(ctx: Invocation) -> None:
    """Create the history table in the catalog and insert the missing default thresholds."""
    source = ctx.args.profiles
    profiles_df = (
        ctx.table("profiles", schemas.PROFILES_SCHEMA)
        if source
        else create_empty_df(ctx.spark, schemas.PROFILES_SCHEMA)
    )
    setup.install(
        ctx.history(),
        ctx.args.name,
        ctx.args.company,
        ctx.settings_store(),
        profile_keys(profiles_df),
    )


@commands.add("settings", "value", optional=["setting-key"])
def set_setting(ctx: Invocation) -> bool:
    """Change the value of an existing setting, by default the threshold."""
    return setup.update_setting(
        ctx.settings_store(), ctx.args.setting_key, ctx.args.value
    )


@commands.add("settings", "changes")
def merge_settings(ctx: Invocation) -> None:
    """Apply a change log of insert-if-absent and update statements to the settings."""
    setup.merge_changes(
        ctx.settings_store(), ctx.table("changes", schemas.SETTING_CHANGES_SCHEMA)
    )


@commands.add(
    *_LEDGER_OPTIONS,
    "settings",
    "history",
    "output",
    "company",
    optional=_DAILY_OPTIONS,
)
def detect(ctx: Invocation) -> bool:
    """Run the daily job: detect, append to history, export and queue the alert."""
    run = ctx.run()
    return _report_summary(
        DailyJob(run, ctx.outputs()).detect_and_alert(ctx), as_of=run.as_of
    )


@commands.add(
    *_LEDGER_OPTIONS,
    "profiles",
    "settings",
    "history",
    "output",
    optional=["as-of", "sender"],
)
def detect_profiles(ctx: Invocation) -> bool:
    """Run the daily job for every configured profile."""
    profiles_df = ctx.table("profiles", schemas.PROFILES_SCHEMA)
    as_of = ctx.clock()
    summaries = run_profiles(
        ctx.ledger(), profiles_df, ctx.settings(), as_of, ctx.outputs(), ctx.args.sender
    )
    outcomes = [
        _report_summary(summary, as_of=as_of, profile_id=profile_id)
        for profile_id, summary in summaries.items()
    ]
    return all(outcomes)


@commands.add(
    "url",
    "output",
    "company",
    optional=["table", "jdbc-option", "connections", *_DAILY_OPTIONS],
)
def detect_database(ctx: Invocation) -> bool:
    """Run the daily job on the ledger, settings and history tables of a relational database."""
    args = ctx.args
    run = ctx.run()
    database = Database(ctx.spark, args.url, dict(args.jdbc_option), args.connections)
    tables = TableNames(**dict(args.table))
    return _report_summary(
        detect_in_database(database, tables, run, ctx.output()), as_of=run.as_of
    )


@commands.add(
    *_LEDGER_OPTIONS,
    "history",
    "output",
    "company",
    optional=["as-of", "lookback-days", "threshold"],
)
def detect_leniently(ctx: Invocation) -> None:
    """Run detection, quarantining anomalies that violate the history table's constraints instead of failing."""
    validated_df = quarantine.detect_with_quarantine(
        ctx.ledger(), ctx.run(), ctx.args.threshold, ctx.history(), ctx.output()
    )
    validated_df.groupBy("rejected_for").count().show()


@commands.add(
    *_LEDGER_OPTIONS,
    "history",
    "output",
    "company",
    optional=["as-of", "lookback-days", "threshold"],
)
def detect_unreported(ctx: Invocation) -> None:
    """Report only the anomalies that are not in history and have not been reported before."""
    run = ctx.run()
    reported = ReportedPostings(ctx.output())
    reported.start_from(ctx.history().read())
    anomalies_df = find_anomalies(
        ctx.ledger().transactions(run.since), ctx.args.threshold
    )
    print(f"{reported.report_new(anomalies_df, run.company).count()} new anomalies")


@commands.add(
    *_LEDGER_OPTIONS,
    "output",
    "first-day",
    "last-day",
    optional=["run-time", "lookback-days", "threshold", "redo"],
)
def backfill(ctx: Invocation) -> None:
    """Backfill past daily runs, skipping those already completed."""
    args = ctx.args
    job = Backfill(ctx.output())
    run_times = get_daily_run_times(args.first_day, args.last_day, args.run_time)
    job.replay(ctx.ledger(), run_times, args.threshold, args.lookback_days, args.redo)
    job.summary(run_times).orderBy("run_at").show(len(run_times))


@commands.add("output", optional=["files", "lines", "as-of"])
def ingest(ctx: Invocation) -> None:
    """Ingest ledger export files, or a table of their lines, skipping files already loaded."""
    if bool(ctx.args.files) == bool(ctx.args.lines):
        raise SystemExit("give either --files or --lines")
    landing_zone = LandingZone(ctx.output())
    if ctx.args.files:
        print(
            json.dumps(asdict(landing_zone.ingest_folder(ctx.args.files, ctx.clock())))
        )
    else:
        landing_zone.ingest(ctx.table("lines", schemas.EXTRACT_SCHEMA), ctx.clock())


@commands.add("staged", "history", "output", "name", "company", optional=["as-of"])
def import_history(ctx: Invocation) -> None:
    """Import a named batch from another system into history and quarantine the invalid rows."""
    staged_df = ctx.table("staged", schemas.STAGED_SCHEMA)
    args = ctx.args
    validated_df = quarantine.import_staged(
        staged_df, ctx.history(), ctx.output(), args.name, args.company, ctx.clock()
    )
    validated_df.groupBy("rejected_for").count().show()


@commands.add("history", "output")
def merge_cases(ctx: Invocation) -> None:
    """Merge new history rows into the cases table."""
    CaseStore(ctx.output()).follow(ctx.history().read())


@commands.add(
    "history", optional=["run-dates", "transaction-dates", "account", "output"]
)
def look_up(ctx: Invocation) -> None:
    """Show or write stored anomalies, filtered by run date range, transaction date range or account."""
    args, history = ctx.args, ctx.history()
    if (
        sum(
            option is not None
            for option in (args.run_dates, args.transaction_dates, args.account)
        )
        != 1
    ):
        raise SystemExit("give one of --run-dates, --transaction-dates and --account")
    if args.run_dates:
        anomalies_df = history.by_run_date(*args.run_dates)
    elif args.transaction_dates:
        anomalies_df = history.by_transaction_date(*args.transaction_dates)
    else:
        anomalies_df = history.by_account(args.account)
    _write_or_show(anomalies_df, args.output)


@commands.add("history", "output", optional=["day"])
def archive(ctx: Invocation) -> None:
    """Rewrite history partitioned by run date for fast lookups."""
    Archive(ctx.output()).rewrite(ctx.history().read(), ctx.args.day)


@commands.add(*_LEDGER_OPTIONS, "name")
def create_rollup_view(ctx: Invocation) -> None:
    """Create a persistent rollup view over the postings and accounts catalog tables."""
    tables = (ctx.args.postings, ctx.args.accounts)
    if not all(table.startswith(CATALOG_PREFIX) for table in tables):
        raise SystemExit("a stored view needs catalog tables, given as table:NAME")
    views.store_rollup_view(
        ctx.spark,
        ctx.args.name,
        *(table.removeprefix(CATALOG_PREFIX) for table in tables),
    )


@commands.add("name")
def check_rollup_view(ctx: Invocation) -> None:
    """Show the rollup view's size and latest rows."""
    views.check_rollup_view(ctx.spark, ctx.args.name).show(truncate=False)


@commands.add(*_LEDGER_OPTIONS, "output", optional=["as-of"])
def refresh_rollup(ctx: Invocation) -> None:
    """Merge the postings loaded by the as-of time into the rollup table and expire its old rows."""
    as_of = ctx.clock()
    table = incremental.rollup_table(ctx.output())
    incremental.refresh_rollup(table, ctx.ledger(), Coverage(year_before(as_of), as_of))


@commands.add(*_LEDGER_OPTIONS, "output", optional=["as-of", "lookback-days"])
def refresh_baselines(ctx: Invocation) -> None:
    """Incrementally refresh the stored account baselines up to the as-of time."""
    as_of = ctx.clock()
    table = incremental.baseline_table(ctx.output())
    coverage = Coverage(days_before(as_of, ctx.args.lookback_days), as_of)
    incremental.refresh_baselines(table, ctx.ledger(), coverage)


@commands.add("name", "data", optional=["output"])
def query(ctx: Invocation) -> None:
    """Run a predefined query over a dataset folder, and show or write its result."""
    queries = all_queries()
    if ctx.args.name not in queries:
        raise SystemExit(f"unknown query; choose one of: {', '.join(sorted(queries))}")
    _write_or_show(queries[ctx.args.name](ctx.spark, ctx.args.data), ctx.args.output)
