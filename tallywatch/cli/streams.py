"""Commands that run a streaming job.

Windowed jobs use ``--as-of`` to anchor the window start. Pass the same value on every restart.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallywatch.cli.options import ALERT_OPTIONS, CommandRegistry, Invocation
from tallywatch.config import Coverage, days_before, year_before
from tallywatch.operators.ledger import Catalogue
from tallywatch.schemas import HISTORY_SCHEMA, POSTINGS_SCHEMA
from tallywatch.sources.text_files import stream_lines
from tallywatch.streaming.alerts import AlertDigestStream
from tallywatch.streaming.detection import (
    RunningMeanDetection,
    FrozenBaselineDetection,
    RecurringDetection,
)
from tallywatch.streaming.ingest import IngestStream
from tallywatch.streaming.job import StreamJob, read_parquet_stream
from tallywatch.streaming.totals import (
    DailyTotalsStream,
    RollupStream,
    StatisticsStream,
)

commands = CommandRegistry()
_WINDOWED_OPTIONS = ("inbox", "accounts", "output", "as-of")


def _run_streaming_job(
    ctx: Invocation, job: StreamJob, stream_df: DataFrame | None = None
) -> None:
    """Run ``job`` on ``stream_df`` (default: the postings arriving in the inbox) and wait for it to terminate."""
    stream_df = (
        read_parquet_stream(ctx.spark, ctx.args.inbox, POSTINGS_SCHEMA)
        if stream_df is None
        else stream_df
    )
    job.start(stream_df, ctx.args.every).awaitTermination()


def _get_lookback_start(ctx: Invocation) -> datetime:
    return days_before(ctx.clock(), ctx.args.lookback_days)


@commands.add(
    *("inbox", "accounts", "settings", "history", "output", "company"),
    optional=["lookback-days", "setting-key", *ALERT_OPTIONS, "every"],
)
def stream_detect(ctx: Invocation) -> None:
    """Run the daily job after each micro-batch, over all postings received so far."""
    _run_streaming_job(
        ctx,
        RecurringDetection(
            ctx.output(), ctx.history(), ctx.accounts, ctx.settings, ctx.run
        ),
    )


@commands.add(
    *_WINDOWED_OPTIONS, "postings", optional=["lookback-days", "threshold", "every"]
)
def stream_frozen(ctx: Invocation) -> None:
    """Flag incoming postings against baselines frozen at the as-of time."""
    coverage = Coverage(_get_lookback_start(ctx), ctx.clock())
    _run_streaming_job(
        ctx,
        FrozenBaselineDetection(
            ctx.output(), ctx.ledger(), coverage, ctx.args.threshold
        ),
    )


@commands.add(*_WINDOWED_OPTIONS, optional=["lookback-days", "threshold", "every"])
def stream_arrivals(ctx: Invocation) -> None:
    """Evaluate each incoming posting once, against its account's running mean."""
    _run_streaming_job(
        ctx,
        RunningMeanDetection(
            ctx.output(),
            Catalogue(ctx.accounts()),
            _get_lookback_start(ctx),
            ctx.args.threshold,
        ),
    )


@commands.add(*_WINDOWED_OPTIONS, optional=["lookback-days", "every"])
def stream_statistics(ctx: Invocation) -> None:
    """Keep every account's baseline up to date."""
    _run_streaming_job(
        ctx,
        StatisticsStream(
            ctx.output(), Catalogue(ctx.accounts()), _get_lookback_start(ctx)
        ),
    )


@commands.add(*_WINDOWED_OPTIONS, optional=["every"])
def stream_rollup(ctx: Invocation) -> None:
    """Keep the rollup table up to date."""
    _run_streaming_job(
        ctx,
        RollupStream(ctx.output(), Catalogue(ctx.accounts()), year_before(ctx.clock())),
    )


@commands.add("inbox", "output", optional=["every"])
def stream_day_totals(ctx: Invocation) -> None:
    """Aggregate daily totals per account and store late-arriving postings separately."""
    _run_streaming_job(ctx, DailyTotalsStream(ctx.output()))


@commands.add("files", "output", optional=["every"])
def stream_ingest(ctx: Invocation) -> None:
    """Ingest ledger export files as they arrive."""
    _run_streaming_job(
        ctx, IngestStream(ctx.output()), stream_lines(ctx.spark, ctx.args.files)
    )


@commands.add("history", "output", optional=["every"])
def stream_digests(ctx: Invocation) -> None:
    """Stream the history table and maintain one alert digest per run."""
    _run_streaming_job(
        ctx,
        AlertDigestStream(ctx.output()),
        read_parquet_stream(ctx.spark, ctx.args.history, HISTORY_SCHEMA),
    )
