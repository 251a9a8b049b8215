"""Backfill past daily runs, each using the ledger as of its run time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallywatch.config import DEFAULT_LOOKBACK_DAYS, Coverage, days_before
from tallywatch.functions.amounts import zero_if_null
from tallywatch.operators.ledger import Ledger
from tallywatch.operators.scenarios import Scenarios
from tallywatch.schemas import ANOMALIES_SCHEMA, LONG, STRING, TIMESTAMP, schema
from tallywatch.sources.dataset import create_small_df
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable

# Maximum number of runs that share two ledger scans. Also limits the work lost if the job is interrupted.
RUNS_PER_PASS = 32


def get_daily_run_times(
    first_day: date, last_day: date, run_time: time
) -> list[datetime]:
    """Return one run timestamp per day from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the last day {last_day} lies before the first day {first_day}"
        )
    first_run_at = datetime.combine(first_day, run_time)
    return [
        first_run_at + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def _label(clock: datetime) -> str:
    return clock.date().isoformat()


def _build_run_parameters(
    clock: datetime, threshold: float, lookback_days: int
) -> dict[str, str | float]:
    return {
        "run_at": str(clock),
        "threshold": float(threshold),
        "lookback_days": lookback_days,
    }


@dataclass(frozen=True)
class Backfill:
    """A backfill output folder that stores each run's anomalies in a ``run_date=<day>`` partition."""

    folder: Folder

    @property
    def runs(self) -> BatchTable:
        """The table of completed runs. A run without anomalies has an empty partition."""
        return BatchTable(self.folder, ANOMALIES_SCHEMA, "run_date")

    def replay(
        self,
        ledger: Ledger,
        run_times: Sequence[datetime],
        threshold: float,
        lookback_days: int = DEFAULT_LOOKBACK_DAYS,
        redo: bool = False,
    ) -> list[datetime]:
        """Compute the pending runs, or all runs if ``redo`` is set, and return their timestamps.

        Unless ``redo`` is set, raise ``ValueError`` if a day was already completed with a different
        run time, threshold or lookback.
        """
        completed_dates = set() if redo else set(self.runs.labels())
        for run_at in run_times:
            params = _build_run_parameters(run_at, threshold, lookback_days)
            if (
                _label(run_at) in completed_dates
                and not params.items()
                <= self.runs.batch(_label(run_at)).read_note().items()
            ):
                raise ValueError(
                    f"{_label(run_at)} was finished with other parameters; redo it or use another folder"
                )
        pending = [
            run_at for run_at in run_times if _label(run_at) not in completed_dates
        ]
        for start in range(0, len(pending), RUNS_PER_PASS):
            self._replay_together(
                ledger, pending[start : start + RUNS_PER_PASS], threshold, lookback_days
            )
        return pending

    def _replay_together(
        self,
        ledger: Ledger,
        run_times: Sequence[datetime],
        threshold: float,
        lookback_days: int,
    ) -> None:
        coverages = [
            Coverage(days_before(run_at, lookback_days), run_at) for run_at in run_times
        ]
        scenarios = Scenarios.of(ledger, coverages).checkpointed()
        run_date = lit([_label(run_at) for run_at in run_times])[col("scenario")]
        anomalies_df = scenarios.anomalies([threshold] * len(run_times)).withColumn(
            "run_date", run_date
        )
        with self.runs.replacing() as staged:
            staged.write_partitioned(anomalies_df)
            for run_at, txn_count in zip(run_times, scenarios.transaction_counts):
                metadata = {
                    **_build_run_parameters(run_at, threshold, lookback_days),
                    "transactions": txn_count,
                }
                staged.batch(_label(run_at)).write_note(metadata)

    def summary(self, run_times: Sequence[datetime]) -> DataFrame:
        """Summarize each completed run in ``run_times``.

        Each row holds the run's transaction, anomaly and flagged account counts and its total anomaly amount.
        """
        run_dates = sorted(set(map(_label, run_times)) & set(self.runs.labels()))
        metadata = [
            {"run_date": run_date, **self.runs.batch(run_date).read_note()}
            for run_date in run_dates
        ]
        runs_df = create_small_df(
            self.folder.spark,
            metadata,
            schema(run_date=STRING, run_at=STRING, transactions=LONG),
        )
        metrics = {
            "anomalies": count("*"),
            "flagged_accounts": count_distinct("accountid"),
            "total_amount": F.sum("amount"),
        }
        metrics_df = (
            self.runs.read_labelled(run_dates)
            .groupBy("run_date")
            .agg(*metrics.values())
        )
        return runs_df.join(
            metrics_df.toDF("run_date", *metrics), "run_date", "left"
        ).select(
            col("run_at").cast(TIMESTAMP),
            "transactions",
            *(zero_if_null(name).alias(name) for name in metrics),
        )
