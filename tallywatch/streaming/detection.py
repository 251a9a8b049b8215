"""Streaming anomaly detection that scores postings against a recomputed, frozen or running mean."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallywatch.config import Coverage, Run
from tallywatch.functions.amounts import mean_from_sum
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.detection import meets_threshold, with_deviation
from tallywatch.operators.ledger import POSTING_KEY, Catalogue, Ledger, partial_totals
from tallywatch.operators.ordering import as_of
from tallywatch.plans.daily import DailyJob, Outputs, RunHistory
from tallywatch.plans.incremental import baseline_table
from tallywatch.schemas import (
    LONG,
    NET,
    POSTINGS_SCHEMA,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema,
)
from tallywatch.session import checkpoint
from tallywatch.sources.dataset import PARQUET_ROW_INDEX
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable
from tallywatch.streaming.job import StreamJob

FROZEN_FINDINGS_SCHEMA = schema(
    accountid=LONG,
    accountnumber=STRING,
    account=STRING,
    dtmdate=TIMESTAMP,
    amount=NET,
    loaded_at=TIMESTAMP,
    avg_amount=DOUBLE,
    pct_diff_from_avg=DOUBLE,
    reason=STRING,
)
ARRIVAL_FINDINGS_SCHEMA = schema(
    accountid=LONG,
    dtmdate=TIMESTAMP,
    amount=NET,
    loaded_at=TIMESTAMP,
    count_transactions=LONG,
    avg_amount=DOUBLE,
    pct_diff_from_avg=DOUBLE,
)


class RecurringDetection(StreamJob):
    """Appends each micro-batch to the ledger, then runs the daily job over all postings received.

    A new posting changes its account's mean and can flag or unflag older postings, so the whole window is
    rescored. ``read_accounts``, ``read_settings`` and ``next_run`` are called again for each micro-batch.
    """

    def __init__(
        self,
        folder: Folder,
        history: RunHistory,
        read_accounts: Callable[[], DataFrame],
        read_settings: Callable[[], DataFrame],
        next_run: Callable[[], Run],
    ) -> None:
        super().__init__(folder)
        self.accounts = read_accounts
        self.settings = read_settings
        self.next_run = next_run
        self.landed = BatchTable(folder / "ledger", POSTINGS_SCHEMA)
        self.outputs = Outputs(history, folder)

    def ledger(self) -> Ledger:
        """Return a ledger of all postings received so far."""
        return replace(
            Ledger.of(self.landed.read(), self.accounts()),
            index_column=PARQUET_ROW_INDEX,
        )

    def take(self, batch_df: DataFrame, label: str) -> None:
        run = self.next_run()
        # Store the run timestamp with the batch so that a replay completes the same run.
        self.landed.append(batch_df, label, {"as_of": run.as_of.isoformat()})
        run_timestamp = datetime.fromisoformat(
            self.landed.batch(label).read_note()["as_of"]
        )
        DailyJob(
            replace(run, as_of=run_timestamp, tag=label), self.outputs
        ).detect_and_alert(self)


class FrozenBaselineDetection(StreamJob):
    """Scores postings loaded after a batch run against that run's account means."""

    def __init__(
        self, folder: Folder, ledger: Ledger, frozen: Coverage, threshold: float
    ) -> None:
        if frozen.loaded_through is None:
            raise ValueError(
                "frozen baselines need the time up to which postings had landed"
            )
        super().__init__(folder)
        self.ledger = ledger
        self.frozen = frozen
        self.threshold = threshold
        self.findings = BatchTable(folder / "findings", FROZEN_FINDINGS_SCHEMA)
        self.baselines = BatchTable(
            folder / "baselines", schema(accountid=LONG, avg_amount=DOUBLE)
        )
        self._label = (
            f"{frozen.since:%Y%m%dT%H%M%S}-{frozen.loaded_through:%Y%m%dT%H%M%S}"
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Write the baselines if they do not already exist, then start the streaming query."""
        transactions = self.ledger.transactions(
            self.frozen.since, self.frozen.loaded_through
        )
        self.baselines.append(transactions.means(), self._label)
        return super().start(stream_df, every)

    def take(self, batch_df: DataFrame, label: str) -> None:
        new_postings_df = batch_df.where(
            col("loaded_at") > timestamp_literal(self.frozen.loaded_through)
        )
        transactions = Ledger.of(new_postings_df, self.ledger.catalogue).transactions(
            self.frozen.since
        )
        scored_df = with_deviation(
            transactions.rows(self.baselines.read(self._label), "left")
        )
        reason = when(col("avg_amount").isNull(), "no_baseline").when(
            meets_threshold(self.threshold), "above_mean"
        )
        self.findings.append(
            scored_df.withColumn("reason", reason).where(reason.isNotNull()), label
        )


class RunningMeanDetection(StreamJob):
    """Scores each posting once, against its account's running mean up to and including its own ``loaded_at``.

    Postings must arrive in ``loaded_at`` order, with ties in the same micro-batch. Running totals are stored in a
    table because per-key streaming state would route all of a skewed account's postings through a single task.
    """

    def __init__(
        self, folder: Folder, catalogue: Catalogue, since: datetime, threshold: float
    ) -> None:
        super().__init__(folder)
        self.catalogue = catalogue
        self.since = since
        self.threshold = threshold
        self.findings = BatchTable(folder / "findings", ARRIVAL_FINDINGS_SCHEMA)
        self.totals = baseline_table(folder / "totals")

    def take(self, batch_df: DataFrame, label: str) -> None:
        transactions = Ledger.of(batch_df, self.catalogue).transactions(self.since)
        batch_totals_df = checkpoint(transactions.totals())
        if batch_totals_df.isEmpty():
            return
        # Write findings first, because they depend on the totals from before this micro-batch.
        if label not in self.findings:
            self.findings.append(
                self._judge(transactions, self.totals.read(matching=batch_totals_df)),
                label,
            )
        self.totals.upsert(
            self.totals.combined(batch_totals_df, self.totals.sums()), label
        )

    def _judge(self, transactions: Ledger, prior_totals_df: DataFrame) -> DataFrame:
        postings_df = checkpoint(transactions.rows().select(*POSTING_KEY, "loaded_at"))
        increments_df = postings_df.groupBy("accountid", "loaded_at").agg(
            *partial_totals()
        )
        # Prior totals have a null loaded_at, so they sort first.
        events_df = increments_df.unionByName(prior_totals_df, allowMissingColumns=True)
        aggregates = {"count_transactions": F.sum, "total_amount": F.sum}
        running_df = as_of(
            postings_df, events_df, ["accountid"], "loaded_at", aggregates
        )
        return with_deviation(
            running_df.withColumn("avg_amount", mean_from_sum())
        ).where(meets_threshold(self.threshold))
