"""Deduplication of flagged postings, which every run writes to history again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType

from tallywatch.operators.history import CASE_KEY, case_aggregates, cases
from tallywatch.operators.joins import lookup_join, salted_join
from tallywatch.operators.ledger import POSTING_KEY, ROW_INDEX
from tallywatch.schemas import (
    ANOMALIES_SCHEMA,
    HISTORY_SCHEMA,
    LONG,
    NET,
    PERCENT,
    STRING,
    TIMESTAMP,
    schema,
    select_fields,
)
from tallywatch.session import checkpoint
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable, KeyedTable, ingest_exactly_once

CASES_SCHEMA = schema(
    *select_fields(HISTORY_SCHEMA, CASE_KEY),
    detected=ArrayType(TIMESTAMP),
    last_detected=TIMESTAMP,
    stored_rows=LONG,
    latest_id=LONG,
    account=STRING,
    pct_diff_from_avg=PERCENT,
)
REPORTED_POSTINGS_SCHEMA = schema(
    company=STRING, accountid=LONG, dtmdate=TIMESTAMP, amount=NET
)

_HISTORY_PREFIX = "history."


@dataclass(frozen=True)
class CaseStore:
    """Stores one case per company and flagged posting, organized by posting date, and tracks merged row ids."""

    folder: Folder

    @property
    def _cases(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "cases", CASES_SCHEMA, CASE_KEY, dated_by="dtmdate"
        )

    @property
    def _merged(self) -> BatchTable:
        return BatchTable(
            self.folder / "merged", select_fields(HISTORY_SCHEMA, ["anomaly_id"])
        )

    def merge(self, history: DataFrame) -> None:
        """Upsert history rows, regardless of batching or order. Previously merged rows are skipped."""

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            self._cases.merge(cases(batch_df), case_aggregates(), label)

        min_id, max_id = history.agg(F.min("anomaly_id"), F.max("anomaly_id")).first()
        ingest_exactly_once(
            history,
            self._merged,
            upsert_batch,
            among=col("anomaly_id").between(lit(min_id), lit(max_id)),
        )

    def follow(self, history: DataFrame) -> None:
        """Incrementally merge the full history. Ids increase, so only rows above the last merge's highest id are read."""
        for latest_label in self._merged.labels()[-1:]:
            (high_watermark,) = (
                self._merged.read(latest_label).agg(F.max("anomaly_id")).first()
            )
            history = history.where(col("anomaly_id") > high_watermark)
        self.merge(history)

    def read(self) -> DataFrame:
        """Return all cases; ``is_current`` marks those detected in their company's latest run."""
        cases_df = self._cases.read()
        latest_runs = checkpoint(
            cases_df.groupBy("company").agg(F.max("last_detected").alias("latest_run"))
        )
        return lookup_join(
            cases_df, latest_runs, ["company"], spread=POSTING_KEY
        ).select(
            *CASE_KEY,
            array_min("detected").alias("first_detected"),
            "last_detected",
            array_size("detected").cast(LONG).alias("runs"),
            "stored_rows",
            "latest_id",
            "account",
            "pct_diff_from_avg",
            (col("last_detected") == col("latest_run")).alias("is_current"),
        )


@dataclass(frozen=True)
class ReportedPostings:
    """Tracks reported postings and stores each delivered batch of new anomalies."""

    folder: Folder

    @property
    def postings(self) -> BatchTable:
        """One row per company and reported posting."""
        return BatchTable(self.folder / "postings", REPORTED_POSTINGS_SCHEMA)

    @property
    def deliveries(self) -> BatchTable:
        """The anomalies returned by each call to :meth:`report_new`."""
        return BatchTable(self.folder / "deliveries", ANOMALIES_SCHEMA)

    def start_from(self, history: DataFrame) -> None:
        """Mark all postings in ``history`` as reported. Ids increase, so each call reads only new rows."""
        labels = [
            label
            for label in self.postings.labels()
            if label.startswith(_HISTORY_PREFIX)
        ]
        if high_watermarks := [
            int(label.removeprefix(_HISTORY_PREFIX)) for label in labels
        ]:
            history = history.where(col("anomaly_id") > max(high_watermarks))
        (max_id,) = history.agg(F.max("anomaly_id")).first()
        if max_id is not None:
            self.postings.append(
                history.select(*CASE_KEY).distinct(), f"{_HISTORY_PREFIX}{max_id}"
            )

    def report_new(self, anomalies: DataFrame, company: str) -> DataFrame:
        """Return the anomalies not yet reported for ``company`` and mark them as reported.

        Anomalies are written before their postings are marked, so a failure between the writes cannot lose any.
        """
        reported_postings = (
            self.postings.read().where(col("company") == company).drop("company")
        )
        label = self.deliveries.next_label()
        indexed_df = checkpoint(
            anomalies.withColumn(ROW_INDEX, monotonically_increasing_id())
        )
        self.deliveries.append(
            salted_join(
                indexed_df,
                reported_postings,
                POSTING_KEY,
                "left_anti",
                spread=[ROW_INDEX],
            ),
            label,
        )
        new_anomalies = self.deliveries.read(label)
        if not new_anomalies.isEmpty():
            self.postings.append(
                new_anomalies.select(
                    lit(company).alias("company"), *POSTING_KEY
                ).distinct(),
                label,
            )
        return new_anomalies
