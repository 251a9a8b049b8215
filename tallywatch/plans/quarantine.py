"""History writes with row-level validation: valid rows are stored and the rest are quarantined with a reason."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallywatch.config import Run
from tallywatch.operators.admission import rejected_for, with_defaults
from tallywatch.operators.detection import find_anomalies, with_run_metadata
from tallywatch.operators.ledger import Ledger
from tallywatch.plans.daily import FINDINGS
from tallywatch.schemas import HISTORY_SCHEMA, LONG, STAGED_SCHEMA, STRING, schema
from tallywatch.sources.exports import as_listing
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History
from tallywatch.sources.tables import BatchTable

CHECKED_FINDINGS_SCHEMA = schema(*FINDINGS, rejected_for=STRING)


def import_staged(
    staged: DataFrame,
    history: History,
    folder: Folder,
    label: str,
    company: str,
    as_of: datetime,
) -> DataFrame:
    """Import another system's rows into history and return each row's outcome. Idempotent per ``label``.

    Valid rows are assigned IDs in ``stage_id`` order. The ID mapping and the quarantine are stored in ``folder``.
    """
    quarantine = BatchTable(
        folder / "quarantine", schema(*STAGED_SCHEMA, rejected_for=STRING)
    )
    id_mapping = BatchTable(folder / "receipts", schema(stage_id=LONG, anomaly_id=LONG))
    staged_with_defaults = with_defaults(
        staged.withColumn("raw", struct("*")), company, as_of
    )
    validated = staged_with_defaults.withColumn("rejected_for", rejected_for())
    is_rejected = col("rejected_for").isNotNull()

    quarantine.append(
        validated.where(is_rejected).select("raw.*", "rejected_for"), label
    )
    if label not in history.batches:
        valid_rows = history.with_ids(
            validated.where(~is_rejected).drop("raw"), ["stage_id"]
        )
        # Overwrite the mapping: IDs recorded by an interrupted attempt may since have been assigned to another run.
        with id_mapping.replacing() as new_mapping:
            new_mapping.append(valid_rows, label)
        history.append(valid_rows, label, as_of)

    return (
        id_mapping.read(label)
        .join(history.batches.read(label), "anomaly_id")
        .unionByName(
            quarantine.read(label).select("stage_id", "rejected_for"),
            allowMissingColumns=True,
        )
        .select("stage_id", "rejected_for", *HISTORY_SCHEMA.names)
    )


def detect_with_quarantine(
    ledger: Ledger, run: Run, threshold: float, history: History, folder: Folder
) -> DataFrame:
    """Detect anomalies, quarantining invalid ones instead of failing. Return all of them with ``rejected_for``."""
    findings = BatchTable(folder / "checked_findings", CHECKED_FINDINGS_SCHEMA)
    anomalies = with_run_metadata(
        find_anomalies(ledger.transactions(run.since), threshold), run, threshold
    )
    findings.append(anomalies.withColumn("rejected_for", rejected_for()), run.label)

    validated = findings.read(run.label)
    is_rejected = col("rejected_for").isNotNull()
    BatchTable(folder / "quarantine", CHECKED_FINDINGS_SCHEMA).append(
        validated.where(is_rejected), run.label
    )
    if not history.has_run(run):
        history.append_run(as_listing(validated.where(~is_rejected)), run)
    return validated
