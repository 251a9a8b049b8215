"""The daily job for multiple configuration profiles, sharing a single scoring pass over the ledger."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallywatch.config import DEFAULT_LOOKBACK_DAYS, DEFAULT_SENDER, Coverage, Run
from tallywatch.operators.admission import is_invalid_for_history
from tallywatch.operators.detection import with_run_metadata
from tallywatch.operators.ledger import Ledger
from tallywatch.operators.scenarios import Scenarios
from tallywatch.operators.settings import profile_keys, resolve_thresholds
from tallywatch.plans.daily import (
    DailyJob,
    Outputs,
    RunSummary,
    check_findings,
    log_outcome,
)
from tallywatch.schemas import ANOMALIES_SCHEMA
from tallywatch.sources.folder import Folder
from tallywatch.sources.tables import BatchTable

log = logging.getLogger(__name__)

# History allows only one writer at a time, but alerts are independent and run concurrently with the writes.
_MAX_CONCURRENT_ALERTS = 4


def _resolve_profiles(profiles: DataFrame, settings: DataFrame) -> list[Row]:
    """Apply defaults, resolve thresholds and collect the profiles, which are a small configuration table."""
    thresholds = resolve_thresholds(settings, profile_keys(profiles))
    return (
        profiles.fillna(
            {"lookback_days": DEFAULT_LOOKBACK_DAYS, "alerts_enabled": True}
        )
        .withColumn(
            "malformed", (col("lookback_days") < 0) | is_invalid_for_history("company")
        )
        .join(thresholds, col("setting_key") == col("settingkey"), "left")
        .collect()
    )


def _build_run(profile: Row, as_of: datetime, sender: str) -> Run:
    return Run(
        company=profile.company,
        as_of=as_of,
        lookback_days=profile.lookback_days,
        setting_key=profile.setting_key,
        alerts_enabled=profile.alerts_enabled,
        sender=sender,
        recipients=tuple(
            address for address in profile.recipients or () if address is not None
        ),
        tag=f"profile {profile.profile_id}",
    )


def _build_skipped_summary(status: str, cause: str) -> RunSummary:
    return RunSummary(status, transactions=None, anomalies=None, cause=cause)


def run_profiles(
    ledger: Ledger,
    profiles: DataFrame,
    settings: DataFrame,
    as_of: datetime,
    outputs: Outputs,
    sender: str = DEFAULT_SENDER,
) -> dict[int, RunSummary]:
    """Run every profile in ``profile_id`` order. A failure in one profile does not affect the others."""
    summaries: dict[int, RunSummary] = {}
    valid_profiles: list[Row] = []
    for profile in sorted(
        _resolve_profiles(profiles, settings), key=lambda row: row.profile_id
    ):
        if profile.malformed:
            summaries[profile.profile_id] = _build_skipped_summary(
                "bad_profile", "negative lookback or unfit company"
            )
        elif profile.threshold is None:
            cause = f"setting {profile.setting_key!r} gives no threshold: {profile.status or 'missing'}"
            summaries[profile.profile_id] = _build_skipped_summary(
                "bad_threshold", cause
            )
        else:
            valid_profiles.append(profile)
    if not valid_profiles:
        return summaries

    runs = [_build_run(profile, as_of, sender) for profile in valid_profiles]
    scenarios = Scenarios.of(
        ledger, [Coverage(run.since) for run in runs]
    ).checkpointed()
    alert_futures = {}
    inherit_job_group = inheritable_thread_target(profiles.sparkSession)
    with Folder.temporary(profiles.sparkSession) as temp_folder, ThreadPoolExecutor(
        _MAX_CONCURRENT_ALERTS
    ) as pool:
        anomalies_table = BatchTable(temp_folder, ANOMALIES_SCHEMA, "scenario")
        anomalies_table.write_partitioned(
            scenarios.anomalies([profile.threshold for profile in valid_profiles])
        )

        def load_and_check_anomalies(index: int) -> tuple[DataFrame, RunSummary]:
            threshold = valid_profiles[index].threshold
            anomalies = with_run_metadata(
                anomalies_table.read(str(index)), runs[index], threshold
            )
            return anomalies, check_findings(
                anomalies, threshold, scenarios.transaction_counts[index]
            )

        for index, profile in enumerate(valid_profiles):
            job = DailyJob(runs[index], outputs)
            summary = _save_run_isolated(job, partial(load_and_check_anomalies, index))
            alert_futures[profile.profile_id] = pool.submit(
                inherit_job_group(job.finish), summary
            )
    summaries.update(
        (profile_id, future.result()) for profile_id, future in alert_futures.items()
    )
    return dict(sorted(summaries.items()))


def _save_run_isolated(
    job: DailyJob, get_findings: Callable[[], tuple[DataFrame, RunSummary]]
) -> RunSummary:
    """Save one profile's run, returning a failed summary on any exception so the other profiles can continue."""
    try:
        summary = job.save(get_findings)
    except Exception as error:
        log.exception("run %s failed", job.run.label)
        return _build_skipped_summary(
            "failed", f"the run could not be stored: {type(error).__name__}"
        )
    log_outcome(job.run, summary)
    return summary
