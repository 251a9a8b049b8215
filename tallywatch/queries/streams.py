"""Queries that replay dataset tables through the streaming jobs, restarting after each micro-batch."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.config import DEFAULT_LOOKBACK_DAYS, Coverage, days_before, year_before
from tallywatch.functions.times import timestamp_literal, to_whole_seconds
from tallywatch.operators.admission import SUPPLIED_COLUMNS
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    LAST_MONTH,
    MEAN_SQL,
    NET_SQL,
    RUN,
    THRESHOLD,
    TRANSACTION_SQL,
    WITH_LEDGER,
    to_double_sql,
    percent_above_sql,
)
from tallywatch.queries.loading import LEDGER_FILE_INGEST_SQL
from tallywatch.queries.rollups import ROLLUP_VIEW_SQL
from tallywatch.queries.runs import DATABASE_DETECTION_SQL
from tallywatch.schemas import POSTINGS_SCHEMA
from tallywatch.sources.dataset import Dataset
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History
from tallywatch.streaming.alerts import AlertDigestStream
from tallywatch.streaming.detection import (
    RunningMeanDetection,
    FrozenBaselineDetection,
    RecurringDetection,
)
from tallywatch.streaming.ingest import IngestStream
from tallywatch.streaming.replay import MicroBatchReplay
from tallywatch.streaming.totals import (
    DailyTotalsStream,
    RollupStream,
    StatisticsStream,
)


def _replay_by_load_time(postings_df: DataFrame) -> MicroBatchReplay:
    folder = Folder.scratch(postings_df.sparkSession)
    return MicroBatchReplay(
        postings_df.select(*POSTINGS_SCHEMA.names),
        to_whole_seconds("loaded_at"),
        folder,
    )


def recurring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full lookback window after each daily micro-batch and return the last run's history rows."""
    dataset = Dataset(spark, data_dir)
    history = History(Folder.scratch(spark))
    replay = _replay_by_load_time(dataset["ledger_postings"])
    job = RecurringDetection(
        Folder.scratch(spark),
        history,
        read_accounts=lambda: dataset["ledger_accounts"],
        read_settings=lambda: dataset["app_settings"],
        next_run=lambda: replace(
            RUN, as_of=AS_OF - timedelta(days=replay.remaining()), alerts_enabled=False
        ),
    )
    replay.through(job)
    return (
        history.read()
        .where(col("detection_date") == timestamp_literal(AS_OF))
        .select(*SUPPLIED_COLUMNS)
    )


RECURRING_DETECTION_SQL = DATABASE_DETECTION_SQL


def stream_ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rollup table from a stream of postings."""
    ledger = example.ledger(spark, data_dir)
    job = RollupStream(Folder.scratch(spark), ledger.catalogue, year_before(AS_OF))
    _replay_by_load_time(ledger.postings).through(job)
    return job.rollup.read()


STREAM_LEDGER_ROLLUP_SQL = ROLLUP_VIEW_SQL


def stream_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's baseline from a stream without rereading earlier postings."""
    ledger = example.ledger(spark, data_dir)
    job = StatisticsStream(Folder.scratch(spark), ledger.catalogue, RUN.since)
    _replay_by_load_time(ledger.postings).through(job)
    return job.statistics.read()


STREAM_ACCOUNT_STATS_SQL = f"""{WITH_LEDGER}
SELECT * FROM statistics
JOIN (SELECT accountid, max(loaded_at) AS last_loaded FROM transactions GROUP BY accountid) USING (accountid)"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per account from a stream, aggregating postings over seven days late separately."""
    job = DailyTotalsStream(Folder.scratch(spark), open_days=7)
    _replay_by_load_time(Dataset(spark, data_dir)["ledger_postings"]).through(job)
    return job.totals.read()


STREAM_DAILY_TOTALS_SQL = f"""{WITH_LEDGER}
SELECT accountid, dtmdate::DATE AS posting_day, count(*) FILTER (NOT late) AS postings,
       coalesce(sum(amount) FILTER (NOT late), 0)::DECIMAL(29,2) AS net_amount,
       count(*) FILTER (late) AS late_postings,
       coalesce(sum(amount) FILTER (late), 0)::DECIMAL(29,2) AS late_amount
FROM (SELECT *, loaded_at::DATE - dtmdate::DATE > 7 AS late FROM postings)
WHERE accountid IS NOT NULL AND dtmdate IS NOT NULL GROUP BY accountid, posting_day"""


def stream_frozen_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in incoming postings using static baselines from last month's batch run."""
    ledger = example.ledger(spark, data_dir)
    baseline_coverage = Coverage(
        days_before(LAST_MONTH, DEFAULT_LOOKBACK_DAYS), LAST_MONTH
    )
    job = FrozenBaselineDetection(
        Folder.scratch(spark), ledger, baseline_coverage, THRESHOLD
    )
    _replay_by_load_time(
        ledger.postings.where(col("loaded_at") > timestamp_literal(LAST_MONTH))
    ).through(job)
    return job.findings.read()


STREAM_FROZEN_BASELINE_ANOMALIES_SQL = f"""{WITH_LEDGER},
considered AS (FROM debits WHERE dtmdate >= TIMESTAMP '{LAST_MONTH}' - INTERVAL 365 DAY),
frozen AS (
    SELECT accountid, {MEAN_SQL} AS avg_amount
    FROM considered WHERE loaded_at <= TIMESTAMP '{LAST_MONTH}' GROUP BY accountid)
SELECT {TRANSACTION_SQL}, loaded_at, avg_amount,
       {percent_above_sql("amount", "avg_amount")} AS pct_diff_from_avg,
       if(avg_amount IS NULL, 'no_baseline', 'above_mean') AS reason
FROM considered LEFT JOIN frozen USING (accountid)
WHERE loaded_at > TIMESTAMP '{LAST_MONTH}' AND (avg_amount IS NULL OR pct_diff_from_avg >= {THRESHOLD})"""


def stream_arrival_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each posting once, on arrival, against its account's running mean and return the anomalies."""
    ledger = example.ledger(spark, data_dir)
    job = RunningMeanDetection(
        Folder.scratch(spark), ledger.catalogue, RUN.since, THRESHOLD
    )
    _replay_by_load_time(ledger.postings).through(job)
    return job.findings.read()


STREAM_ARRIVAL_ANOMALIES_SQL = f"""{WITH_LEDGER},
arrivals AS (
    SELECT accountid, dtmdate, amount, loaded_at, count(*) OVER so_far AS count_transactions,
           {to_double_sql("sum(amount) OVER so_far")} / count(*) OVER so_far AS avg_amount
    FROM transactions WINDOW so_far AS (PARTITION BY accountid ORDER BY loaded_at))
SELECT *, {percent_above_sql("amount", "avg_amount")} AS pct_diff_from_avg
FROM arrivals WHERE pct_diff_from_avg >= {THRESHOLD}"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of export lines, quarantine malformed lines, and return control totals per file."""
    job = IngestStream(Folder.scratch(spark), clock=lambda: AS_OF)
    MicroBatchReplay(
        Dataset(spark, data_dir)["ledger_extract"],
        col("line_id"),
        Folder.scratch(spark),
    ).through(job)
    return job.control_totals.read()


STREAM_FILE_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status <> 'ok') AS refused,
       sum({NET_SQL})::DECIMAL(29,2) AS net_total
FROM ({LEDGER_FILE_INGEST_SQL}) JOIN ledger_extract USING (line_id) GROUP BY file_name"""


def stream_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume anomaly history as a stream and maintain exactly one alert digest per stored run."""
    job = AlertDigestStream(Folder.scratch(spark))
    history_df = Dataset(spark, data_dir)["anomaly_history"]
    MicroBatchReplay(history_df, col("anomaly_id"), Folder.scratch(spark)).through(job)
    return job.outbox.read()


STREAM_HISTORY_ALERTS_SQL = """
SELECT company, detection_date, count(*) AS anomalies, sum(amount)::DECIMAL(28,2) AS total_amount,
       sum(pct_diff_from_avg)::DOUBLE / count(*) AS mean_pct_diff,
       first(anomaly_id ORDER BY pct_diff_from_avg DESC, anomaly_id) AS worst_id,
       greatest(count(*) - 50, 0) AS more_anomalies,
       strftime(detection_date, 'anomalies_%Y%m%d_%H%M%S.csv') AS export_name
FROM anomaly_history GROUP BY company, detection_date"""
