"""Queries that ingest and validate raw ledger export lines and anomalies from external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywatch.plans.ingest import LandingZone
from tallywatch.plans.quarantine import import_staged
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    CLOCK_SQL,
    HIGHEST_ID_SQL,
    RUN,
    to_decimal_sql,
)
from tallywatch.sources.dataset import Dataset
from tallywatch.sources.folder import Folder


def ledger_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export lines into a typed ledger, quarantine malformed lines, and return each line's status."""
    landing_zone = LandingZone(Folder.scratch(spark))
    landing_zone.ingest(Dataset(spark, data_dir)["ledger_extract"], AS_OF)
    return landing_zone.outcomes()


LEDGER_FILE_INGEST_SQL = r"""
WITH fields AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, '|')] AS f FROM ledger_extract),
judged AS (
    SELECT *, CASE
        WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
        WHEN len(f) <> 5 THEN 'bad_fields'
        WHEN f[1] = 'accountid' THEN 'header'
        WHEN NOT regexp_full_match(f[1], '\d{1,18}') THEN 'bad_account'
        WHEN NOT regexp_full_match(f[3], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
             OR f[3] LIKE '0000%' OR f[3] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMP) IS NULL THEN 'bad_date'
        WHEN NOT regexp_full_match(f[4], '-?\d{1,16}(\.\d\d?)?')
             OR NOT regexp_full_match(f[5], '-?\d{1,16}(\.\d\d?)?') THEN 'bad_amount'
        ELSE 'ok' END AS status
    FROM fields)
SELECT line_id, status, ok[1]::BIGINT AS accountid, ok[2] AS accountnumber, ok[3]::TIMESTAMP AS dtmdate,
       ok[4]::DECIMAL(18,2) AS curdebit, ok[5]::DECIMAL(18,2) AS curcredit
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS ok FROM judged)"""


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import staged rows into history: fill defaults, round values, assign IDs and quarantine invalid rows."""
    dataset = Dataset(spark, data_dir)
    history = example.copy_history(dataset)
    folder = Folder.scratch(spark)
    return import_staged(
        dataset["staged_anomalies"], history, folder, "staged", RUN.company, AS_OF
    )


HISTORY_IMPORT_SQL = f"""
WITH typed AS (
    SELECT stage_id, accountid, accountnumber, account, dtmdate, {to_decimal_sql("amount", 18)} AS amount,
           {to_decimal_sql("avg_amount", 18)} AS avg_amount,
           {to_decimal_sql("pct_diff_from_avg", 10)} AS pct_diff_from_avg,
           {to_decimal_sql("threshold_used", 10)} AS threshold_used,
           coalesce(detection_date, {CLOCK_SQL}) AS detection_date, coalesce(company, '{RUN.company}') AS company
    FROM staged_anomalies),
judged AS (
    SELECT stage_id, CASE
        WHEN accountid IS NULL THEN 'accountid'
        WHEN accountnumber IS NULL OR length(accountnumber) > 50 THEN 'accountnumber'
        WHEN account IS NULL OR length(account) > 255 THEN 'account'
        WHEN dtmdate IS NULL THEN 'dtmdate'
        WHEN amount IS NULL THEN 'amount'
        WHEN avg_amount IS NULL THEN 'avg_amount'
        WHEN pct_diff_from_avg IS NULL THEN 'pct_diff_from_avg'
        WHEN threshold_used IS NULL THEN 'threshold_used'
        WHEN length(company) > 100 THEN 'company' END AS rejected_for
    FROM typed),
admitted AS (
    SELECT {HIGHEST_ID_SQL} + row_number() OVER (ORDER BY stage_id) AS anomaly_id,
           typed.*, {CLOCK_SQL} AS created_at
    FROM typed JOIN judged USING (stage_id) WHERE rejected_for IS NULL)
SELECT * FROM judged LEFT JOIN admitted USING (stage_id)"""
