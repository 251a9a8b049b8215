"""Data quality checks for the ledger and catalogue, and queries that support anomaly review."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import audits, feed, reviews
from tallywatch.operators.detection import find_anomalies
from tallywatch.operators.ledger import POSTING_KEY
from tallywatch.queries import example
from tallywatch.queries.example import (
    AS_OF,
    CLOCK_SQL,
    RUN,
    SINCE_SQL,
    THRESHOLD,
    WITH_LEDGER,
)
from tallywatch.sources.dataset import Dataset


def ledger_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the full ledger with the detection input, totalling the postings and amounts each rule excludes."""
    return audits.summarize_exclusions(example.ledger(spark, data_dir), RUN.since)


LEDGER_EXCLUSIONS_SQL = f"""{WITH_LEDGER},
listings AS (SELECT accountid, count(*) AS copies FROM ledger_accounts GROUP BY accountid)
SELECT CASE WHEN accountid IS NULL THEN 'no_account' WHEN copies IS NULL THEN 'unknown_account'
            WHEN dtmdate IS NULL THEN 'no_date' WHEN dtmdate < {SINCE_SQL} THEN 'too_old'
            WHEN amount = 0 THEN 'net_zero' WHEN amount < 0 THEN 'net_credit' ELSE 'kept' END AS reason,
       count(*) AS postings, sum(coalesce(curdebit, 0))::DECIMAL(28,2) AS debit_total,
       sum(coalesce(curcredit, 0))::DECIMAL(28,2) AS credit_total,
       sum(coalesce(copies, 0))::BIGINT AS joined_rows
FROM postings LEFT JOIN listings USING (accountid) GROUP BY reason"""


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown, unused and duplicate accounts, and text values that would fail a run's history write."""
    return audits.audit_catalogue(example.ledger(spark, data_dir))


CATALOGUE_AUDIT_SQL = """
WITH mentions AS (
    SELECT accountid, true AS listed, description AS text FROM ledger_accounts
    UNION ALL SELECT accountid, false, accountnumber FROM ledger_postings)
SELECT accountid, count(*) FILTER (listed) AS catalogue_rows, count(DISTINCT text) FILTER (listed) AS name_count,
       count(*) FILTER (listed AND (text IS NULL OR length(text) > 255)) AS unfit_names,
       count(*) FILTER (NOT listed) AS postings, count(DISTINCT text) FILTER (NOT listed) AS number_count,
       count(*) FILTER (NOT listed AND (text IS NULL OR length(text) > 50)) AS unfit_numbers,
       CASE WHEN catalogue_rows = 0 THEN 'unknown' WHEN catalogue_rows > 1 THEN 'repeated'
            WHEN postings = 0 THEN 'unused' WHEN unfit_names + unfit_numbers > 0 THEN 'unfit'
            ELSE 'ok' END AS status
FROM mentions WHERE accountid IS NOT NULL GROUP BY accountid"""


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equal debits to one account within 72 hours of each other, which detection does not check for."""
    return audits.find_duplicate_postings(
        example.transactions(spark, data_dir).postings, timedelta(hours=72)
    )


DUPLICATE_POSTINGS_SQL = f"""{WITH_LEDGER},
steps AS (
    SELECT *, dtmdate > lag(dtmdate) OVER (PARTITION BY accountid, amount ORDER BY dtmdate) + INTERVAL 72 HOUR
                  AS breaks
    FROM postings WHERE accountid IS NOT NULL AND amount > 0 AND dtmdate >= {SINCE_SQL}),
chains AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY accountid, amount ORDER BY dtmdate) AS chain FROM steps)
SELECT accountid, amount, min(dtmdate) AS first_at, max(dtmdate) AS last_at, count(*) AS postings,
       (sum(amount) - amount)::DECIMAL(29,2) AS excess_amount
FROM chains GROUP BY accountid, amount, chain HAVING count(*) > 1"""


def dormant_account_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after 90 or more inactive days, for which detection has little or no baseline."""
    return audits.find_reactivated_accounts(
        example.ledger(spark, data_dir), RUN.since, 90
    )


DORMANT_ACCOUNT_POSTINGS_SQL = f"""{WITH_LEDGER},
days AS (
    SELECT accountid, dtmdate::DATE AS posting_day, count(*) AS postings, sum(amount)::DECIMAL(29,2) AS net_amount
    FROM postings GROUP BY ALL)
SELECT later.*, (later.posting_day - earlier.posting_day - 1)::INT AS silent_days
FROM days later ASOF JOIN days earlier
     ON later.accountid = earlier.accountid AND later.posting_day > earlier.posting_day
WHERE silent_days >= 90 AND later.posting_day >= {SINCE_SQL}::DATE"""


def first_digit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's leading digits with Benford's law, to reveal fabricated amounts of normal size."""
    return audits.profile_first_digits(example.transactions(spark, data_dir))


FIRST_DIGIT_PROFILE_SQL = f"""{WITH_LEDGER},
tried AS (
    SELECT date_trunc('month', dtmdate)::DATE AS month_start, unnest(range(1, 10))::INT AS digit,
           ltrim(amount::VARCHAR, '0.')[1]::INT AS own_digit
    FROM transactions)
SELECT month_start, digit, count(*) FILTER (digit = own_digit) AS transactions,
       transactions / count(*) * 100 AS share_pct, share_pct - log10(1 + 1 / digit) * 100 AS excess_pct
FROM tried GROUP BY month_start, digit"""


def reversed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark anomalies reversed by an equal credit within a week, since detection ignores credits."""
    ledger = example.ledger(spark, data_dir)
    anomalies = find_anomalies(ledger.transactions(RUN.since), THRESHOLD)
    credits = ledger.mirrored().transactions(RUN.since).postings
    return audits.with_reversals(
        anomalies.select(*POSTING_KEY, "pct_diff_from_avg"), credits, 7
    )


REVERSED_ANOMALIES_SQL = f"""{WITH_LEDGER}
SELECT accountid, dtmdate, amount, pct_diff_from_avg,
       (SELECT min(p.dtmdate) FROM postings p
        WHERE p.accountid = a.accountid AND p.amount = -a.amount
          AND p.dtmdate BETWEEN a.dtmdate AND a.dtmdate + INTERVAL 7 DAY) AS reversed_at
FROM anomalies a"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample of 200 anomalies, for when there are too many to review."""
    anomalies = example.anomalies(spark, data_dir).select(
        *POSTING_KEY, "pct_diff_from_avg"
    )
    return reviews.draw_monetary_unit_sample(anomalies, 200)


REVIEW_SAMPLE_SQL = f"""{WITH_LEDGER},
laid_out AS (
    SELECT *, sum(amount) OVER (ORDER BY accountid, dtmdate, amount ROWS UNBOUNDED PRECEDING) AS reach,
           sum(amount) OVER () AS total
    FROM anomalies)
SELECT k::INT AS draw_no, accountid, dtmdate, amount, pct_diff_from_avg
FROM generate_series(1, 200) draws(k) JOIN laid_out ON reach * 400 >= total * (2 * k - 1)
QUALIFY reach = min(reach) OVER (PARTITION BY k)"""


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's flagged postings that have no final verdict, earliest detected first."""
    dataset = Dataset(spark, data_dir)
    return reviews.build_review_backlog(
        dataset["anomaly_history"], dataset["anomaly_reviews"], AS_OF.date()
    )


REVIEW_BACKLOG_SQL = f"""
WITH judged AS (
    SELECT *, coalesce(lower(trim(verdict, ' ')) IN ('confirmed', 'dismissed') AND strlen(verdict) = length(verdict),
                       false) AS is_final
    FROM anomaly_history LEFT JOIN anomaly_reviews USING (anomaly_id)),
unsettled AS (
    SELECT company, accountid, dtmdate, amount, max(anomaly_id) AS last_id, min(detection_date) AS first_detected,
           ({CLOCK_SQL}::DATE - first_detected::DATE)::INT AS age_days, count(review_id) AS reviews,
           CASE WHEN reviews = 0 THEN 'unreviewed' WHEN bool_or(is_final) THEN 'reopened' ELSE 'in_review' END AS status
    FROM judged GROUP BY company, accountid, dtmdate, amount
    HAVING NOT last(is_final ORDER BY reviewed_at NULLS FIRST, review_id NULLS FIRST))
SELECT company,
       row_number() OVER (PARTITION BY company ORDER BY age_days DESC, amount DESC, accountid, dtmdate) AS queue_no,
       * EXCLUDE (company)
FROM unsettled"""


def ledger_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loads for each complete day in the run's window, flagging days with zero or unusually low volume."""
    postings = Dataset(spark, data_dir)["ledger_postings"]
    return feed.summarize_daily_arrivals(
        postings, RUN.since.date(), AS_OF.date() - timedelta(days=1)
    )


LEDGER_FEED_MONITOR_SQL = f"""
WITH landed AS (
    SELECT loaded_at::DATE AS day, count(*) AS n, count(DISTINCT accountid) AS ids, max(loaded_at) AS latest
    FROM ledger_postings GROUP BY day),
days AS (
    SELECT load_day, coalesce(n, 0) AS postings, coalesce(ids, 0) AS accounts,
           (SELECT max(l.latest) FROM landed l WHERE l.day <= load_day) AS last_loaded
    FROM (SELECT range::DATE AS load_day FROM range({SINCE_SQL}, {CLOCK_SQL}, INTERVAL 1 DAY))
    LEFT JOIN landed ON day = load_day),
usual AS (
    SELECT load_day, median(coalesce(n, 0))::DOUBLE AS usual_postings
    FROM (SELECT load_day, load_day - unnest([7, 14, 21, 28]) AS day FROM days) LEFT JOIN landed USING (day)
    GROUP BY load_day)
SELECT *, CASE WHEN postings = 0 THEN 'silent' WHEN 2 * postings <= usual_postings THEN 'thin' ELSE 'ok' END AS status
FROM days JOIN usual USING (load_day)"""


def resent_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag export files that duplicate earlier files' lines under a new name, which ingestion would load twice."""
    return feed.find_resent_files(Dataset(spark, data_dir)["ledger_extract"])


RESENT_FILE_AUDIT_SQL = """
WITH files AS (SELECT file_name, min(line_id) AS place FROM ledger_extract GROUP BY file_name),
data AS (
    SELECT file_name, place, min(place) OVER (PARTITION BY line_text) AS origin
    FROM ledger_extract JOIN files USING (file_name)
    WHERE trim(line_text, ' ') <> '' AND trim(split_part(line_text, '|', 1), ' ') <> 'accountid'),
sources AS (
    SELECT d.file_name, f.file_name AS source_file, count(*) AS n
    FROM data d JOIN files f ON f.place = origin WHERE origin < d.place GROUP BY d.file_name, f.file_name, origin
    QUALIFY row_number() OVER (PARTITION BY d.file_name ORDER BY count(*) DESC, origin) = 1)
SELECT file_name, count(origin) AS data_lines, count(*) FILTER (origin < data.place) AS resent_lines, source_file,
       coalesce(n, 0) AS source_lines,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN resent_lines = data_lines THEN 'resent'
            WHEN resent_lines > 0 THEN 'overlap' ELSE 'new' END AS status
FROM files LEFT JOIN data USING (file_name) LEFT JOIN sources USING (file_name) GROUP BY file_name, source_file, n"""
