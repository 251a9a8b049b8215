"""Queries over the anomaly history, a log in which each run records every finding that still applies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from tallywatch.functions.amounts import mean_from_sum, zero_if_null
from tallywatch.functions.text import export_name
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.joins import lookup_join, salted_join
from tallywatch.operators.ledger import POSTING_KEY, Ledger
from tallywatch.operators.ordering import get_top_n_rows
from tallywatch.operators.report import count_overflow
from tallywatch.schemas import MONEY_TOTAL

RUN_KEY = ("company", "detection_date")
CASE_KEY = ("company", *POSTING_KEY)


def latest(history: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` stored anomalies, ordered by latest run, then largest deviation."""
    return get_top_n_rows(
        history,
        limit,
        descending=["detection_date", "pct_diff_from_avg"],
        ascending=["anomaly_id"],
    )


def build_run_digests(history: DataFrame) -> DataFrame:
    """Build one alert digest per run. ``history`` may be a streaming DataFrame."""
    top_anomaly = F.min(struct(-col("pct_diff_from_avg"), "anomaly_id"))
    return history.groupBy(*RUN_KEY).agg(
        count("*").alias("anomalies"),
        F.sum("amount").alias("total_amount"),
        mean_from_sum(F.sum("pct_diff_from_avg"), count("*")).alias("mean_pct_diff"),
        top_anomaly["anomaly_id"].alias("worst_id"),
        count_overflow(count("*")).alias("more_anomalies"),
        export_name(col("detection_date")).alias("export_name"),
    )


def compute_run_trend(history: DataFrame) -> DataFrame:
    """Return each run's totals, the company's previous run, and the number of findings added and removed since.

    A lag gives the run in which each finding was last seen, which avoids a self-join. Both windows
    have at most one row per run in each partition.
    """
    case_window = Window.partitionBy(*CASE_KEY).orderBy("detection_date")
    company_window = Window.partitionBy("company").orderBy("detection_date")
    latest_cohort = col("freshest")
    retained_count = when(
        latest_cohort.last_seen == col("previous_run"), latest_cohort.findings
    ).otherwise(0)
    return (
        history.groupBy(*CASE_KEY, "detection_date")
        .agg(count("*").alias("rows"), F.sum("amount").alias("money"))
        .withColumn("last_seen", lag("detection_date").over(case_window))
        .groupBy(*RUN_KEY, "last_seen")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("money").alias("money"),
            count("*").alias("findings"),
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum("money").cast(MONEY_TOTAL).alias("total_amount"),
            F.sum("findings").alias("findings"),
            F.max(struct("last_seen", "findings")).alias("freshest"),
        )
        .withColumn("previous_run", lag("detection_date").over(company_window))
        .withColumn("gained", col("findings") - retained_count)
        .withColumn("lost", lag("findings", 1, 0).over(company_window) - retained_count)
        .drop("freshest")
    )


def case_aggregates() -> list[Column]:
    """Return order-independent aggregates that merge cases built from disjoint sets of history rows.

    Each case tracks the distinct runs that detected it, so a run split across batches is counted once.
    """
    latest_record = F.max(
        struct("last_detected", "latest_id", "account", "pct_diff_from_avg")
    )
    return [
        sort_array(array_distinct(flatten(collect_list("detected")))).alias("detected"),
        F.max("last_detected").alias("last_detected"),
        F.sum("stored_rows").alias("stored_rows"),
        *(
            latest_record[name].alias(name)
            for name in ("latest_id", "account", "pct_diff_from_avg")
        ),
    ]


def cases(history: DataFrame) -> DataFrame:
    """Aggregate history rows into one case per company and flagged posting."""
    latest_record = F.max(
        struct(col("anomaly_id").alias("latest_id"), "account", "pct_diff_from_avg")
    )
    return (
        history.groupBy(*CASE_KEY, col("detection_date").alias("last_detected"))
        .agg(count("*").alias("stored_rows"), latest_record.alias("newest"))
        .select("*", "newest.*", array("last_detected").alias("detected"))
        .groupBy(*CASE_KEY)
        .agg(*case_aggregates())
    )


def compute_daily_totals(history: DataFrame) -> DataFrame:
    """Compute control totals of history rows per ``run_date``."""
    return history.groupBy("run_date").agg(
        count_distinct(*RUN_KEY).alias("runs"),
        count("*").alias("stored_rows"),
        count_distinct("accountid").alias("accounts"),
        F.min("anomaly_id").alias("first_id"),
        F.max("anomaly_id").alias("last_id"),
        F.sum("amount").alias("total_amount"),
    )


def reconcile(history: DataFrame, ledger: Ledger) -> DataFrame:
    """Check each stored anomaly's posting, account and account name against the current ledger and catalogue."""
    catalogue = ledger.catalogue
    min_date, max_date, min_amount, max_amount = history.agg(
        F.min("dtmdate"), F.max("dtmdate"), F.min("amount"), F.max("amount")
    ).first()
    in_range = col("dtmdate").between(
        timestamp_literal(min_date), timestamp_literal(max_date)
    ) & col("amount").between(lit(min_amount), lit(max_amount))
    posting_counts = (
        ledger.postings.where(in_range)
        .groupBy(*POSTING_KEY)
        .agg(count("*").alias("matches"))
    )
    account_names = catalogue.names.distinct().withColumn("named", lit(True))
    anomalies = history.select("anomaly_id", "account", *POSTING_KEY)
    anomalies = lookup_join(
        anomalies,
        catalogue.listings,
        ["accountid"],
        "left",
        ["anomaly_id"],
        catalogue.size,
    )
    anomalies = lookup_join(
        anomalies,
        account_names,
        ["accountid", "account"],
        "left",
        ["anomaly_id"],
        catalogue.size,
    )
    anomalies = salted_join(
        anomalies, posting_counts, POSTING_KEY, "left", ["anomaly_id"]
    )
    status = (
        when(col("copies").isNull(), "account_gone")
        .when(col("matches").isNull(), "posting_gone")
        .when(col("named").isNull(), "renamed")
        .otherwise("ok")
    )
    return anomalies.select(
        "anomaly_id",
        zero_if_null("matches").alias("matching_postings"),
        status.alias("status"),
    )
