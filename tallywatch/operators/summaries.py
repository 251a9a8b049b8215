"""Summary statistics for a run's transactions and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    months_between,
    row_number,
    when,
)

from tallywatch.functions.amounts import mean_from_sum, percent_of, to_hundredths, total
from tallywatch.functions.times import truncate_to_month
from tallywatch.operators.ledger import Ledger


def load_profile(transactions: Ledger) -> DataFrame:
    """Return one row with the transaction count, account count and date range that a run loads."""
    return transactions.totals(first=F.min("dtmdate"), last=F.max("dtmdate")).agg(
        total("count_transactions").alias("transactions"),
        count("*").alias("accounts"),
        F.min("first").cast("date").alias("first_date"),
        F.max("last").cast("date").alias("last_date"),
    )


def compute_anomaly_totals(flagged_df: DataFrame) -> DataFrame:
    """Return one row with the transaction count and the anomaly count, rate, total amount and mean deviation."""
    is_anomaly = col("is_anomaly")
    return flagged_df.agg(
        count("*").alias("transactions"),
        count_if(is_anomaly).alias("anomalies"),
        percent_of(count_if(is_anomaly), count("*")).alias("rate_pct"),
        total("amount", where=is_anomaly).alias("total_amount"),
        avg(when(is_anomaly, col("pct_diff_from_avg"))).alias("mean_pct_diff"),
    )


def summarize_by_account(anomalies: DataFrame) -> DataFrame:
    """Aggregate anomalies by account number and name, dropping rows where either is null."""
    return (
        anomalies.dropna(subset=["accountnumber", "account"])
        .groupBy("accountnumber", "account")
        .agg(
            count("*").alias("anomalies"),
            F.sum("amount").alias("total_amount"),
            to_hundredths(mean_from_sum(F.sum("amount"), count("*"))).alias(
                "mean_amount"
            ),
            to_hundredths(avg("pct_diff_from_avg")).alias("mean_pct_diff"),
        )
    )


def compute_monthly_trend(flagged_df: DataFrame) -> DataFrame:
    """Aggregate anomalies by account and month, with the month-over-month change and the current streak.

    The window functions run over one row per account and month, regardless of transaction volume.
    """
    month = col("month_start")
    anomaly_count = col("anomalies")
    account_window = Window.partitionBy("accountid").orderBy(month)
    is_consecutive = lag(month).over(account_window) == add_months(month, -1)
    starts_streak = (anomaly_count > 0) & (coalesce("previous", lit(0)) == 0)
    streak_length = (
        months_between(month, F.max(when(starts_streak, month)).over(account_window))
        + 1
    )
    return (
        flagged_df.groupBy(
            "accountid", truncate_to_month("dtmdate").alias("month_start")
        )
        .agg(
            count("*").alias("transactions"),
            count_if("is_anomaly").alias("anomalies"),
            total("amount", where=col("is_anomaly")).alias("total_amount"),
        )
        .withColumn(
            "previous", when(is_consecutive, lag(anomaly_count).over(account_window))
        )
        .withColumn("anomalies_change", anomaly_count - col("previous"))
        .withColumn(
            "streak_months",
            when(anomaly_count > 0, streak_length.cast("int")).otherwise(0),
        )
        .drop("previous")
    )


def get_top_n_per_account(anomalies: DataFrame, n: int) -> DataFrame:
    """Return each account's ``n`` largest anomalies and their share of its total flagged amount.

    Spark applies the rank limit before the shuffle, so a high-volume account shuffles at most ``n`` rows per task.
    ``anomalies`` is read twice.
    """
    rank_window = Window.partitionBy("accountid").orderBy(
        desc("amount"), "dtmdate", "accountnumber", "account"
    )
    account_totals = anomalies.groupBy("accountid").agg(
        F.sum("amount").alias("flagged_amount")
    )
    return (
        anomalies.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= n)
        .join(account_totals, "accountid")
        .select(
            "accountid",
            "rank_no",
            "accountnumber",
            "account",
            "dtmdate",
            "amount",
            "pct_diff_from_avg",
            percent_of("amount", "flagged_amount").alias("share_pct"),
        )
    )
