"""Ledger data quality checks: postings excluded from detection and errors the percentage rule cannot detect."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    lag,
    lit,
    log10,
    posexplode,
    substring,
    when,
)

from tallywatch.functions.amounts import percent_of, to_cents, total
from tallywatch.functions.times import (
    timestamp_literal,
    truncate_to_day,
    days,
    truncate_to_month,
    to_whole_seconds,
)
from tallywatch.operators.admission import is_invalid_for_history
from tallywatch.operators.ledger import POSTING_KEY, Ledger
from tallywatch.operators.ordering import as_of
from tallywatch.schemas import MONEY_TOTAL, NET_TOTAL


def summarize_exclusions(ledger: Ledger, since: datetime) -> DataFrame:
    """Aggregate posting counts and amounts by the first matching exclusion rule, or ``kept`` if none matches."""
    posting_reason = (
        when(col("dtmdate").isNull(), "no_date")
        .when(col("dtmdate") < timestamp_literal(since), "too_old")
        .when(col("amount") == 0, "net_zero")
        .when(col("amount") < 0, "net_credit")
        .otherwise("kept")
    )
    exclusion_reason = (
        when(col("accountid").isNull(), "no_account")
        .when(col("copies").isNull(), "unknown_account")
        .otherwise(col("own_reason"))
    )
    return (
        ledger.postings.groupBy("accountid", posting_reason.alias("own_reason"))
        .agg(
            count("*").alias("rows"),
            F.sum("curdebit").alias("debit"),
            F.sum("curcredit").alias("credit"),
        )
        .join(ledger.catalogue.listings, "accountid", "left")
        .groupBy(exclusion_reason.alias("reason"))
        .agg(
            F.sum("rows").alias("postings"),
            total("debit").cast(MONEY_TOTAL).alias("debit_total"),
            total("credit").cast(MONEY_TOTAL).alias("credit_total"),
            total(col("rows") * col("copies")).alias("joined_rows"),
        )
    )


def _profile_text_column(
    df: DataFrame, column_name: str, output_names: tuple[str, str, str]
) -> DataFrame:
    """Count each account's rows, distinct ``column_name`` values and rows where that column is invalid."""
    return (
        df.where(col("accountid").isNotNull())
        .groupBy("accountid", column_name)
        .count()
        .groupBy("accountid")
        .agg(
            F.sum("count"),
            count(column_name),
            total("count", where=is_invalid_for_history(column_name)),
        )
        .toDF("accountid", *output_names)
    )


def audit_catalogue(ledger: Ledger) -> DataFrame:
    """Report whether each account is unknown, duplicated, unused or has text that fails history validation."""
    catalogue_profile_df = _profile_text_column(
        ledger.catalogue.names,
        "account",
        ("catalogue_rows", "name_count", "unfit_names"),
    )
    postings_profile_df = _profile_text_column(
        ledger.postings, "accountnumber", ("postings", "number_count", "unfit_numbers")
    )
    status = (
        when(col("catalogue_rows") == 0, "unknown")
        .when(col("catalogue_rows") > 1, "repeated")
        .when(col("postings") == 0, "unused")
        .when(col("unfit_names") + col("unfit_numbers") > 0, "unfit")
        .otherwise("ok")
    )
    return (
        catalogue_profile_df.join(postings_profile_df, "accountid", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def find_duplicate_postings(debits_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find duplicates by sessionizing postings with the same account and amount at most ``max_gap`` apart.

    Timestamps are bucketed into intervals of ``max_gap``. Postings in one bucket always belong to the same
    session, so they are pre-aggregated before the shuffle and only adjacent buckets need to be compared.
    """
    gap_seconds = int(max_gap.total_seconds())
    bucket_window = Window.partitionBy("accountid", "amount").orderBy("slot")
    is_within_gap = col("first_at") <= lag("last_at").over(bucket_window) + lit(max_gap)
    return (
        debits_df.where(col("accountid").isNotNull())
        .groupBy(
            "accountid",
            "amount",
            floor(to_whole_seconds("dtmdate") / gap_seconds).alias("slot"),
        )
        .agg(
            F.min("dtmdate").alias("first_at"),
            F.max("dtmdate").alias("last_at"),
            count("*").alias("rows"),
        )
        .withColumn("opens_chain", ~coalesce(is_within_gap, lit(False)))
        .withColumn("chain", count_if("opens_chain").over(bucket_window))
        .groupBy("accountid", "amount", "chain")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("rows").alias("postings"),
        )
        .where(col("postings") > 1)
        .withColumn(
            "excess_amount", (col("amount") * (col("postings") - 1)).cast(NET_TOTAL)
        )
        .drop("chain")
    )


def find_reactivated_accounts(
    ledger: Ledger, since: datetime, min_inactive_days: int
) -> DataFrame:
    """Find days on or after ``since`` when an account resumed activity after at least ``min_inactive_days``.

    Postings are aggregated first, so the window processes one row per account and day regardless of volume.
    """
    day = col("posting_day")
    inactive_days = (
        datediff(day, lag(day).over(Window.partitionBy("accountid").orderBy(day))) - 1
    )
    return (
        ledger.postings.dropna(subset=["accountid", "dtmdate"])
        .groupBy("accountid", truncate_to_day("dtmdate").alias("posting_day"))
        .agg(count("*").alias("postings"), F.sum("amount").alias("net_amount"))
        .withColumn("silent_days", inactive_days)
        .where(
            (col("silent_days") >= min_inactive_days)
            & (day >= timestamp_literal(since).cast("date"))
        )
    )


def profile_first_digits(transactions: Ledger) -> DataFrame:
    """Compute the monthly distribution of leading digits and its deviation from Benford's law."""
    first_digit = substring(to_cents(col("amount")).cast("string"), 1, 1).cast("int")
    digit_counts = array(
        *(total("count_transactions", col("digit") == digit) for digit in range(1, 10))
    )
    return (
        transactions.totals(
            truncate_to_month("dtmdate").alias("month_start"),
            first_digit.alias("digit"),
        )
        .groupBy("month_start")
        .agg(
            digit_counts.alias("counts"), F.sum("count_transactions").alias("in_month")
        )
        .select(
            "month_start",
            "in_month",
            posexplode("counts").alias("position", "transactions"),
        )
        .withColumn("digit", col("position") + 1)
        .select(
            "month_start",
            "digit",
            "transactions",
            percent_of("transactions", "in_month").alias("share_pct"),
        )
        .withColumn("excess_pct", col("share_pct") - log10(1 + 1 / col("digit")) * 100)
    )


def with_reversals(
    anomalies_df: DataFrame, credits_df: DataFrame, within_days: int
) -> DataFrame:
    """Add ``reversed_at``: the time of the first credit with the same account and amount within ``within_days``."""
    reversals_df = (
        credits_df.where(col("accountid").isNotNull())
        .select(*POSTING_KEY)
        .withColumn("reversed_at", col("dtmdate"))
    )
    joined_df = as_of(
        anomalies_df,
        reversals_df,
        ["accountid", "amount"],
        desc("dtmdate"),
        {"reversed_at": F.min},
    )
    is_within_window = col("reversed_at") <= col("dtmdate") + days(within_days)
    return joined_df.withColumn(
        "reversed_at", when(is_within_window, col("reversed_at"))
    )
