"""Alternatives to the simple mean baseline, each addressing one limitation of the daily detection rule."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    grouping,
    lit,
    stack,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from tallywatch.config import days_before
from tallywatch.functions.amounts import (
    mean_from_sum,
    percent_deviation,
    to_cents,
    total,
)
from tallywatch.functions.times import timestamp_literal, truncate_to_day, days
from tallywatch.operators.detection import (
    finalize_statistics,
    may_meet_threshold,
    meets_threshold,
    dispersion_aggregates,
    with_deviation,
)
from tallywatch.operators.ledger import POSTING_KEY, ROW_INDEX, Ledger
from tallywatch.operators.ordering import as_of, compute_running_aggregates
from tallywatch.schemas import NET_TOTAL
from tallywatch.session import checkpoint

# Scales a median absolute deviation to a normal standard deviation (Iglewicz and Hoaglin, 1993).
MAD_SCALE = Decimal("0.6745")

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def detect_daily_total_anomalies(transactions: Ledger, threshold: float) -> DataFrame:
    """Flag daily totals far above the account's daily mean, to catch amounts split into small postings.

    The window functions run over one row per account and day, regardless of transaction volume.
    """
    account_window = Window.partitionBy("accountid")
    return (
        transactions.totals(
            truncate_to_day("dtmdate").alias("posting_day"),
            largest_amount=F.max("amount"),
        )
        .withColumnsRenamed(
            {"count_transactions": "transactions", "total_amount": "day_amount"}
        )
        .withColumn(
            "avg_day_amount",
            mean_from_sum(
                F.sum("day_amount").over(account_window),
                F.count("*").over(account_window),
            ),
        )
        .withColumn("pct_diff", percent_deviation("day_amount", "avg_day_amount"))
        .where(col("pct_diff") >= threshold)
    )


def detect_leave_one_out_anomalies(transactions: Ledger, threshold: float) -> DataFrame:
    """Flag amounts far above the account's leave-one-out mean; ``was_hidden`` marks those the daily rule misses."""
    leave_one_out_mean = mean_from_sum(
        col("total_amount") - col("amount"), col("count_transactions") - 1
    )
    pct_diff = percent_deviation("amount", leave_one_out_mean)
    return transactions.rows_meeting(
        pct_diff >= threshold, transactions.baseline_totals()
    ).select(
        *POSTING_KEY,
        leave_one_out_mean.alias("others_avg"),
        pct_diff.alias("pct_diff"),
        (percent_deviation("amount", mean_from_sum()) < threshold).alias("was_hidden"),
    )


def detect_zscore_anomalies(transactions: Ledger, z_threshold: float) -> DataFrame:
    """Flag amounts at least ``z_threshold`` sample standard deviations above their account's mean.

    Flags depend on the standard deviation, so it is computed from exact sums that are independent of row
    order. The floating-point aggregate is only a fallback for accounts whose squares overflow 38 digits.
    """
    cents = to_cents(col("amount")).cast(_INTEGER_DECIMAL_TYPE)
    count = col("postings")
    totals = transactions.baseline_totals(
        **dispersion_aggregates(),
        postings=F.count("*"),
        cents=F.sum(cents),
        squares=try_sum(cents * cents),
    )
    variance_numerator = try_subtract(
        try_multiply(count, "squares"), try_multiply("cents", "cents")
    )
    variance = coalesce(
        variance_numerator.cast("double") / F.pow(count * 100, 2), "variance"
    )
    statistics = finalize_statistics(totals.withColumn("variance", variance))
    baselines = statistics.select(
        "accountid", "avg_amount", "std_amount", "count_transactions"
    )
    z_score = try_divide(col("amount").cast("double") - col("avg_amount"), "std_amount")
    anomalies = transactions.rows_meeting(z_score >= z_threshold, baselines)
    return with_deviation(
        anomalies.select(
            *POSTING_KEY, "avg_amount", "std_amount", z_score.alias("z_score")
        )
    )


def detect_trailing_anomalies(
    ledger: Ledger, since: datetime, lookback_days: int, threshold: float
) -> DataFrame:
    """Flag transactions from ``since`` onwards against their account's mean over the preceding ``lookback_days``.

    The sliding window is computed as a running sum: each amount is added just after its own timestamp and
    subtracted one lookback later. Amounts from before ``since`` are collapsed into an opening balance,
    and only rows near or above the threshold are joined to the catalogue.
    """
    transactions = ledger.transactions(days_before(since, lookback_days))
    postings = transactions.indexed_postings().where(col("accountid").isNotNull())
    event_time = col("dtmdate")
    amount = col("amount")
    max_event_time = timestamp_literal(postings.agg(F.max(event_time)).first()[0])
    entry_time = greatest(event_time, timestamp_literal(since) - days(1))
    expiry_time = event_time + days(lookback_days)
    deltas = stack(lit(2), entry_time, lit(1), amount, expiry_time, lit(-1), -amount)
    events = (
        postings.select("accountid", deltas.alias("dtmdate", "rows", "money"))
        .where(event_time < max_event_time)
        .groupBy("accountid", event_time)
        .agg(F.sum("rows").alias("rows"), F.sum("money").alias("money"))
    )
    postings_to_score = postings.where(event_time >= timestamp_literal(since)).select(
        *POSTING_KEY, ROW_INDEX
    )
    trailing_totals = as_of(
        postings_to_score,
        events,
        ["accountid"],
        event_time,
        {"rows": F.sum, "money": F.sum},
        inclusive=False,
    )
    candidates = trailing_totals.where(
        may_meet_threshold(threshold, mean_from_sum("money", "rows"))
    )

    prior_count = col("rows") * col("copies")
    prior_mean = mean_from_sum(
        col("money").cast(NET_TOTAL) * col("copies"), prior_count
    )
    catalogue_df = ledger.catalogue.names.join(ledger.catalogue.listings, "accountid")
    baselines = transactions.attach(candidates, catalogue_df)
    scored_df = baselines.select(
        *POSTING_KEY, prior_count.alias("prior_count"), prior_mean.alias("avg_amount")
    )
    return with_deviation(scored_df).where(meets_threshold(threshold))


def _compute_doubled_medians(df: DataFrame, output_col: str) -> DataFrame:
    """Compute each account's exact median of the integer ``value`` column, doubled so it stays an integer.

    A running sum starts at minus the account's row count and adds two per row in ascending order.
    The one or two values at which it reaches or crosses zero are the middle values.
    """
    is_subtotal = grouping("value") == 1
    increments = df.groupingSets(
        [["accountid", "value"], ["accountid"]], "accountid", "value"
    ).agg((F.count("*") * when(is_subtotal, -1).otherwise(2)).alias("step"))
    running_sums = compute_running_aggregates(
        increments.withColumn("balance", col("step")),
        ["accountid"],
        ["value"],
        {"balance": F.sum},
    )
    middle_values = running_sums.where(col("balance").between(0, col("step")))
    return middle_values.groupBy("accountid").agg(
        (F.min("value") + F.max("value")).alias(output_col)
    )


def detect_median_anomalies(transactions: Ledger, z_threshold: Decimal) -> DataFrame:
    """Flag amounts whose robust z-score is at least ``z_threshold``.

    The score uses the median in half cents and the median absolute deviation (MAD) in quarter cents, so both
    are exact. Duplicating all of an account's rows changes neither, so both are computed before the join.
    """
    amounts = (
        transactions.indexed_postings()
        .select("accountid", "amount", ROW_INDEX)
        .dropna(subset="accountid")
    )
    cents = to_cents(col("amount"))
    medians = _compute_doubled_medians(amounts.withColumn("value", cents), "halves")
    medians = checkpoint(
        medians.join(transactions.catalogue.listings, "accountid", "left_semi")
    )
    deviation_half_cents = cents * 2 - col("halves")
    abs_deviations = transactions.attach(amounts, medians).withColumn(
        "value", F.abs(deviation_half_cents)
    )
    mad_quarter_cents = col("quarters")
    baselines = (
        _compute_doubled_medians(abs_deviations, "quarters")
        .where(mad_quarter_cents > 0)
        .join(medians, "accountid")
    )
    scaled_deviation = deviation_half_cents * (2 * MAD_SCALE)
    return (
        transactions.rows(baselines)
        .where(scaled_deviation >= mad_quarter_cents * z_threshold)
        .select(
            *POSTING_KEY,
            (col("halves") / 200).alias("median_amount"),
            (mad_quarter_cents / 400).alias("mad"),
            (scaled_deviation.cast("double") / mad_quarter_cents).alias("robust_z"),
        )
    )


def compute_baseline_drift(
    transactions: Ledger, recent_since: datetime, threshold: float
) -> DataFrame:
    """Compare account means before and from ``recent_since``, flagging drift of at least ``threshold`` percent."""
    period_totals = transactions.totals(
        (col("dtmdate") >= timestamp_literal(recent_since)).alias("recent")
    )
    is_earlier = ~col("recent")
    is_recent = col("recent")
    return (
        period_totals.groupBy("accountid")
        .agg(
            total("count_transactions", is_earlier).alias("earlier_count"),
            total("count_transactions", is_recent).alias("recent_count"),
            mean_from_sum(
                total("total_amount", is_earlier),
                total("count_transactions", is_earlier),
            ).alias("earlier_avg"),
            mean_from_sum(
                total("total_amount", is_recent), total("count_transactions", is_recent)
            ).alias("recent_avg"),
        )
        .withColumn("change_pct", percent_deviation("recent_avg", "earlier_avg"))
        .withColumn("drifted", coalesce(F.abs("change_pct") >= threshold, lit(False)))
    )
