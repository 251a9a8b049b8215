"""Expected amount model: log(amount) is a per-account level plus a calendar effect.

The model is fitted by backfitting in two aggregation passes. The first estimates the calendar effects shared by
all accounts. The second estimates each account's level, downweighting old amounts and outliers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    lit,
    log,
    month,
)

from tallywatch.functions.amounts import percent_deviation
from tallywatch.functions.times import (
    timestamp_literal,
    truncate_to_day,
    is_month_end,
    is_weekend,
)
from tallywatch.operators.ledger import POSTING_KEY, Ledger
from tallywatch.session import checkpoint

# Sample weights decay exponentially with age, halving every HALF_LIFE_DAYS. Huber weighting reduces them
# further when the log amount is more than TRUSTED_DISTANCE from the account mean.
HALF_LIFE_DAYS = 180
TRUSTED_DISTANCE = 0.5
_NUM_DAY_TYPES = 8
_MIN_WEIGHT = 1e-3
_FIXED_POINT_SCALE = 1e12


def classify_day() -> Column:
    """Encode the day type (0-7) as a bitmask of the weekend, month-end and December flags."""
    flags = (
        is_weekend("dtmdate"),
        is_month_end("dtmdate"),
        month(truncate_to_day("dtmdate")) == 12,
    )
    return sum(flag.cast("int") * 2**bit for bit, flag in enumerate(flags))


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles in fixed point so that the aggregate does not depend on row order."""
    return (
        F.sum(floor(value * _FIXED_POINT_SCALE).cast("decimal(18,0)")).cast("double")
        / _FIXED_POINT_SCALE
    )


def _log_amount() -> Column:
    return log(col("amount").cast("double"))


def _deterministic_mean(value: Column) -> Column:
    return _deterministic_sum(value) / count("*")


def _fit_calendar_effects(training_df: DataFrame) -> tuple[float, Column]:
    """Return the global level (the fallback for unseen accounts) and an expression for the day type effect."""
    day_type_stats_df = training_df.rollup(classify_day().alias("kind")).agg(
        _deterministic_mean(_log_amount()).alias("level"),
        _deterministic_mean(_log_amount() - col("account_mean")).alias("effect"),
    )
    stats_by_type = {
        row.kind: row for row in day_type_stats_df.dropna(subset=["level"]).collect()
    }
    global_level = stats_by_type[None].level if stats_by_type else 0.0
    effects = [
        stats_by_type[day_type].effect if day_type in stats_by_type else 0.0
        for day_type in range(_NUM_DAY_TYPES)
    ]
    return global_level, lit(effects)[classify_day()]


def _fit_account_levels(
    training_df: DataFrame, day_effect: Column, reference_date: datetime
) -> DataFrame:
    """Estimate each account's ``level`` as the weighted mean of its calendar-adjusted log amounts."""
    residual = _log_amount() - day_effect
    distance = F.abs(residual - col("account_mean"))
    huber_weight = TRUSTED_DISTANCE / greatest(distance, lit(TRUSTED_DISTANCE))
    recency_weight = F.pow(
        0.5,
        datediff(
            timestamp_literal(reference_date).cast("date"), truncate_to_day("dtmdate")
        )
        / HALF_LIFE_DAYS,
    )
    weight = col("weight")
    return (
        training_df.withColumn(
            "weight", greatest(huber_weight * recency_weight, lit(_MIN_WEIGHT))
        )
        .groupBy("accountid")
        .agg(
            (_deterministic_sum(weight * residual) / _deterministic_sum(weight)).alias(
                "level"
            )
        )
    )


def predict_expected_amounts(
    transactions: Ledger, cutoff: datetime, threshold: float
) -> DataFrame:
    """Train on transactions before ``cutoff`` and flag anomalies in the rest against their ``expected_amount``."""
    in_scoring_period = col("dtmdate") >= timestamp_literal(cutoff)
    training_ledger = transactions.where(~in_scoring_period)
    with_means_df = training_ledger.rows(
        training_ledger.totals(account_mean=_deterministic_mean(_log_amount()))
    )
    training_df = checkpoint(with_means_df.select(*POSTING_KEY, "account_mean"))
    global_level, day_effect = _fit_calendar_effects(training_df)
    expected_amount = exp(coalesce("level", lit(global_level)) + day_effect)
    return (
        transactions.where(in_scoring_period)
        .rows(_fit_account_levels(training_df, day_effect, cutoff), "left")
        .select(*POSTING_KEY, expected_amount.alias("expected_amount"))
        .withColumn(
            "is_anomaly", percent_deviation("amount", "expected_amount") >= threshold
        )
    )
