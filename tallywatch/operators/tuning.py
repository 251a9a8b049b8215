"""What-if analysis for alternative thresholds and lookbacks. Each comparison scores the ledger only once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallywatch.config import Coverage, days_before
from tallywatch.functions.amounts import zero_if_null, percent_of
from tallywatch.functions.bands import bucketize
from tallywatch.operators.ledger import POSTING_KEY, Ledger
from tallywatch.operators.ordering import rank_top_values
from tallywatch.operators.scenarios import Scenarios
from tallywatch.schemas import NET_TOTAL


def sweep_thresholds(scored_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute the anomaly count, flagged account count, total amount and anomaly rate for each threshold.

    A transaction's level is the number of thresholds it meets. Rows are pre-aggregated by account and
    level, then exploded to count towards all lower levels, so level 0 holds the grand totals.
    """
    thresholds = sorted(thresholds)
    metrics = struct(
        F.sum("rows").alias("rows"),
        count_distinct("accountid").alias("accounts"),
        F.sum("amount").cast(NET_TOTAL).alias("amount"),
    )
    metrics_by_level = (
        scored_df.groupBy(
            "accountid", bucketize(col("pct_diff_from_avg"), thresholds).alias("level")
        )
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
        .withColumn("level", explode(sequence(lit(0), "level")))
        .groupBy("level")
        .agg(metrics.alias("figures"))
        .agg(map_from_entries(collect_list(struct("level", "figures"))).alias("levels"))
    )
    flagged_metrics = try_element_at("levels", col("pos") + 1)
    overall_metrics = try_element_at("levels", lit(0))
    return metrics_by_level.select("levels", posexplode(lit(thresholds))).select(
        col("col").alias("threshold"),
        zero_if_null(flagged_metrics["rows"]).alias("anomalies"),
        zero_if_null(flagged_metrics["accounts"]).alias("flagged_accounts"),
        zero_if_null(flagged_metrics["amount"]).alias("total_amount"),
        percent_of(
            zero_if_null(flagged_metrics["rows"]), overall_metrics["rows"]
        ).alias("rate_pct"),
    )


def find_thresholds_for_budgets(
    scored_df: DataFrame, per_milles: Sequence[int]
) -> DataFrame:
    """For each alert budget, find the lowest observed deviation that flags at most that share of transactions."""
    budget_fractions = [Fraction(per_mille, 1000) for per_mille in per_milles]
    ranked_df, transaction_count = rank_top_values(
        scored_df.select("pct_diff_from_avg"), budget_fractions
    )

    def build_budget_result(per_mille: int) -> Column:
        max_anomalies = transaction_count * per_mille // 1000
        is_within_budget = col("reaching") <= max_anomalies
        return struct(
            lit(per_mille).alias("per_mille"),
            lit(max_anomalies).cast("long").alias("allowed"),
            F.min(when(is_within_budget, col("value"))).alias("threshold"),
            zero_if_null(F.max(when(is_within_budget, col("reaching")))).alias(
                "anomalies"
            ),
        )

    return ranked_df.agg(
        array(*map(build_budget_result, per_milles)).alias("answers")
    ).select(inline("answers"))


def compare_lookbacks(
    ledger: Ledger,
    as_of: datetime,
    lookbacks: Sequence[int],
    default_lookback: int,
    threshold: float,
) -> DataFrame:
    """Count each lookback's transactions, accounts and anomalies, and its overlap with ``default_lookback``."""
    scenarios = Scenarios.of(
        ledger,
        [Coverage(days_before(as_of, days)) for days in (*lookbacks, default_lookback)],
    )
    deviations = array(*(scenarios.deviation(index) for index in range(len(lookbacks))))
    is_flagged_by_default = coalesce(
        scenarios.deviation(len(lookbacks)) >= threshold, lit(False)
    )
    is_flagged = col("deviation") >= threshold
    count_exprs = {
        "transactions": count("*"),
        "accounts": count_distinct("accountid"),
        "anomalies": count_if(is_flagged),
        "also_default": count_if(is_flagged & col("by_default")),
        "only_default": count_if(~is_flagged & col("by_default")),
    }
    counts_df = (
        scenarios.rows()
        .select(
            "accountid",
            is_flagged_by_default.alias("by_default"),
            deviations.alias("deviations"),
        )
        .select(
            "accountid",
            "by_default",
            posexplode("deviations").alias("pos", "deviation"),
        )
        .where(col("deviation").isNotNull())
        .groupBy("pos")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    lookbacks_df = counts_df.sparkSession.range(1).select(
        posexplode(lit(list(lookbacks)))
    )
    return lookbacks_df.join(counts_df, "pos", "left").select(
        col("col").alias("lookback_days"),
        *(zero_if_null(name).alias(name) for name in count_exprs),
    )


def find_flag_changes(
    ledger: Ledger, old_coverage: Coverage, new_coverage: Coverage, threshold: float
) -> DataFrame:
    """Return postings flagged by exactly one of two runs, with the reason for the change."""
    scenarios = Scenarios.of(ledger, [old_coverage, new_coverage])
    old_pct = col("old_pct")
    new_pct = col("new_pct")
    was_flagged, is_flagged = (
        coalesce(pct >= threshold, lit(False)) for pct in (old_pct, new_pct)
    )
    outcome = (
        when(old_pct.isNull(), "arrived")
        .when(new_pct.isNull(), "expired")
        .when(is_flagged, "raised")
        .otherwise("cleared")
    )
    return (
        scenarios.candidates(threshold)
        .groupBy(*POSTING_KEY)
        .agg(
            F.max(scenarios.deviation(0)).alias("old_pct"),
            F.max(scenarios.deviation(1)).alias("new_pct"),
        )
        .where(was_flagged != is_flagged)
        .withColumn("outcome", outcome)
    )
