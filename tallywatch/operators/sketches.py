"""Approximate aggregations using bounded-size sketches, built before the shuffle and merged after it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    struct,
    substring_index,
    when,
)

from tallywatch.functions.amounts import from_cents, to_cents, total
from tallywatch.functions.times import truncate_to_month
from tallywatch.operators.ledger import Ledger, join_totals_to_catalogue, partial_totals
from tallywatch.schemas import NET_TOTAL

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# KLL size parameter: a rank error of about 0.15%, and exact results for accounts with fewer rows than this.
_KLL_SIZE = 2048
# Greenwald-Khanna accuracy: a relative rank error of at most 1 / accuracy.
_RANK_ACCURACY = 5000


def build_monthly_summaries(transactions: Ledger) -> DataFrame:
    """Compute each month's exact count and sum, plus a mergeable HyperLogLog sketch of its accounts."""
    return (
        transactions.totals(truncate_to_month("dtmdate").alias("month_start"))
        .groupBy("month_start")
        .agg(
            F.sum("count_transactions").alias("transactions"),
            F.sum("total_amount").cast(NET_TOTAL).alias("total_amount"),
            hll_sketch_agg("accountid", _HLL_LG_CONFIG_K).alias("account_sketch"),
        )
    )


def build_profile_from_summaries(summaries: DataFrame) -> DataFrame:
    """Build the load profile per month and for ``all`` months, using only :func:`build_monthly_summaries` output."""
    monthly_profile = summaries.select(
        substring_index(col("month_start").cast("string"), "-", 2).alias(
            "period_label"
        ),
        "transactions",
        "total_amount",
        hll_sketch_estimate("account_sketch").alias("accounts"),
    )
    overall_profile = summaries.agg(
        lit("all"),
        total("transactions"),
        total("total_amount").cast(NET_TOTAL),
        hll_sketch_estimate(hll_union_agg("account_sketch")),
    )
    return monthly_profile.union(overall_profile)


def estimate_account_quantiles(
    transactions: Ledger, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each account's exact count and approximate amount quantiles, one column per key in ``quantiles``.

    Every estimate is an amount observed in that account. The sketch stores integer cents because
    doubles lose precision on very large amounts.
    """
    sketch = kll_sketch_agg_bigint(to_cents(col("amount")), _KLL_SIZE)
    estimates = kll_sketch_get_quantile_bigint(sketch, lit(list(quantiles.values())))
    account_totals = transactions.postings.groupBy("accountid").agg(
        *partial_totals(), estimates.alias("cents")
    )
    return join_totals_to_catalogue(account_totals, transactions.catalogue).select(
        "accountid",
        "count_transactions",
        *(
            from_cents(col("cents")[index]).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def estimate_deviation_quantiles(
    scored_df: DataFrame, per_milles: Sequence[int]
) -> DataFrame:
    """Return the approximate deviation quantile for each month and each rank in ``per_milles``."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    return (
        scored_df.groupBy(truncate_to_month("dtmdate").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            percentile_approx("pct_diff_from_avg", probabilities, _RANK_ACCURACY).alias(
                "deviation"
            ),
        )
        .withColumn("per_mille", lit(list(per_milles)))
        .select(
            "month_start", "transactions", inline(arrays_zip("per_mille", "deviation"))
        )
        .select("month_start", "per_mille", "transactions", "deviation")
    )


def find_frequent_accounts(history: DataFrame, per_mille: int) -> DataFrame:
    """Return accounts with at least ``per_mille`` thousandths of all rows, along with their exact counts.

    The first pass finds all candidates using a fixed number of counters; the second counts them exactly.
    Neither pass stores or shuffles an entry for every account.
    """
    candidate_ids = history.stat.freqItems(["accountid"], per_mille / 1000).first()[0]
    group_key = when(col("accountid").isin(candidate_ids), col("accountid"))
    return (
        history.groupBy(group_key.alias("accountid"))
        .agg(count("*").alias("stored_rows"))
        .agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("stored_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .where(col("accountid").isNotNull())
        .where(col("stored_rows") * 1000 >= col("total_rows") * per_mille)
    )
