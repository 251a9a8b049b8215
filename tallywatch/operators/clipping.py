"""Sigma clipping: iteratively remove each account's outlier amounts until convergence.

Clipping only removes the largest amounts, so the remainder is a sorted prefix identified by its maximum.
Cumulative power sums therefore give the result of every possible iteration at once, as a *step* from one
maximum to the next. Pointer jumping then composes the steps, doubling the iterations covered in each pass. The
amounts are sorted twice regardless of the iteration count, and high-volume accounts are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    sqrt,
    try_add,
    try_divide,
    try_multiply,
    try_subtract,
)

from tallywatch.functions.amounts import from_cents, zero_if_null, to_cents
from tallywatch.operators.joins import TableSize, lookup_join
from tallywatch.operators.ledger import Ledger
from tallywatch.operators.ordering import as_of, compute_running_aggregates
from tallywatch.session import checkpoint

SIGMAS = 3

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Values are split into two nine-digit halves before squaring, so the sums do not overflow for the largest amounts.
_SPLIT_BASE = 10**9


def compute_clipped_baselines(transactions: Ledger) -> DataFrame:
    """Return each account's clipping iteration count, number of amounts removed and baseline after clipping."""
    prefix_sums_df = checkpoint(_compute_prefix_sums(transactions))
    steps_df = _follow_steps_to_convergence(_compute_clipping_steps(prefix_sums_df))
    converged_df = (
        prefix_sums_df.where(col("rows") == col("transactions"))
        .join(steps_df, ["accountid", "excess"], "left")
        .select(
            "accountid",
            coalesce("target", "excess").alias("excess"),
            zero_if_null("rounds").alias("rounds"),
        )
    )
    row_count = col("rows")
    return prefix_sums_df.join(converged_df, ["accountid", "excess"]).select(
        "accountid",
        "rounds",
        row_count.alias("kept"),
        (col("transactions") - row_count).alias("removed"),
        (
            (col("total") + row_count.cast(_INTEGER_DECIMAL_TYPE) * col("least")).cast(
                "double"
            )
            / 100
            / row_count
        ).alias("avg_amount"),
        (_sample_stddev() / 100).alias("std_amount"),
        from_cents(col("least") + col("excess")).alias("max_amount"),
    )


def _compute_prefix_sums(transactions: Ledger) -> DataFrame:
    """Compute each account's cumulative power sums up to and including each distinct amount.

    To keep the sums small, amounts are stored as an offset in cents (``excess``) from the account minimum (``least``).
    """
    amount_counts_df = checkpoint(
        transactions.postings.groupBy(
            "accountid", to_cents(col("amount")).alias("cents")
        ).count()
    )
    accounts_df = amount_counts_df.groupBy("accountid").agg(
        F.min("cents").alias("least"), F.sum("count").alias("postings")
    )
    weight = col("count") * col("copies")
    excess = col("cents") - col("least")
    high = call_function("div", excess, lit(_SPLIT_BASE))
    low = excess % _SPLIT_BASE
    terms = {
        "total": excess,
        "high_high": high * high,
        "high_low": high * low,
        "low_low": low * low,
    }
    weighted_df = transactions.attach(
        amount_counts_df, accounts_df.join(transactions.catalogue.listings, "accountid")
    ).select(
        "accountid",
        "least",
        excess.alias("excess"),
        (col("postings") * col("copies")).alias("transactions"),
        weight.alias("rows"),
        *(
            (weight.cast(_INTEGER_DECIMAL_TYPE) * term).alias(name)
            for name, term in terms.items()
        ),
    )
    prefix_sums_df = compute_running_aggregates(
        weighted_df, ["accountid"], ["excess"], dict.fromkeys(["rows", *terms], F.sum)
    )

    def variance_numerator(data_type: str) -> Column:
        """Return ``n * sum(x**2) - sum(x)**2``, or null if it overflows ``data_type``."""
        row_count, total, high_high, high_low, low_low = (
            col(name).cast(data_type) for name in ("rows", *terms)
        )
        high_terms = try_add(try_multiply(high_high, lit(_SPLIT_BASE)), high_low * 2)
        sum_of_squares = try_add(try_multiply(high_terms, lit(_SPLIT_BASE)), low_low)
        return try_subtract(
            try_multiply(row_count, sum_of_squares), try_multiply(total, total)
        )

    return prefix_sums_df.withColumns(
        {
            "scatter": variance_numerator(_INTEGER_DECIMAL_TYPE),
            "rough_scatter": variance_numerator("double"),
        }
    ).drop(*list(terms)[1:])


def _sample_stddev() -> Column:
    """Return the sample standard deviation in cents, or null for a single amount."""
    row_count = col("rows").cast("double")
    return sqrt(
        try_divide(
            coalesce(col("scatter").cast("double"), "rough_scatter"),
            row_count * (row_count - 1),
        )
    )


def _compute_clipping_steps(prefix_sums_df: DataFrame) -> DataFrame:
    """Map each unconverged prefix to its ``target``: the largest excess remaining after one clipping iteration.

    The integer nearest to the clipping limit is found in floating point. Exact decimal arithmetic then checks
    whether it exceeds the limit, falling back to floating point if the products overflow 38 digits.
    """
    row_count = col("rows")
    total = col("total")
    nearest = col("nearest")
    limit = total.cast("double") / row_count + SIGMAS * zero_if_null(_sample_stddev())
    scaled_deviation = greatest(
        row_count.cast(_INTEGER_DECIMAL_TYPE) * nearest - total, lit(0)
    )
    exceeds_limit = try_multiply(
        try_multiply(scaled_deviation, scaled_deviation), row_count - 1
    ) > try_multiply("scatter", SIGMAS**2 * row_count)
    upper_bound = nearest - coalesce(exceeds_limit, nearest > limit).cast("long")
    unconverged_df = (
        prefix_sums_df.withColumn("nearest", floor(limit + 0.5))
        .select("accountid", "excess", upper_bound.alias("level"))
        .where(col("level") < col("excess"))
    )
    targets_df = prefix_sums_df.select(
        "accountid", col("excess").alias("level"), col("excess").alias("target")
    )
    return as_of(
        unconverged_df, targets_df, ["accountid"], "level", {"target": F.max}
    ).drop("level")


def _follow_steps_to_convergence(steps_df: DataFrame) -> DataFrame:
    """Resolve each step to its converged prefix by pointer jumping, counting clipping iterations in ``rounds``."""
    steps_df = checkpoint(steps_df.withColumn("rounds", lit(1)))
    jump_length = 1
    while True:
        num_steps, max_rounds = steps_df.agg(count("*"), F.max("rounds")).first()
        if max_rounds != jump_length:
            return steps_df
        next_steps_df = steps_df.toDF(
            "accountid", "target", "next_target", "next_rounds"
        )
        joined_df = lookup_join(
            steps_df,
            next_steps_df,
            ["accountid", "target"],
            "left",
            ["excess"],
            TableSize(num_steps),
        )
        updated_columns = {
            "target": coalesce("next_target", "target"),
            "rounds": col("rounds") + zero_if_null("next_rounds"),
        }
        steps_df = checkpoint(
            joined_df.withColumns(updated_columns).select(*steps_df.columns)
        )
        jump_length = 2 * jump_length
