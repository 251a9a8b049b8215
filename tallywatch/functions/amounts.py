"""Monetary arithmetic. Amounts are summed as decimals, so totals never depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from tallywatch.schemas import NET


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with zero."""
    return coalesce(value, lit(0))


def net_amount() -> Column:
    """Return a posting's debit minus its credit."""
    return zero_if_null("curdebit") - zero_if_null("curcredit")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``; zero if there are none."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else when(where, value)))


def mean_from_sum(
    exact_sum: Column | str = "total_amount", count: Column | str = "count_transactions"
) -> Column:
    """Compute the mean from an exact sum, so the result is bit-for-bit reproducible on any cluster."""
    return try_divide(_to_double(exact_sum), count)


def percent_deviation(value: Column | str, baseline: Column | str) -> Column:
    """Return the signed percent deviation of ``value`` from ``baseline``; null if the baseline is zero or null."""
    return (
        try_divide(_to_double(value) - _to_double(baseline), _to_double(baseline)) * 100
    )


def percent_of(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is zero."""
    return try_divide(_to_double(numerator), _to_double(denominator)) * 100


def to_hundredths(value: Column) -> Column:
    """Round a double to two decimal places using half-even rounding."""
    return rint(value * 100) / 100


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents. Every net amount fits in a long."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert cents back to a decimal amount; the exact inverse of :func:`to_cents`."""
    return (cents.cast("decimal(19,0)") / 100).cast(NET)
