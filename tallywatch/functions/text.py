"""Column expressions that format values for display and normalise text for comparison."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    rpad,
    substring_index,
    translate,
    trim,
    when,
)

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def _format_two_decimals(value: Column) -> Column:
    """Format a number as ``1,234.50``. Doubles are rounded half-even on their exact binary value.

    Java zero-pads the shortest representation of a double, which gives incorrect cents for very large
    values. Those values are split into their integer and fractional parts, both of which are exact.
    """
    integer_part = value.try_cast("long")
    decimal_value = integer_part + format_number(value - integer_part, 2).cast(
        "decimal(3,2)"
    )
    is_large = (F.abs(value) >= 10**13) & integer_part.isNotNull()
    return when(is_large, format_number(decimal_value, 2)).otherwise(
        format_number(value, 2)
    )


def money_text(amount: Column) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-1,234.50``."""
    return concat(lit("$"), _format_two_decimals(amount))


def percent_text(percent: Column) -> Column:
    """Format a percentage as ``1234.50%``, without thousands separators."""
    return concat(replace(_format_two_decimals(percent), lit(",")), lit("%"))


def count_text(count: Column) -> Column:
    """Format a count as ``12,345``."""
    return format_number(count, 0)


def date_text(timestamp: Column) -> Column:
    """Format a timestamp's date as ``2024-03-01``."""
    return timestamp.cast("date").cast("string")


def format_timestamp(timestamp: Column) -> Column:
    """``2024-03-01 09:00:00``. ``date_format`` would move times that the session's zone skips."""
    return substring_index(timestamp.cast("string"), ".", 1)


def export_name(run_time: Column) -> Column:
    """``anomalies_20240301_090000.csv``: the name of the export of the run at ``time``."""
    return concat(
        lit("anomalies_"),
        translate(format_timestamp(run_time), " -:", "_"),
        lit(".csv"),
    )


def to_fixed_width(text: Column, width: int) -> Column:
    """Truncate ``text``, or right-pad it with spaces, to ``width`` code points."""
    return rpad(text, width, " ")


def html_text(text: Column) -> Column:
    """HTML-escape ``text``; null becomes an empty string."""
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return coalesce(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim spaces from ``text`` and lowercase its ASCII letters."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
