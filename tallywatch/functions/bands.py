"""Value bucketing, so that many thresholds can be evaluated in a single pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def bucketize(value: Column, boundaries: Sequence[Column | float]) -> Column:
    """Count the ascending ``boundaries`` that are at or below ``value``, using binary search. Null maps to 0."""

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(value >= boundaries[mid], binary_search(mid + 1, high)).otherwise(
            binary_search(low, mid)
        )

    return binary_search(0, len(boundaries))
