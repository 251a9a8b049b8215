"""Many-to-one joins that handle skewed join keys.

Spark's adaptive skew handling does not apply when the other side is an aggregate, which is the usual
case here. Instead, the right side is broadcast if its measured size is small, and hot keys are salted otherwise.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)

from tallywatch.functions.amounts import total
from tallywatch.session import get_shuffle_partitions

# Estimated row size in a broadcast hash table, excluding strings. Assumes a dozen fixed-width columns.
ROW_BYTES = 128

_BUCKETS_PER_TASK = 32
_SPLITS_PER_TASK = 4
_BUCKET_COL = "_bucket"
_SPLIT_COUNT_COL = "_pieces"
_SALT_COL = "_salt"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@dataclass(frozen=True)
class TableSize:
    """The measured size of a flat table."""

    rows: int
    text_bytes: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> TableSize:
        """Measure the row count of ``df`` and the total bytes in its string columns."""
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return cls(
            *df.agg(
                F.count("*"), total(octet_length(concat_ws("", *string_cols)))
            ).first()
        )

    def fits_broadcast(self, spark: SparkSession, row_bytes: int = ROW_BYTES) -> bool:
        """Return whether the table, at ``row_bytes`` per row plus string data, fits the broadcast threshold."""
        return self.rows * row_bytes + self.text_bytes <= get_broadcast_threshold(spark)


@dataclass(frozen=True)
class HotKeys:
    """Skewed key buckets and the number of splits each one needs.

    Keys are counted by hash bucket, so the aggregation, its shuffle and this result are all bounded by the
    number of shuffle partitions, regardless of key cardinality.
    """

    keys: Sequence[str]
    bucket: Column
    pieces: dict[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> HotKeys:
        """Find the hash buckets of ``df`` that exceed a fraction of the average row count per shuffle partition.

        If ``df`` is already aggregated, ``weight`` names the column that holds the counts.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # Equal values of different types hash differently, so cast both sides to the key types of `df`.
        typed_keys = (col(key).try_cast(df.schema[key].dataType) for key in keys)
        bucket = pmod(F.hash(*typed_keys), lit(num_partitions * _BUCKETS_PER_TASK))
        bucket_counts = Counter(
            dict(df.groupBy(bucket).agg(F.sum(weight or lit(1))).collect())
        )
        rows_per_split = max(
            1, bucket_counts.total() // (num_partitions * _SPLITS_PER_TASK)
        )
        split_counts = {
            bucket_id: math.ceil(count / rows_per_split)
            for bucket_id, count in bucket_counts.most_common()
        }
        return cls(
            keys,
            bucket,
            {
                bucket_id: count
                for bucket_id, count in split_counts.items()
                if count > 1
            },
        )

    def join(
        self, left: DataFrame, right: DataFrame, how: str, spread: Sequence[str]
    ) -> DataFrame:
        """Join by salting the hot keys in ``left`` and replicating the matching ``right`` rows for every salt value.

        The salt is derived from the ``spread`` columns and the row's input partition. Unlike a random
        salt, it is deterministic across task retries.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of the copied side"
            )
        if not self.pieces:
            return left.join(right, list(self.keys), how)
        salt = pmod(F.hash(spark_partition_id(), *spread), col(_SPLIT_COUNT_COL))
        all_salts = explode(sequence(lit(0), col(_SPLIT_COUNT_COL) - 1))
        return (
            self._salt(left, salt)
            .join(self._salt(right, all_salts), [*self.keys, _SALT_COL], how)
            .drop(_SALT_COL)
        )

    def _salt(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add the salt column. The broadcast table of hot buckets has at most a few rows per shuffle partition."""
        hot_buckets = df.sparkSession.sql(
            f"VALUES {', '.join(map(str, self.pieces.items()))} AS hot({_BUCKET_COL}, {_SPLIT_COUNT_COL})"
        )
        return (
            df.join(broadcast(hot_buckets), self.bucket == col(_BUCKET_COL), "left")
            .fillna({_SPLIT_COUNT_COL: 1})
            .select(*df.columns, salt.alias(_SALT_COL))
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = (),
) -> DataFrame:
    """Join ``left`` to a large ``right`` table with salting. ``left`` is scanned twice, first to find its hot keys."""
    return HotKeys.of(left, keys).join(left, right, how, spread)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = (),
    size: TableSize | None = None,
) -> DataFrame:
    """Use a broadcast join if ``right`` fits, or a salted join otherwise. Measure ``right`` unless ``size`` is given."""
    if (size or TableSize.of(right)).fits_broadcast(left.sparkSession):
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, spread)
