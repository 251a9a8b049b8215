"""Anomaly detection over multiple time windows, using the same two ledger scans as a single run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tallywatch.config import Coverage
from tallywatch.functions.amounts import mean_from_sum, percent_deviation
from tallywatch.functions.bands import bucketize
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.detection import (
    may_meet_threshold,
    meets_threshold,
    with_deviation,
)
from tallywatch.operators.joins import ROW_BYTES
from tallywatch.operators.ledger import Ledger, is_within_coverage
from tallywatch.schemas import ANOMALIES_SCHEMA
from tallywatch.session import checkpoint, get_shuffle_partitions

_ONE_MICROSECOND = timedelta(microseconds=1)
_BYTES_PER_MEAN = 9
_TRANSACTIONS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Scenarios:
    """Multiple coverage windows over one ledger, identified by index, each with its own account means.

    ``baselines`` has one row per account, with ``means`` and ``counts`` arrays indexed by scenario.
    """

    transactions: Ledger
    coverages: Sequence[Coverage]
    baselines: DataFrame

    @classmethod
    def of(cls, ledger: Ledger, coverages: Sequence[Coverage]) -> Scenarios:
        """Pre-aggregate postings into buckets between adjacent cutoffs, then roll them up per scenario."""
        starts = sorted({coverage.since for coverage in coverages})
        ends = sorted({coverage.loaded_through for coverage in coverages} - {None})
        open_ended = any(coverage.loaded_through is None for coverage in coverages)
        transactions = ledger.transactions(starts[0], None if open_ended else ends[-1])
        time_filter_cols = ["dtmdate", "loaded_at"] if ends else ["dtmdate"]
        bucket_totals = transactions.totals(
            bucketize(
                col("dtmdate"), [timestamp_literal(start) for start in starts]
            ).alias("date_band"),
            bucketize(
                col("loaded_at"),
                [timestamp_literal(end + _ONE_MICROSECOND) for end in ends],
            ).alias("load_band"),
            row_bytes=_row_bytes(coverages),
            **{name: F.min(name) for name in time_filter_cols},
        )
        count = F.sum("count_transactions")
        metrics = struct(
            mean_from_sum(F.sum("total_amount"), count).alias("mean"),
            count.alias("count"),
        )
        scenario_indices = sequence(lit(0), lit(len(coverages) - 1))
        metrics_by_scenario = transform(
            scenario_indices, lambda index: try_element_at("figures", index)
        )
        baselines = (
            _explode_by_scenario(bucket_totals.repartition("accountid"), coverages)
            .groupBy("accountid", "scenario")
            .agg(metrics.alias("figures"))
            .groupBy("accountid")
            .agg(
                map_from_entries(collect_list(struct("scenario", "figures"))).alias(
                    "figures"
                )
            )
            .select(
                "accountid",
                metrics_by_scenario["mean"].alias("means"),
                metrics_by_scenario["count"].alias("counts"),
            )
        )
        return cls(transactions, coverages, baselines)

    def checkpointed(self) -> Scenarios:
        """Return a copy with checkpointed baselines, so multiple actions can reuse them."""
        return replace(self, baselines=checkpoint(self.baselines))

    @cached_property
    def transaction_counts(self) -> list[int]:
        """The number of transactions in each scenario."""
        counts = dict(
            self.baselines.select(posexplode("counts"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        return [counts.get(index) or 0 for index in range(len(self.coverages))]

    def rows(self) -> DataFrame:
        """Return all transactions since the earliest start, with the means that :meth:`deviation` needs."""
        return self.transactions.rows(self._means, row_bytes=self._row_bytes)

    def deviation(self, scenario_index: int) -> Column:
        """Return a row's percent deviation in one scenario, or null if the scenario does not cover the row."""
        is_covered = is_within_coverage(self.coverages[scenario_index])
        return when(
            is_covered, percent_deviation("amount", col("means")[scenario_index])
        )

    def candidates(self, threshold: float) -> DataFrame:
        """Pre-filter :meth:`rows` by ``threshold`` against each account's lowest mean; no other row can qualify."""
        return self.transactions.rows_meeting(
            may_meet_threshold(threshold, array_min("means")),
            self._means,
            self._row_bytes,
        )

    def anomalies(self, thresholds: Sequence[float]) -> DataFrame:
        """Return one row per ``scenario`` and anomaly, using each scenario's threshold."""
        scenario = col("scenario")
        candidates = self.candidates(min(thresholds))
        # Candidates are skewed towards the newest files, so repartition them evenly before the explode.
        spark = candidates.sparkSession
        num_partitions = max(
            sum(self.transaction_counts) // _TRANSACTIONS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        candidates = candidates.repartition(
            min(num_partitions, get_shuffle_partitions(spark))
        )
        exploded_df = _explode_by_scenario(candidates, self.coverages).withColumn(
            "avg_amount", col("means")[scenario]
        )
        threshold = lit([float(value) for value in thresholds])[scenario]
        return (
            with_deviation(exploded_df)
            .where(meets_threshold(threshold))
            .select("scenario", *ANOMALIES_SCHEMA.names)
        )

    @property
    def _means(self) -> DataFrame:
        return self.baselines.select(
            "accountid", "means", array_max("counts").alias("count_transactions")
        )

    @property
    def _row_bytes(self) -> int:
        return _row_bytes(self.coverages)


def _row_bytes(coverages: Sequence[Coverage]) -> int:
    """Estimate the size in bytes of an account row that holds one mean per coverage window."""
    return ROW_BYTES + _BYTES_PER_MEAN * len(coverages)


def _explode_by_scenario(df: DataFrame, coverages: Sequence[Coverage]) -> DataFrame:
    """Explode each row into one row per ``scenario`` that covers it."""
    scenario = col("scenario")
    since = array(*(timestamp_literal(coverage.since) for coverage in coverages))[
        scenario
    ]
    is_covered = col("dtmdate") >= since
    if any(coverage.loaded_through for coverage in coverages):
        load_cutoffs = array(
            *(
                timestamp_literal(coverage.loaded_through or datetime.max)
                for coverage in coverages
            )
        )
        is_covered &= col("loaded_at") <= load_cutoffs[scenario]
    scenario_indices = sequence(lit(0), lit(len(coverages) - 1))
    return df.withColumn("scenario", explode(scenario_indices)).where(is_covered)
