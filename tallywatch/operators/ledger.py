"""Postings joined to the account catalogue, with the join deferred as long as possible.

Logically every job starts from the inner join of the two tables: unknown accounts are dropped, and an
account listed twice duplicates its postings. Keeping the tables separate lets totals be aggregated *before*
that join, and lets names and per-account metrics be added to the postings in a single join. The postings are
then shuffled at most once, and not at all if the catalogue is small enough to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallywatch.config import Coverage
from tallywatch.functions.amounts import mean_from_sum, net_amount
from tallywatch.functions.times import timestamp_literal
from tallywatch.operators.joins import (
    ROW_BYTES,
    HotKeys,
    TableSize,
    get_broadcast_threshold,
)
from tallywatch.schemas import NET_TOTAL
from tallywatch.session import checkpoint

TRANSACTION_COLUMNS = ("accountid", "accountnumber", "account", "dtmdate", "amount")
# Listings are sorted by account and time; the other columns are only tie-breakers.
LISTING_ORDER = ("accountid", "dtmdate", "amount", "accountnumber", "account")
# The ledger has no primary key. These columns identify a posting across runs.
POSTING_KEY = ("accountid", "dtmdate", "amount")
# Distinguishes duplicate postings so they can be distributed across tasks. Never included in results.
ROW_INDEX = "row_index"


def is_within_coverage(coverage: Coverage) -> Column:
    """Return a predicate that matches postings within ``coverage``."""
    in_date_range = col("dtmdate") >= timestamp_literal(coverage.since)
    if coverage.loaded_through is None:
        return in_date_range
    return in_date_range & (
        col("loaded_at") <= timestamp_literal(coverage.loaded_through)
    )


class Catalogue:
    """The account catalogue. Its size is computed lazily and cached."""

    def __init__(self, accounts: DataFrame) -> None:
        valid_accounts = accounts.where(col("accountid").isNotNull())
        self.names = valid_accounts.select(
            "accountid", col("description").alias("account")
        )

    @cached_property
    def listings(self) -> DataFrame:
        """One row per account, with its number of catalogue entries in ``copies``."""
        return self.names.groupBy("accountid").agg(F.count("*").alias("copies"))

    @cached_property
    def size(self) -> TableSize:
        """The catalogue's size, which also bounds any table with at most one row per catalogue row."""
        return TableSize.of(self.names)


@dataclass(frozen=True)
class Ledger:
    """A set of postings, each with its net ``amount``, and their account catalogue.

    ``index_column`` names a source column for :data:`ROW_INDEX` that is stable across reads.
    """

    postings: DataFrame
    catalogue: Catalogue
    index_column: str | None = None
    # Hot key cache specific to these postings; derived ledgers start with an empty cache.
    _known: dict[str, HotKeys] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, postings: DataFrame, accounts: DataFrame | Catalogue) -> Ledger:
        """Build a ledger from a postings table and an accounts table or catalogue."""
        catalogue = accounts if isinstance(accounts, Catalogue) else Catalogue(accounts)
        index_column = ROW_INDEX if ROW_INDEX in postings.columns else None
        return cls(postings.withColumn("amount", net_amount()), catalogue, index_column)

    def where(self, condition: Column) -> Ledger:
        """Filter to postings that match ``condition``."""
        return replace(self, postings=self.postings.where(condition))

    def since(self, start: datetime) -> Ledger:
        """Filter to postings dated on or after ``start``, with no upper bound."""
        return self.where(is_within_coverage(Coverage(start)))

    def debits(self) -> Ledger:
        """Filter to postings with a positive amount."""
        return self.where(col("amount") > 0)

    def mirrored(self) -> Ledger:
        """Negate all amounts, so that net credits are positive."""
        return replace(
            self, postings=self.postings.withColumn("amount", -col("amount"))
        )

    def transactions(
        self, since: datetime, loaded_through: datetime | None = None
    ) -> Ledger:
        """Return the input for detection: net debits dated on or after ``since``, including post-dated ones."""
        return self.where(is_within_coverage(Coverage(since, loaded_through))).debits()

    def totals(
        self, *periods: Column, row_bytes: int | None = None, **extra_aggs: Column
    ) -> DataFrame:
        """``count_transactions`` and ``total_amount`` of the joined rows, per account and ``periods``.

        ``periods`` must have few values per account, as days or months do. ``others`` are further
        aggregates; they see each posting once, however often its account is listed.

        Give ``row_bytes`` if a row of that size per account will be joined back to the postings. The counts then
        also tell which accounts are busy, as those of :meth:`baseline_totals` do.
        """
        sums = self._sums(*periods, **extra_aggs)
        if row_bytes is not None and not self._can_broadcast(row_bytes):
            sums = checkpoint(sums)
            self._known["hot_accounts"] = HotKeys.of(
                sums, ["accountid"], weight="count_transactions"
            )
        return join_totals_to_catalogue(sums, self.catalogue)

    def baseline_totals(self, **extra_aggs: Column) -> DataFrame:
        """Compute :meth:`totals` per account, for joining back to the postings.

        If that join needs salting, the counts are reused to detect hot accounts, which saves a scan. They are
        computed before the catalogue join, because postings of unknown accounts are shuffled too.
        """
        sums = self._sums(**extra_aggs)
        if not self._can_broadcast(ROW_BYTES):
            sums = checkpoint(sums)
            self._known["hot_accounts"] = HotKeys.of(
                sums, ["accountid"], weight="count_transactions"
            )
        return join_totals_to_catalogue(sums, self.catalogue)

    def _sums(self, *periods: Column, **extra_aggs: Column) -> DataFrame:
        return self.postings.groupBy("accountid", *periods).agg(
            *partial_totals(), *(expr.alias(name) for name, expr in extra_aggs.items())
        )

    def means(self) -> DataFrame:
        """Each account's ``avg_amount`` and ``count_transactions``."""
        return self.baseline_totals().select(
            "accountid", mean_from_sum().alias("avg_amount"), "count_transactions"
        )

    def rows(
        self,
        account_metrics: DataFrame | None = None,
        how: str = "inner",
        row_bytes: int = ROW_BYTES,
    ) -> DataFrame:
        """Return the postings joined to their ``account`` name and the columns of ``account_metrics``."""
        account_names = self.catalogue.names
        if account_metrics is None:
            return self.attach(self.indexed_postings(), account_names)
        return self.attach(
            self.indexed_postings(row_bytes),
            account_names.join(account_metrics, "accountid", how),
            row_bytes,
        )

    def rows_meeting(
        self, condition: Column, baselines: DataFrame, row_bytes: int = ROW_BYTES
    ) -> DataFrame:
        """Return the :meth:`rows` that match a ``condition`` on the posting and its account's ``baselines``.

        If the baselines are too large to broadcast, those of the hottest accounts still fit: at most n accounts
        have more than 1/n of the total ``count_transactions``. Their postings are filtered before the shuffle.
        """
        max_broadcast_rows = (
            get_broadcast_threshold(self.postings.sparkSession) // row_bytes
        )
        if max_broadcast_rows < 1 or self._can_broadcast(row_bytes):
            return self.rows(baselines, row_bytes=row_bytes).where(condition)
        baselines = checkpoint(baselines)
        count = col("count_transactions")
        hot_baselines = baselines.where(
            count > baselines.agg(F.sum(count) / max_broadcast_rows).scalar()
        )
        postings = self.indexed_postings(row_bytes)
        prefiltered = postings.join(
            broadcast(hot_baselines), "accountid", "left"
        ).where(count.isNull() | condition)
        dimension = self.catalogue.names.join(baselines, "accountid")
        return self.attach(
            prefiltered.select(*postings.columns), dimension, row_bytes
        ).where(condition)

    def indexed_postings(self, row_bytes: int = ROW_BYTES) -> DataFrame:
        """Return the postings with a :data:`ROW_INDEX`. Its source column is read only if joins need salting."""
        needs_index = self.index_column and not self._can_broadcast(row_bytes)
        return self.postings.withColumn(
            ROW_INDEX, col(self.index_column) if needs_index else lit(0)
        )

    def attach(
        self, df: DataFrame, dimension: DataFrame, row_bytes: int = ROW_BYTES
    ) -> DataFrame:
        """Inner-join ``df``, derived from these postings, to a ``dimension`` with no more rows than the catalogue.

        ``row_bytes`` must cover one row of ``dimension``, excluding the account name.
        """
        if self._can_broadcast(row_bytes):
            return df.join(broadcast(dimension), "accountid")
        if "hot_accounts" not in self._known:
            self._known["hot_accounts"] = HotKeys.of(self.postings, ["accountid"])
        salt_cols = [
            name
            for name in ("dtmdate", "amount", "cents", ROW_INDEX)
            if name in df.columns
        ]
        return self._known["hot_accounts"].join(df, dimension, "inner", salt_cols)

    def _can_broadcast(self, row_bytes: int) -> bool:
        return self.catalogue.size.fits_broadcast(self.postings.sparkSession, row_bytes)


def partial_totals() -> list[Column]:
    """Return the count and sum aggregates for postings before the catalogue join."""
    return [
        F.count("*").alias("count_transactions"),
        F.sum("amount").alias("total_amount"),
    ]


def join_totals_to_catalogue(sums: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Convert :func:`partial_totals` to the totals that aggregating after the catalogue join would produce."""
    entry_count = col("copies")
    scaled_totals = {
        "count_transactions": col("count_transactions") * entry_count,
        "total_amount": (col("total_amount") * entry_count).cast(NET_TOTAL),
    }
    return (
        sums.join(catalogue.listings, "accountid")
        .withColumns(scaled_totals)
        .drop("copies")
    )
