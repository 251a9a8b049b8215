"""Roll up signed net amounts by account ID, account number, account name and exact accounting timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallywatch.config import year_before
from tallywatch.functions.text import count_text, to_fixed_width, money_text
from tallywatch.operators.ledger import Ledger
from tallywatch.operators.ordering import get_top_n_rows
from tallywatch.schemas import LONG, NET_TOTAL, STRING, TIMESTAMP, schema
from tallywatch.session import checkpoint

ROLLUP_KEY = ("accountid", "accountnumber", "account", "dtmdate")
ROLLUP_SCHEMA = schema(
    accountid=LONG,
    accountnumber=STRING,
    account=STRING,
    dtmdate=TIMESTAMP,
    amount=NET_TOTAL,
)

# Row limit and account column width for the health check preview.
HEALTH_CHECK_ROWS = 5
ACCOUNT_NAME_WIDTH = 30


def roll_up(ledger: Ledger, read_once: bool = False) -> DataFrame:
    """Sum postings by rollup key. Account names are joined after aggregation to avoid shuffling them per posting.

    If that join needs salting, detecting hot accounts takes a second scan of the postings. With
    ``read_once``, the sums are checkpointed eagerly and hot accounts are detected from them instead.
    """
    sums = ledger.postings.groupBy("accountid", "accountnumber", "dtmdate").agg(
        F.sum("amount").alias("amount")
    )
    if read_once and not ledger.catalogue.size.fits_broadcast(sums.sparkSession):
        sums = checkpoint(sums)
        ledger = Ledger(sums, ledger.catalogue)
    account_names = ledger.catalogue.names.groupBy("accountid", "account").agg(
        count("*").alias("copies")
    )
    amount = (col("amount") * col("copies")).cast(NET_TOTAL)
    return ledger.attach(sums, account_names).select(
        *ROLLUP_KEY, amount.alias("amount")
    )


def filter_last_year(ledger: Ledger, as_of: datetime) -> Ledger:
    """Filter postings to the rollup view's range: from one calendar year before ``as_of``, with no upper bound."""
    return ledger.since(year_before(as_of))


def latest(rollup: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the latest accounting timestamps."""
    return get_top_n_rows(
        rollup,
        limit,
        descending=["dtmdate"],
        ascending=["accountid", "accountnumber", "account"],
    )


def build_health_report(rollup: DataFrame) -> DataFrame:
    """Return the rollup's latest rows and total row count, formatted for console output."""
    # Referencing the amounts gives the count the same upstream shuffle as the latest rows, so Spark reuses the exchange.
    row_count = count("amount") + count_if(col("amount").isNull())
    return (
        latest(rollup, HEALTH_CHECK_ROWS)
        .withColumn("total_rows", rollup.agg(row_count).scalar())
        .select(
            "row_no",
            "total_rows",
            count_text(col("total_rows")).alias("total_text"),
            "accountid",
            "accountnumber",
            to_fixed_width(col("account"), ACCOUNT_NAME_WIDTH).alias("account_text"),
            "dtmdate",
            money_text(col("amount")).alias("amount_text"),
        )
    )
