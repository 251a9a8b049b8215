"""Creation and health checks of the rollup view."""

from __future__ import annotations

import logging
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import rollup
from tallywatch.operators.ledger import Ledger
from tallywatch.sources.dataset import create_empty_df

log = logging.getLogger(__name__)

_CREATE_VIEW_SQL = """
CREATE OR REPLACE VIEW {name} COMMENT 'Net amount per account and time over the last calendar year' AS
WITH sums AS (
    SELECT accountid, accountnumber, dtmdate, sum(coalesce(curdebit, 0) - coalesce(curcredit, 0)) AS net
    FROM {postings}
    WHERE dtmdate >= localtimestamp() - INTERVAL 1 YEAR
    GROUP BY ALL
), names AS (
    SELECT accountid, description AS account, count(*) AS copies FROM {accounts} GROUP BY ALL
)
SELECT accountid, accountnumber, account, dtmdate, CAST(net * copies AS DECIMAL(29,2)) AS amount
FROM sums JOIN names USING (accountid)
"""


def define_rollup_view(ledger: Ledger, as_of: datetime, view_name: str) -> None:
    """Create or replace a temporary view of the rollup for the year before ``as_of``."""
    rollup.roll_up(rollup.filter_last_year(ledger, as_of)).createOrReplaceTempView(
        view_name
    )


def store_rollup_view(
    spark: SparkSession, view_name: str, postings_table: str, accounts_table: str
) -> None:
    """Create or replace a persistent rollup view over catalog tables. Its cutoff is evaluated at query time."""
    for identifier in (view_name, postings_table, accounts_table):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", identifier):
            raise ValueError(f"not a plain table name: {identifier!r}")
    spark.sql(
        _CREATE_VIEW_SQL.format(
            name=view_name, postings=postings_table, accounts=accounts_table
        )
    )


def check_rollup_view(spark: SparkSession, view_name: str) -> DataFrame:
    """Return the view's row count and latest rows. If the view is missing, log a warning and return no rows."""
    if spark.catalog.tableExists(view_name):
        return rollup.build_health_report(spark.table(view_name))
    log.warning("the rollup view %s does not exist", view_name)
    return rollup.build_health_report(create_empty_df(spark, rollup.ROLLUP_SCHEMA))
