"""Account families: connected components of account IDs linked transitively by shared account numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallywatch.functions.amounts import mean_from_sum, total
from tallywatch.functions.text import normalize_text
from tallywatch.operators.joins import TableSize, lookup_join
from tallywatch.operators.ledger import Ledger
from tallywatch.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected ``(a, b)`` edge list to its component's representative (``leader``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant fraction per iteration, so the
    number of iterations is logarithmic in component size, regardless of topology.
    """
    edges_df = checkpoint(_simplify_edges(edges_df))
    contractions: list[tuple[DataFrame, TableSize]] = []
    while num_edges := edges_df.count():
        representatives_df = checkpoint(
            _select_representatives(edges_df, seed=len(contractions))
        )
        size = TableSize(rows=2 * num_edges)
        contractions.append((representatives_df, size))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            edges_df = lookup_join(
                edges_df,
                representatives_df.toDF(endpoint, "leader"),
                [endpoint],
                spread=[other_endpoint],
                size=size,
            )
            edges_df = edges_df.select(other_endpoint, col("leader").alias(endpoint))
        edges_df = checkpoint(_simplify_edges(edges_df))

    components_df = edges_df.toDF("node", "leader")
    components_size = None
    for representatives_df, size in reversed(contractions):
        if components_size:
            joined_df = lookup_join(
                representatives_df,
                components_df.toDF("leader", "last"),
                ["leader"],
                "left",
                ["node"],
                components_size,
            )
            representatives_df = joined_df.select(
                "node", coalesce("last", "leader").alias("leader")
            )
        components_df = representatives_df
        components_size = size
    return components_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    normalized_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized_df.where(col("a") != col("b")).distinct()


def _select_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's representative: the node with the lowest hash among itself and its neighbours."""
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates_df.groupBy("node").agg(
        min_by("candidate", "hash").alias("leader")
    )


def find_account_families(postings_df: DataFrame) -> DataFrame:
    """Map each ``accountid`` in the postings to a ``leader`` that uniquely identifies its family.

    Account numbers are matched ignoring ASCII case and surrounding spaces; blank numbers create no edges.
    Accounts that share a number are linked to the lowest account ID among them rather than pairwise.
    """
    account_numbers_df = checkpoint(
        postings_df.where(col("accountid").isNotNull())
        .select("accountid", "accountnumber")
        .distinct()
        .select("accountid", normalize_text("accountnumber").alias("number"))
    )
    non_blank_df = account_numbers_df.where(col("number") != "")
    shared_numbers_df = (
        non_blank_df.groupBy("number")
        .agg(F.min("accountid").alias("lowest"), F.max("accountid").alias("highest"))
        .where(col("lowest") < col("highest"))
    )
    edges_df = lookup_join(
        non_blank_df, shared_numbers_df, ["number"], spread=["accountid"]
    ).select("lowest", "accountid")
    components_df = connected_components(edges_df.toDF("a", "b")).withColumnRenamed(
        "node", "accountid"
    )
    return (
        account_numbers_df.select("accountid")
        .distinct()
        .join(components_df, "accountid", "left")
        .withColumn("leader", coalesce("leader", "accountid"))
    )


def compute_family_baselines(postings_df: DataFrame, transactions: Ledger) -> DataFrame:
    """Return each account in ``postings_df`` with its family and the family's pooled transaction count and mean."""
    members_df = checkpoint(
        find_account_families(postings_df).join(
            transactions.totals(), "accountid", "left"
        )
    )
    families_df = members_df.groupBy("leader").agg(
        F.min("accountid").alias("family_id"),
        count("*").alias("family_size"),
        total("count_transactions").alias("count_transactions"),
        mean_from_sum(F.sum("total_amount"), F.sum("count_transactions")).alias(
            "avg_amount"
        ),
    )
    accounts_df = members_df.select("accountid", "leader")
    return lookup_join(
        accounts_df,
        families_df,
        ["leader"],
        spread=["accountid"],
        size=TableSize.of(members_df),
    ).drop("leader")
