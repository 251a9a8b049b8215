"""Connected components of a document graph, each labelled by its lowest id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tallywatch.operators.joins import TableSize, lookup_join
from tallywatch.session import checkpoint


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each id in the two-column ``pairs_df`` connected to a lower id.

    In each iteration a node takes its lowest neighbour as its parent and then shortcuts to its grandparent, while
    its other edges are rewired to their endpoints' parents (Liu and Tarjan, 2019). The iteration count is logarithmic
    in component size; mostly star-shaped graphs, such as duplicate clusters, converge in two or three iterations.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = _edges(
        pairs_df.withColumn("moved", lit(True)), col(src_col), col(dst_col)
    )
    while True:
        num_edges, num_changed = edges_df.agg(count("*"), count_if("moved")).first()
        if not num_changed:
            return edges_df.select(
                col("high").alias("doc_id"), col("low").alias("component_id")
            )
        parents_df = checkpoint(edges_df.groupBy("high").agg(F.min("low")))
        edges_df = lookup_join(
            edges_df,
            parents_df.toDF("low", "onward"),
            ["low"],
            "left",
            ["high"],
            TableSize(num_edges),
        )
        edges_df = edges_df.join(parents_df.toDF("high", "parent"), "high")
        is_parent_edge = col("low") == col("parent")
        edges_df = edges_df.withColumn(
            "moved", ~is_parent_edge | col("onward").isNotNull()
        )
        edges_df = _edges(
            edges_df,
            when(is_parent_edge, col("high")).otherwise(col("parent")),
            coalesce("onward", "low"),
        )


def _edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from ``high`` to ``low``, drop self-loops, deduplicate and checkpoint the result."""
    oriented_df = df.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low"), "moved"
    )
    deduped_df = (
        oriented_df.where(col("high") > col("low"))
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
    return checkpoint(deduped_df)
