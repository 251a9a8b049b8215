"""Near-duplicate detection using banded min-max hashing (LSH) and exact verification.

Any two documents that share a bucket are either compared on their full shingle sets or connected transitively,
without materializing all pairs in the bucket:

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them from then on.
2. Every bucket member is compared with the bucket's pivot (its lowest id). This resolves a group of duplicates of
   any size in linear time.
3. In buckets that still span multiple components, members outside the largest component are compared with all
   others. Members are split into blocks of bounded size, and each block pair emits at most one edge per member.

Boilerplate shared by many different documents creates oversized buckets of dissimilar members, on which step 3
would take quadratic time. These buckets are first pruned in linear time: counting the shingles that also occur in
another component identifies the documents that cannot reach the similarity threshold.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallywatch.llm.components import find_connected_components
from tallywatch.llm.shingles import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, SimilarityConfig
from tallywatch.llm.tasks import Columns, per_group, make_struct_udf
from tallywatch.operators.joins import lookup_join
from tallywatch.session import checkpoint

BLOCK_BYTES = 1 << 20
# Minimum size counted for a text, which bounds the number of texts per block.
_LEAST_BYTES = 2048
# Above this many blocks, counting a bucket's shingles is cheaper than pairing its blocks. The edges are the same.
_CROWDED_BLOCKS = 4

_LINKS = pa.schema({"doc_id": pa.int64(), "component_id": pa.int64()})


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each row.

    Null texts and texts without words have no shingles and are never linked. Long texts are not truncated. Rows with
    a null ``doc_id`` are never linked, have a null component and are kept. Rows that share a ``doc_id`` are treated
    as one document with the union of their edges. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    sketch_udf = make_struct_udf(docs.sparkSession, similarity.sketch, SKETCH_SCHEMA)
    sketches = checkpoint(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    candidates = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))

    originals = checkpoint(
        _get_min_doc_id_per_shared_key(candidates, "digest", "original")
    )
    candidates = lookup_join(candidates, originals, ["digest"], "left", ["doc_id"])
    is_duplicate = coalesce(col("doc_id") != col("original"), lit(False))
    members = candidates.where(~is_duplicate).select(
        "doc_id", explode("buckets").alias("bucket")
    )
    pivots = checkpoint(_get_min_doc_id_per_shared_key(members, "bucket", "pivot"))
    members = checkpoint(lookup_join(members, pivots, ["bucket"], spread=["doc_id"]))
    texts = checkpoint(
        texts.join(members.select("doc_id").distinct(), "doc_id").distinct()
    )

    members = members.where(col("doc_id") != col("pivot"))
    duplicate_edges = candidates.where(is_duplicate).select("doc_id", "original")
    components = find_connected_components(
        duplicate_edges.union(_find_pivot_edges(members, texts, similarity))
    )
    cross_edges = checkpoint(
        _find_cross_component_edges(
            _with_component_id(members, components), texts, similarity, block_bytes
        )
    )
    if not cross_edges.isEmpty():
        components = find_connected_components(components.union(cross_edges))
    labelled = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return, unchanged, the rows with the lowest ``doc_id`` in each group found by :func:`find_near_duplicates`."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)


def _get_min_doc_id_per_shared_key(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return the minimum ``doc_id``, aliased as ``name``, for each ``key`` shared by multiple documents."""
    id_bounds = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), F.max("doc_id").alias("highest")
    )
    return id_bounds.where(col(name) < col("highest")).drop("highest")


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a (``doc_id``, ``pivot``) edge for each member that is similar to its bucket's pivot."""
    pairs = checkpoint(members.select("doc_id", "pivot").distinct())
    pairs = lookup_join(
        pairs, texts.toDF("pivot", "pivot_text"), ["pivot"], spread=["doc_id"]
    ).join(texts, "doc_id")
    compare_udf = make_struct_udf(
        members.sparkSession,
        similarity.compare_pairs,
        pa.schema({"similar": pa.bool_()}),
    )
    return pairs.where(compare_udf("text", "pivot_text")["similar"]).select(
        "doc_id", "pivot"
    )


def _find_cross_component_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return edges between components that have similar documents in the same bucket."""
    doc_sizes = texts.groupBy("doc_id").agg(
        F.sum(greatest(octet_length("text"), lit(_LEAST_BYTES))).alias("bytes")
    )
    members = members.join(doc_sizes, "doc_id").withColumn("party", col("component_id"))
    members, buckets = _filter_to_unresolved_buckets(members, block_bytes)
    is_oversized = col("other_blocks") > _CROWDED_BLOCKS
    if not buckets.where(is_oversized).isEmpty():
        pruned = _prune_candidates(
            checkpoint(members.where(is_oversized)), texts, similarity
        )
        members, _ = _filter_to_unresolved_buckets(
            members.where(~is_oversized).unionByName(pruned), block_bytes
        )
    block_pairs = members.select(
        "doc_id", "component_id", "bucket", inline(_member_block_pairs())
    )

    def find_edges(block_pair: pa.RecordBatch) -> Columns:
        component_ids = block_pair["component_id"].to_numpy()
        merged_ids = similarity.connect(block_pair["text"], component_ids)
        return {
            "doc_id": component_ids[merged_ids < component_ids],
            "component_id": merged_ids[merged_ids < component_ids],
        }

    return per_group(
        block_pairs.join(texts, "doc_id"),
        ["bucket", "low_block", "high_block"],
        find_edges,
        _LINKS,
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter oversized buckets to the members that could be similar to a member of another component.

    Two sets with Jaccard similarity t overlap in at least t of the larger set and 2t / (1 + t) of the smaller.
    Documents whose overlap with all other components combined is below the first bound are dropped. Those below
    the second bound cannot be similar to each other, so they are grouped under a null ``party``.
    """
    shingle_udf = make_struct_udf(
        members.sparkSession, similarity.hashed_set, SHINGLE_SET_SCHEMA
    )
    shingle_sets = texts.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    shingle_sets = checkpoint(
        shingle_sets.select(
            "doc_id", "component_id", shingle_udf("text")["shingles"].alias("shingles")
        )
    )
    shingle = explode("shingles").alias("shingle")
    component_shingles = shingle_sets.select(
        col("component_id").alias("doc_id"), shingle
    )
    shared_shingles = checkpoint(
        _get_min_doc_id_per_shared_key(component_shingles, "shingle", "holder")
    )

    doc_shingles = shingle_sets.select(
        "doc_id", xxhash64("shingles").alias("set"), "shingles"
    ).select("doc_id", "set", shingle)
    doc_shingles = lookup_join(
        doc_shingles, shared_shingles, ["shingle"], "left", ["doc_id"]
    )
    overlap = count("holder")
    set_size = count("*")
    threshold_pct = similarity.percent
    eligibility = doc_shingles.groupBy("doc_id", "set").agg(
        (100 * overlap >= threshold_pct * set_size).alias("as_larger"),
        ((100 + threshold_pct) * overlap >= 2 * threshold_pct * set_size).alias(
            "as_smaller"
        ),
    )
    eligibility = (
        eligibility.where("as_larger")
        .groupBy("doc_id")
        .agg(bool_or("as_smaller").alias("as_smaller"))
    )
    party = when(col("as_smaller"), col("party"))
    return (
        members.join(eligibility, "doc_id")
        .withColumn("party", party)
        .drop("as_smaller")
    )


def _filter_to_unresolved_buckets(
    members: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of unresolved buckets, joined to their bucket's columns, and the buckets themselves."""
    members = checkpoint(
        members.select("doc_id", "component_id", "party", "bucket", "bytes")
    )
    buckets = checkpoint(_find_unresolved_buckets(members, block_bytes))
    return lookup_join(members, buckets, ["bucket"], spread=["doc_id"]), buckets


def _find_unresolved_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return buckets with more than one ``party``, with the largest as ``core`` and block counts for it and the rest.

    A ``party`` is a group of members that need not be compared with each other, such as a component. Similar texts
    collide in many bands, so buckets with identical members are deduplicated.
    """
    party_stats = members.groupBy("bucket", "party").agg(
        F.sum("bytes").alias("bytes"), bit_xor(xxhash64("doc_id")).alias("members")
    )
    buckets = party_stats.groupBy("bucket").agg(
        F.max(struct("bytes", "party"))["party"].alias("core"),
        ceil(F.max("bytes") / block_bytes).alias("core_blocks"),
        ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("other_blocks"),
        bit_xor("members").alias("members"),
    )
    min_bucket = F.min(struct("bucket", "core", "core_blocks", "other_blocks"))
    return (
        buckets.where(col("other_blocks") > 0)
        .groupBy("members")
        .agg(min_bucket.alias("one"))
        .select("one.*")
    )


def _member_block_pairs() -> Column:
    """Return the block pairs a member belongs to. Core blocks are numbered last and never paired with each other."""
    other_blocks = col("other_blocks")
    core_blocks = col("core_blocks")
    doc_hash = xxhash64("doc_id")
    in_core = col("party").eqNullSafe(col("core"))
    block = when(in_core, other_blocks + pmod(doc_hash, core_blocks)).otherwise(
        pmod(doc_hash, other_blocks)
    )
    paired_blocks = array_remove(
        sequence(
            lit(0),
            when(in_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
        ),
        block,
    )

    def make_block_pair(paired_block: Column) -> Column:
        return struct(
            least(block, paired_block).alias("low_block"),
            greatest(block, paired_block).alias("high_block"),
        )

    return transform(paired_blocks, make_block_pair)
