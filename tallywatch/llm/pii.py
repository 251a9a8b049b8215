"""PII pseudonymization using only built-in Spark expressions.

Names, e-mail, IP and MAC addresses, telephone, card, bank and social security numbers, and secrets are replaced with
surrogates of the same kind, gender, script and format. An entity maps to the same surrogate throughout the corpus,
regardless of formatting. Surrogates are unique per entity and never equal another entity's real value.

Each surrogate is derived from the key, the entity and an attempt number, which is 0 unless there was a collision.
Only distinct entities are shuffled to check for collisions, and only the rare retries are joined to the texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from tallywatch.functions.amounts import total
from tallywatch.llm.columns import make_unique_column_name, with_struct_fields
from tallywatch.llm.pii_entities import (
    GivenNames,
    bind_once,
    normalize_mention,
    build_mention_pattern,
)
from tallywatch.llm.pii_surrogates import generate_surrogate, apply_mention_format
from tallywatch.operators.joins import TableSize, lookup_join
from tallywatch.session import checkpoint


def replace_personal_data(
    docs: DataFrame, key: str, names: GivenNames = GivenNames()
) -> DataFrame:
    """Replace every PII mention in ``text`` with a surrogate and add the replacement count as ``n_replaced``.

    Keep ``key`` secret: anyone who has it can verify guesses of the original values. Texts without mentions,
    including null and empty ones, are unchanged. Long texts are searched in full. Results do not depend on
    ``doc_id``, so identical texts get identical results. If entities collide on a surrogate, the one that sorts
    first keeps it. Empty input produces empty output.
    """
    if not key:
        raise ValueError("surrogates need a key")
    text = col("text")
    mentions = array_distinct(
        regexp_extract_all(text, build_mention_pattern(text, names), 0)
    )
    text_entities = docs.select(_text_digest(), explode(mentions).alias("mention"))
    text_entities = checkpoint(
        text_entities.select(
            "text_digest", normalize_mention(col("mention"), names).alias("entity")
        )
    )

    retried_entities = (
        assign_surrogates(text_entities, key)
        .where(col("attempt") > 0)
        .select("entity.*", "attempt")
    )
    retries_col = make_unique_column_name(docs, "retries")
    docs = _with_retry_attempts(docs, text_entities, retried_entities, retries_col)

    def replace_mention(mention: Column) -> Column:
        def build_replacement(entity: Column) -> Column:
            attempt = coalesce(try_element_at(col(retries_col), entity), lit(0))
            return bind_once(
                generate_surrogate(entity, attempt, key),
                lambda surrogate: apply_mention_format(mention, entity, surrogate),
            )

        return bind_once(normalize_mention(mention, names), build_replacement)

    def rewrite_text(pattern: Column, mentions: Column) -> Column:
        segments = split(text, pattern)
        num_replaced = greatest(size(mentions), lit(0)).cast("long")
        parts = zip_with(
            segments,
            transform(mentions, replace_mention),
            lambda segment, replacement: concat_ws("", segment, replacement),
        )
        rewritten = when(num_replaced > 0, array_join(parts, "")).otherwise(text)
        return struct(rewritten.alias("text"), num_replaced.alias("n_replaced"))

    def find_and_replace(pattern: Column) -> Column:
        return bind_once(
            regexp_extract_all(text, pattern, 0),
            lambda mentions: rewrite_text(pattern, mentions),
        )

    return with_struct_fields(
        docs, bind_once(build_mention_pattern(text, names), find_and_replace)
    ).drop(retries_col)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return each distinct ``entity`` with its ``surrogate`` and the ``attempt`` that produced it.

    Each iteration generates a candidate for every pending entity. A candidate is rejected if it equals a real
    value, is already assigned, or was also generated for an entity that sorts earlier.
    """
    kind = col("entity.kind")
    value = col("entity.value")
    pending = checkpoint(entities.select("entity").distinct())
    used_values = pending.select(kind, value.alias("surrogate"))
    assignments = []
    for attempt in count():
        candidates = pending.select(
            "entity",
            kind,
            generate_surrogate(col("entity"), lit(attempt), key).alias("surrogate"),
        )
        available = candidates.join(used_values, ["kind", "surrogate"], "left_anti")
        assigned = checkpoint(
            available.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        assignments.append(
            assigned.select("entity", "surrogate", lit(attempt).alias("attempt"))
        )
        used_values = used_values.union(assigned.select("kind", "surrogate"))
        pending = checkpoint(pending.join(assigned, "entity", "left_anti"))
        if not pending.count():
            return reduce(DataFrame.union, assignments)


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("text_digest")


def _with_retry_attempts(
    docs: DataFrame,
    text_entities: DataFrame,
    retried_entities: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add an entity-to-attempt map to texts that mention retried entities. If these are few, no text is shuffled."""
    retried_mentions = lookup_join(
        text_entities.select("text_digest", "entity.*"),
        retried_entities,
        ["kind", "value"],
        spread=["text_digest"],
    )
    entries = collect_set(struct(struct("kind", "value"), "attempt"))
    retry_maps = checkpoint(
        retried_mentions.groupBy("text_digest").agg(
            map_from_entries(entries).alias(output_col)
        )
    )
    lookup_size = TableSize(
        *retry_maps.agg(
            total(size(output_col)), total(octet_length(col(output_col).cast("string")))
        ).first()
    )
    keyed_docs = docs.select(_text_digest(), "doc_id", struct("*").alias("row"))
    return lookup_join(
        keyed_docs, retry_maps, ["text_digest"], "left", ["doc_id"], lookup_size
    ).select("row.*", output_col)
