"""Queries of ``(spark, data_dir)`` that run the text operators on a dataset with production parameters.

Where an operator outputs full text or token ids, the query returns a digest. Where a result can be expressed
in SQL, a ``<NAME>_SQL`` constant next to the query provides a brute-force DuckDB reference implementation.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from tallywatch.llm.decontamination import find_contamination
from tallywatch.llm.html_extraction import extract_main_text
from tallywatch.llm.language_id import LanguageModels, identify_language
from tallywatch.llm.near_dedup import find_near_duplicates
from tallywatch.llm.packing import pack_documents
from tallywatch.llm.pii import replace_personal_data
from tallywatch.llm.quality import evaluate_quality, build_language_references
from tallywatch.llm.shingles import SimilarityConfig
from tallywatch.llm.substring_dedup import remove_duplicate_substrings
from tallywatch.llm.token_files import read_tokens, write_tokens
from tallywatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tallywatch.llm.toxicity import ToxicityChain, score_toxicity
from tallywatch.llm.words import WORD_PATTERN
from tallywatch.sources.folder import Folder

SURROGATE_KEY_VARIABLE = "TALLYWATCH_SURROGATE_KEY"
# This key is public, so use it only for trying out the queries.
EXAMPLE_SURROGATE_KEY = "example"

_LOWER_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files, read them back, and return each document's position and checksum."""
    folder = Folder.scratch(spark)
    encoder = TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
    write_tokens(table(spark, data_dir, "documents"), folder, encoder)
    return read_tokens(folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pack_by_language(docs: DataFrame) -> DataFrame:
    """Pack documents by language into sequences of 2,048 tokens."""
    encoder = TextEncoder(resolve_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pack_documents(
        docs,
        encoder,
        capacity=2048,
        together=["lang"] if "lang" in docs.columns else [],
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the position and checksum of each chunk produced by :func:`pack_by_language`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_by_language(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing lexically similar documents into training sequences."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the words and benchmark items matched in each document by 10-gram overlap."""
    contamination_df = find_contamination(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark WHERE width > 0),
wanted AS (
    SELECT item_id, unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run FROM items),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN wanted USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        table(spark, data_dir, "documents"), window=13
    )
    remaining_words = regexp_extract_all(
        coalesce("text", lit("")), lit(WORD_PATTERN), 0
    )
    return deduplicated_df.withColumn("words", remaining_words).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, len(words) - 11)]) AS run
    FROM docs),
removed AS (
    SELECT doc_id, unnest(range(start, start + 13)) AS place
    FROM (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    predictions_df = identify_language(
        docs, LanguageModels.fit(docs.where(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def get_surrogate_key() -> str:
    """Return the secret key for PII surrogates from the environment, falling back to the example key."""
    return os.environ.get(SURROGATE_KEY_VARIABLE, EXAMPLE_SURROGATE_KEY)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    pseudonymized_df = replace_personal_data(
        table(spark, data_dir, "documents"), get_surrogate_key()
    )
    return pseudonymized_df.select("doc_id", "text", "n_replaced")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit a classifier chain on the dataset's two labeled categories: spam (quality 0) and toxic."""
    return ToxicityChain.fit(
        docs, labels.withColumn("spam", 1 - col("quality")), ["spam", "toxic"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its ``toxic`` flag."""
    docs = table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity_chain(docs, table(spark, data_dir, "labels"))
    )
    return scored_df.select("doc_id", "toxic", "toxic_score", "spam_score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 80% Jaccard similarity on word bigrams."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language reference, and ``kept`` flag."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, build_language_references(docs)).drop("text", "lang")
