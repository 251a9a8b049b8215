"""Helpers for building small test corpora. All texts, names and numbers in this directory are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Ünï cödé 😀 漢字 x",
    "a\x00b\x1fc\r\nd",
    "la " * 300,
]
SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mo ra".split(),
    "bb": "sch ung ein ber keit ich au ver ß ö".split(),
    "cc": "ção lhe nha que ão es de ri mu çu".split(),
}


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(spark, enumerate(texts))


def index_by_doc_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    """Generate words in a synthetic language, where single syllables act as function words."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 3, 4, 5])))
        for _ in range(num_words)
    ]
