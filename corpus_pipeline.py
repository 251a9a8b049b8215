"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Null and empty texts pass every filter and are packed as a single EOS token;
see each operator for how it handles a null or duplicate ``doc_id``. Empty input produces empty output.

    spark-submit --py-files tallywatch.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

The command writes each stage's output to ``OUTPUT_DIR``. The final output is ``sequences``, the token ids used
for training. On restart, the pipeline resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallywatch.llm.decontamination import remove_contaminated
from tallywatch.llm.near_dedup import drop_near_duplicates
from tallywatch.llm.packing import assemble_training_sequences
from tallywatch.llm.pii import replace_personal_data
from tallywatch.llm.queries import (
    pack_by_language,
    build_packing_plan,
    get_surrogate_key,
    table,
    fit_toxicity_chain,
)
from tallywatch.llm.shingles import SimilarityConfig
from tallywatch.llm.toxicity import remove_toxic
from tallywatch.session import build_session
from tallywatch.sources.folder import Folder

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents, then drop the documents it flags."""
    return remove_toxic(
        docs, fit_toxicity_chain(docs, table(spark, data_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"), window=10)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts."""
    masked_df = replace_personal_data(
        docs.select("doc_id", "text", struct("*").alias("row")), get_surrogate_key()
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_replaced") > 0, length).otherwise(col("row.n_chars"))
        )
    return masked_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack lexically similar documents into 2,048-token sequences, returning one row per document chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared scratch folder."""
    return _run_stages(STAGES, data_dir, Folder.scratch(spark))


def build_sequences(data_dir: str, output: Folder) -> DataFrame:
    """Like :func:`run`, but write to ``output`` and assemble the packed chunks into rows of token ids."""

    def assemble_sequences(
        spark: SparkSession, docs: DataFrame, data_dir: str
    ) -> DataFrame:
        return assemble_training_sequences(pack_by_language(docs))

    return _run_stages(
        [*STAGES[:-1], ("sequences", assemble_sequences)], data_dir, output
    )


def _run_stages(stages: Sequence[Stage], data_dir: str, folder: Folder) -> DataFrame:
    """Run the stages that have no output in ``folder`` yet. Each output is published atomically."""
    spark = folder.spark
    docs = table(spark, data_dir, "documents")
    lineage = {"data_dir": Folder(spark, data_dir).uri}
    for name, stage in stages:
        stage_output = folder / name
        if not stage_output.exists():
            with stage_output.publishing() as staging_dir:
                stage(spark, docs, data_dir).write.parquet(staging_dir.path)
                staging_dir.write_note(lineage)
        elif stage_output.read_note() != lineage:
            raise FileExistsError(f"{stage_output.path} was not made from {data_dir}")
        docs = spark.read.parquet(stage_output.path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="folder for each stage's documents and the sequences"
    )
    args = parser.parse_args()
    build_sequences(args.data_dir, Folder(build_session(), args.output_dir))


if __name__ == "__main__":
    main()
