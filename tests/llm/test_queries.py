"""Test the built-in text queries on the sample data against reference SQL or ground-truth labels."""

import html
import re

import duckdb
import pandas as pd
import pytest

from tallywatch.llm import queries
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["repeated_passages", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql).to_arrow_table()
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_language_predictions_are_accurate_on_held_out_data(spark, data_dir):
    predictions = (
        queries.predicted_languages(spark, data_dir)
        .toPandas()
        .merge(read(data_dir, "documents"))
        .query("held_out")
    )
    assert (predictions.lang_pred == predictions.lang).mean() > 0.97
    assert predictions.rejected.mean() < 0.02 and predictions.score.between(0, 1).all()


def test_quality_verdicts_match_labels(spark, data_dir):
    predictions = (
        queries.quality_verdicts(spark, data_dir)
        .toPandas()
        .merge(read(data_dir, "labels"))
    )
    keep_rate_by_label = (
        predictions.query("not base_failed").groupby("quality").kept.mean()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_main_texts_match_article_content(spark, data_dir):
    for page in (
        queries.main_texts(spark, data_dir)
        .toPandas()
        .merge(read(data_dir, "pages"))
        .itertuples()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, blocks))
