"""Test that each corpus pipeline stage takes effect and leaves clean and edge-case rows unchanged."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallywatch.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words

TABLES = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
        "toxic": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_dataset(output_dir, **tables) -> str:
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_catches_its_injected_cases(spark, tmp_path, chance, monkeypatch):
    texts = [" ".join(generate_words(chance, 120)) for _ in range(100)]
    benchmark_item = " ".join(generate_words(chance, 20))
    # The toxic phrase and the email address are synthetic.
    texts[:20] = [f"{text} grok zarn" for text in texts[:20]]
    texts[90:94] = [
        texts[30],
        f"{texts[31]} more",
        f"{texts[92]} {benchmark_item}",
        f"{texts[93]} jo.doe@mail.example.com",
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (50, texts[50]), (None, "no id")]
    data_dir = write_dataset(
        tmp_path,
        documents=[(doc_id, text, None, -1, "mine") for doc_id, text in rows],
        labels=[(doc_id, 1, int(doc_id < 20)) for doc_id in range(5, 90)],
        benchmark=[(1, benchmark_item)],
    )

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, data_dir):
            stage_inputs[name] = Counter(map(tuple, docs_df.collect()))
            return stage(spark, docs_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    segments = corpus_pipeline.run(spark, data_dir).collect()

    def get_changed_ids(from_stage: str, to_stage: str) -> set[int]:
        return {row[0] for row in stage_inputs[from_stage] - stage_inputs[to_stage]}

    assert get_changed_ids("toxicity", "near_dedup") == set(range(20))
    assert get_changed_ids("near_dedup", "decontamination") == {90, 91}
    assert get_changed_ids("decontamination", "pii") == {92}
    assert get_changed_ids("pii", "packing") == {93}
    [(_, text, _, n_chars, passthrough_value)] = (
        stage_inputs["packing"] - stage_inputs["pii"]
    )
    assert text.startswith(texts[93].rpartition(" ")[0]) and "jo.doe" not in text
    assert (n_chars, passthrough_value) == (len(text), "mine")
    packed_doc_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert packed_doc_counts == Counter(
        row[0] for row in stage_inputs["packing"].elements()
    )


def test_interrupted_build_resumes_after_last_completed_stage(
    folder, tmp_path, tmp_path_factory, monkeypatch
):
    data_dir = write_dataset(tmp_path, documents=[(1, "good words"), (2, "bad words")])
    calls = []

    def filter_docs(spark, docs_df, data_dir):
        calls.append("first")
        return docs_df.where("doc_id = 1")

    def fail_once(spark, docs_df, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise ConnectionError
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_docs), ("second", fail_once), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.build_sequences(data_dir, folder / "out")
    [sequence] = corpus_pipeline.build_sequences(data_dir, folder / "out").collect()
    assert calls == ["first", "second", "second"]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *tokenizer.encode("good words").ids,
        1,
    ]
    with pytest.raises(FileExistsError):
        corpus_pipeline.build_sequences(
            write_dataset(tmp_path_factory.mktemp("other")), folder / "out"
        )


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(tmp_path)).collect() == []
