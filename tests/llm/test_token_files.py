"""Round-trip tests for Simple-8b encoding and token files."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallywatch.llm.simple8b import IDS_PER_BLOCK, PackedIds
from tallywatch.llm.token_files import read_tokens, write_tokens
from tallywatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tallywatch.sources.folder import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_words

INTS_NEAR_POWERS_OF_TWO = st.builds(
    lambda bits, delta: max(2**bits - delta, 0), st.integers(0, 32), st.integers(1, 2)
)
RUN_LENGTH_PAIRS = st.lists(
    st.tuples(INTS_NEAR_POWERS_OF_TWO | st.integers(0, 2**32 - 1), st.integers(1, 300)),
    max_size=12,
)


@settings(deadline=None)
@given(RUN_LENGTH_PAIRS, st.integers(0, 2000), st.integers(0, 2000))
def test_packed_ids_round_trip_for_any_range(runs, start, length):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    packed = PackedIds.of(ids)
    assert packed.decode().tolist() == ids.tolist()
    assert (
        packed.decode(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_word_packs_selector_in_high_bits_and_ids_from_low_bits():
    packed = PackedIds.of(np.array([20_000, 9_000, 30_000, 5_000], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 5_000 << 45 | 30_000 << 30 | 9_000 << 15 | 20_000
    ]


def test_single_large_id_is_escaped_without_increasing_bit_width():
    packed = PackedIds.of(np.array([5] * 10 + [2**31] + [5] * 9, np.uint32))
    assert (len(packed.words), packed.escapes.tolist()) == (1, [2**31])


def test_range_decode_reads_only_overlapping_blocks():
    ids = np.arange(3 * IDS_PER_BLOCK, dtype=np.uint32)
    packed = PackedIds.of(ids)
    packed.words[: packed.word_offsets[1]] = 0
    packed.words[packed.word_offsets[2] :] = 0
    assert (
        packed.decode(IDS_PER_BLOCK + 3, 2 * IDS_PER_BLOCK).tolist()
        == ids[IDS_PER_BLOCK + 3 : 2 * IDS_PER_BLOCK].tolist()
    )


def test_writes_all_rows_contiguously_in_id_order(large_spark, tmp_path, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(chance, 200)) for _ in range(40)),
        "long text " * 250_000,
    ]
    rows = [
        *zip(chance.sample(range(-50, 2**40), len(texts)), texts),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    folder = Folder(large_spark, str(tmp_path / "tokens"))
    docs = frame(large_spark, rows).withColumns(
        {"shard": lit("mine"), "start": lit(-1)}
    )
    tokens_written = write_tokens(docs, folder, TextEncoder(tokenizer_path, end_id=2))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = (
            tokenizer.encode("long text").ids * 250_000
            if text == texts[-1]
            else tokenizer.encode(text or "").ids
        )
        expected.append(
            (doc_id, start, len(ids) + 1, np.array([*ids, 2], "<u4").tobytes())
        )
        start += len(ids) + 1
    assert [
        tuple(row)
        for row in sorted(read_tokens(folder).collect(), key=lambda row: row.start)
    ] == expected
    assert tokens_written == start
    assert len(folder.read_note()["shard_starts"]) > 2


def test_empty_input_writes_no_tokens_and_overwrite_is_rejected(spark, folder):
    encoder = TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert write_tokens(frame(spark, []), folder / "tokens", encoder) == 0
    assert read_tokens(folder / "tokens").collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(frame(spark, []), folder / "tokens", encoder)
