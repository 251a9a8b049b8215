"""Word splitting, slicing and tokenization match their reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallywatch.llm import tokenizing
from tallywatch.llm.arrays import slice_by_weight
from tallywatch.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tallywatch.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, split_words

EDGE_CASE_FRAGMENTS = [
    *"ab Z's.,!\n\t1éΣİ漢😀",
    " ",
    " ",
    "　",
    "\u0085",
    "́",
    "\x1c",
    "  ",
    "<|endoftext|>",
]


def split(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=2,
    )
)
def test_word_splitting_of_sliced_array_matches_regex(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string())[1:])
    vocabulary = tokenized.vocabulary.to_pylist()
    actual = [
        [vocabulary[code] for code in codes]
        for codes in split(tokenized.codes, tokenized.offsets)
    ]
    assert actual == [split_words(text) for text in texts[1:]]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_weight_limit(weights):
    batches = [
        weights[batch_slice]
        for batch_slice in slice_by_weight(np.array(weights, int), 10)
    ]
    assert sum(batches, []) == weights
    assert all(sum(batch[1:]) <= 10 for batch in batches)


def test_cached_encoding_matches_full_text_encoding(vocabulary, chance, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_PIECES", 500)
    encoder = TextEncoder(vocabulary, end_id=2)
    tokenizer = Tokenizer.from_file(vocabulary)
    assert encoder._splits_on_words
    for _ in range(4):
        texts = [
            "".join(chance.choices(EDGE_CASE_FRAGMENTS, k=chance.randrange(40)))
            for _ in range(400)
        ]
        texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(chance, 500, "bb"))]
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        ]
        assert split(*encoder.encode(pa.array(texts))) == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    text = "One, two.\nThree"
    assert split(*TextEncoder(path, end_id=0).encode(pa.array([text]))) == [
        [*tokenizer.encode(text).ids, 0]
    ]
