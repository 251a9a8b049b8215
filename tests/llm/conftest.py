"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import random

import pytest

from tallywatch.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture
def chance() -> random.Random:
    """Return a seeded random number generator for reproducible tests."""
    return random.Random(7)


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request: pytest.FixtureRequest) -> str:
    """Return the tokenizer file path, parametrized over both tokenizers."""
    return resolve_tokenizer_path(request.param)
