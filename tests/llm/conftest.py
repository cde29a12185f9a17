"""Shared tokenizer and data fixtures for the corpus tests."""

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sightloom.llm.queries import PIECE_MODEL_FILE, WORD_VOCABULARY_FILE
from sightloom.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def word_path() -> str:
    return get_tokenizer_path(WORD_VOCABULARY_FILE)


@pytest.fixture(scope="session")
def word_ids(word_path):
    """Return a reference encoder that maps a full text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(word_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_path() -> str:
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="session")
def piece_library(piece_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_path)
