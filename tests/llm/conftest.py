"""Fixtures for the public tokenizers used as reference implementations."""

import pytest
from tokenizers import Tokenizer

from carerota.llm.pieces import resolve_tokenizer_path
from carerota.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


class ReferenceTokenizer:
    """Load a tokenizer file and encode whole texts directly with the ``tokenizers`` library."""

    def __init__(self, name: str):
        self.path = resolve_tokenizer_path(name)
        self.tokenizer = Tokenizer.from_file(self.path)

    def ids(self, text: str | None) -> list[int]:
        return self.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> ReferenceTokenizer:
    return ReferenceTokenizer(WORD_TOKENIZER)


@pytest.fixture(scope="session", params=["byte_bpe", "word_bpe"])
def library(request) -> ReferenceTokenizer:
    return request.getfixturevalue(request.param)
