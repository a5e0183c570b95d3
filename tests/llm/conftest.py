"""Reference tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from coldtally.llm.queries import TOKENIZER_FILENAME
from coldtally.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="session")
def encode(tokenizer):
    """Return a function that encodes a full text directly with the ``tokenizers`` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
