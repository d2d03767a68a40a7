"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from tillhouse.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets a text's token IDs directly from the tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
