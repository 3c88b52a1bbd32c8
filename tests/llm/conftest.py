"""Shared tokenizer fixture for the packing and pipeline tests."""

import os

import pytest

from shelfstat.llm.stages import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizers.")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
