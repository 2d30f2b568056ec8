"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    """The folder that holds the vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
