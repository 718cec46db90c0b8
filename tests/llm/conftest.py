"""Shared tokenizer and edge-case DataFrame fixtures for the corpus tests."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def tokenize(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference function that encodes a full text to token IDs directly with `tokenizers`."""
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return table(spark, [])
