"""Small frames of documents for the operators of ``ratewise.llm``; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, `spans` string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) or (id, text, lang, source); two extra columns clash with result names."""
    def build(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y") for r in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder

