"""Tokenizer and edge-case document fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rowgate.llm.jobs import TOKENIZER
from rowgate.llm.vocabulary import Vocabulary
from rowgate.session import session_settings
from tests.llm.plain import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions, and small Arrow batches so that groups and sequences cross batch boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "333",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TOKENIZER)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text into reference token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def numbered(frame):
    """Return a function that builds a document DataFrame from texts, using each text's index as its doc_id."""
    return lambda texts: frame(
        "doc_id long, text string", list(enumerate(texts))
    ).coalesce(2)


@pytest.fixture(scope="session")
def odd_docs(frame):
    """Return the edge-case documents, with extra columns whose names conflict with those the operators use."""
    return (
        frame(DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
    )


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(DOCUMENT_SCHEMA, [])
