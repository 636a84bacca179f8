"""Fixtures for the corpus operations: a session and a maker of small document tables."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Make a documents table from texts, or from rows of (doc_id, text[, source])."""

    def make(rows, extra: dict[str, object] | None = None):
        full = []
        for i, row in enumerate(rows):
            row = row if isinstance(row, tuple) else (i, row)
            doc_id, text, source = (*row, "web")[:3]
            full.append((doc_id, text, "en", source, None if text is None else len(text)))
        df = spark.createDataFrame(full, SCHEMA)
        from pyspark.sql import functions as F

        return df.withColumns({name: F.lit(value) for name, value in (extra or {}).items()})

    return make


@pytest.fixture(scope="session")
def corpora():
    """Folders of stored tables: plain ones, and one with nulls and repeated rows."""
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.001"), os.path.join(root, "sf0.01")]
