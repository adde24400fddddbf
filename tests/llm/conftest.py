"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT_COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]) rows."""
    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "web",
                 len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT_COLUMNS)

    return build
