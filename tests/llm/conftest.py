"""Helpers for the corpus operators' tests: documents that the tests build."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    def make(texts, first=0):
        """Documents numbered from ``first``; a text may be NULL."""
        rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts, first)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
