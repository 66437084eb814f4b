"""Small corpus fixtures for testing the training-data operators."""

from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with a duplicate row and column names the operators also use."""
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    conflicting_columns = (
        "score",
        "epoch",
        "row",
        "rest",
        "size",
        "spans",
        "n_tokens",
        "path",
        "`a.b`",
    )
    return docs_df.union(docs_df.filter("doc_id = 3")).selectExpr(
        "*", *(f"'x' AS {c}" for c in conflicting_columns)
    )
