"""Test the corpus queries on full tables against reference SQL and tiktoken."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from tests.support import assert_matches_sql, run_sql
from tillscope.llm import bpe, queries
from tillscope.plans.specifications import load_sql_specification


@pytest.mark.parametrize("query", [queries.exact_top_k, queries.near_duplicate_classes])
def test_query_matches_sql_specification(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), load_sql_specification(query.__name__), data_dir
    )


def test_token_digests_match_tiktoken(spark, data_dir):
    ranks = queries.load_multilingual_ranks()
    expected = []
    encoding = tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, text in run_sql(
        "SELECT doc_id, coalesce(text, '') FROM documents", data_dir
    ).fetchall():
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (
            sha256(data).hexdigest() for data in (token_ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(queries.token_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )
