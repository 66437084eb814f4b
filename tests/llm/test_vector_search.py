"""Test exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tillscope.llm.neighbours import build_graph, find_nearest_neighbours
from tillscope.llm.top_k import no_random_access, find_top_inner_products
from tillscope.sources.tables import create_literal_table

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]


def table(spark, vectors):
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *INVALID_VECTORS])]
    rows += [rows[1], (None, [1.0], "x")]
    return create_literal_table(
        spark, rows, "vec_id long, embedding array<double>, shard string"
    )


@pytest.mark.parametrize(
    "size, spread", [(1, 5), (7, 1), (200, 2), (501, 1000), (50, 2**29)]
)
def test_no_random_access_matches_full_sort(size, spread):
    rng = np.random.default_rng(size)
    vectors, queries = (rng.integers(-spread, spread + 1, (n, 5)) for n in (size, 20))
    k, scores = min(size, 6), queries @ vectors.T
    expected = [
        (q, r, scores[q, r])
        for q in range(20)
        for r in np.argsort(-scores[q], kind="stable")[:k]
    ]
    assert sorted(no_random_access(queries, vectors, k)) == sorted(expected)


def test_top_k_across_shards_handles_ties_and_invalid_rows(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (90, 2)) / 3
    vectors_df = table(spark, vectors)
    quantized = np.floor(1024 * vectors).astype(int)
    actual = find_top_inner_products(
        vectors_df.filter("vec_id % 10 < 2"), vectors_df, shard_rows=40
    ).collect()
    expected = []
    for query_id in (i for i in range(90) if i % 10 < 2):
        top_matches = sorted(
            (-s, i)
            for i, s in enumerate(quantized @ quantized[query_id])
            if i != query_id
        )[:10]
        expected += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(top_matches, 1)
        ]
    assert sorted(map(tuple, actual)) == expected
    assert find_top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()


def test_graph_search_has_high_recall_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(0).standard_normal((3000, 24))
    vectors[2000:] = vectors[2000]
    vectors_df = table(spark, vectors)
    graph = build_graph(vectors_df, shard_rows=1600)
    neighbours = sorted(
        find_nearest_neighbours(vectors_df.filter("vec_id % 50 = 0"), graph).collect()
    )
    hits = 0
    for row in neighbours:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        distances[row.query_id] = np.inf
        assert row.score == pytest.approx(distances[row.vec_id], abs=1e-12)
        hits += row.vec_id in np.argsort(distances, kind="stable")[:10]
    assert len(neighbours) == 600 and hits >= 570
    assert [row.vec_id for row in neighbours if row.query_id == 2500] == list(
        range(2000, 2010)
    )


@pytest.mark.parametrize(
    "usable, expected", [(0, []), (1, []), (2, [(1, 1, 2, 5), (2, 1, 1, 5)])]
)
def test_graph_search_with_few_or_no_candidates(spark, usable, expected):
    vectors_df = table(spark, np.array([[0.0, 0.0], [1, 1], [4, 5]])[: usable + 1])
    actual = find_nearest_neighbours(
        vectors_df, build_graph(vectors_df, iterations=1)
    ).collect()
    assert sorted(map(tuple, actual)) == expected
