"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, words_of
from tillscope.llm import jaccard
from tillscope.llm.jaccard import SimilarityConfig, cluster_near_duplicates


def brute_force_clusters(texts, shingle_size, threshold_percent):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    roots = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(i, len(shingle_sets[i]), root) for i, root in enumerate(roots)]


def generate_near_duplicates():
    """Generate near-threshold edit chains, shared boilerplate and pairs exactly at the threshold."""
    rng, texts = Random(0), []
    for length in (3, 12, 40, 90, 150, 400):
        words = [f"v{rng.randrange(300)}" for _ in range(length)]
        for _ in range(25):
            for _ in range(rng.randrange(2 + length // 35)):
                words[rng.randrange(length)] = f"v{rng.randrange(300)}"
            texts.append(
                " ".join(words) + " all rights are reserved here" * (length > 50)
            )
    texts += [" ".join(f"p{i}" for i in range(n)) for n in (20, 23)]
    texts += [" ".join(f"q{i}" for i in range(n)) for n in (164, 204)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent, block", [(4, 85, 2000), (5, 80, 500_000)])
def test_clusters_match_brute_force(spark, width, percent, block):
    texts = EDGE_CASE_TEXTS + generate_near_duplicates()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(width, percent), block, 12
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        texts, width, percent
    )


def test_id_bitmap_collisions_do_not_affect_deduplication(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BITMAP_WORDS", 2)
    monkeypatch.setattr(jaccard, "BROADCAST_ROWS", 0)
    texts = EDGE_CASE_TEXTS + generate_near_duplicates()
    docs_df = create_documents_df(spark, texts)
    actual = jaccard.drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id % 9 = 0"))
    ).collect()
    expected = [
        (i, texts[i]) for i, _, root in brute_force_clusters(texts, 5, 80) if i == root
    ]
    assert sorted((row.doc_id, row.text) for row in actual) == expected
