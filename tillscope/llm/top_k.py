"""Exact top-k inner product search with No Random Access (NRA; Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, transform

from tillscope.llm.vector_blocks import (
    top_k_per_query,
    assign_partitions,
    filter_finite_vectors,
    to_padded_matrices,
    search_shards,
)

QUERY_BATCH_SIZE = 256


def find_top_inner_products(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Components are
    quantised to ``floor(scale * x)`` and shorter vectors are zero-padded. Self-matches are
    excluded, ties go to the smaller id, and duplicate ids keep only their highest score.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. An empty
    input returns no rows. An error is raised if scores could overflow 64 bits.
    """

    def quantise(df):
        quantised = transform("vector", lambda x: floor(x * scale))
        return filter_finite_vectors(df).withColumn("vector", quantised)

    def search_shard(query_block, shard):
        shard = shard.sort_by("vec_id")
        query_ids = query_block["vec_id"].to_pylist()
        vec_ids = shard["vec_id"].to_pylist()
        # Over-fetch to allow for the self-match and duplicate ids, which are removed later.
        fetch_k = min(k + 1 + len(vec_ids) - len(set(vec_ids)), len(vec_ids))
        matches = no_random_access(*to_padded_matrices(query_block, shard), fetch_k)
        return [
            (query_ids[query_idx], vec_ids[row_idx], score)
            for query_idx, row_idx, score in matches
        ]

    sharded_df, num_shards = assign_partitions(quantise(corpus_df), "shard", shard_rows)
    matches_df = search_shards(
        quantise(queries_df), sharded_df, num_shards, search_shard, pa.int64()
    )
    deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_k_per_query(deduplicated_df, desc("score"), k)


def no_random_access(
    queries: np.ndarray, corpus: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (query index, row index, score) for each query's top ``k`` corpus rows.

    Ties go to the lower row index. The scan for a query stops once every row outside its top ``k``
    has an upper bound below the k-th largest lower bound. Exact scores are then computed only for
    the remaining candidates.
    """
    score_bound = (
        np.abs(queries.astype(float)) @ np.abs(corpus.astype(float)).max(0)
    ).max()
    if score_bound >= 2.0**63:
        raise OverflowError("Inner products could exceed 64 bits; lower the scale.")
    # Prefer float64: it multiplies faster and represents integers in this range exactly.
    exact_dtype = np.float64 if score_bound < 2.0**52 else np.int64
    row_indices = np.argsort(corpus, axis=0)
    sorted_values = np.take_along_axis(corpus, row_indices, axis=0).astype(exact_dtype)
    query_weights = np.hstack([queries.clip(min=0), queries.clip(max=0)]).astype(
        exact_dtype
    )
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        active_queries = np.arange(start, min(start + QUERY_BATCH_SIZE, len(queries)))
        for min_values, max_values, exhausted in _scan_sorted_lists(
            sorted_values, row_indices
        ):
            lower_bounds = (
                query_weights[active_queries] @ np.hstack([min_values, max_values]).T
            )
            upper_bounds = (
                query_weights[active_queries] @ np.hstack([max_values, min_values]).T
            )
            is_candidate = (
                upper_bounds >= np.partition(lower_bounds, -k, axis=1)[:, -k, None]
            )
            is_done = exhausted | (is_candidate.sum(1) == k)
            for query_idx, mask in zip(active_queries[is_done], is_candidate[is_done]):
                candidates = np.flatnonzero(mask)
                scores = corpus[candidates] @ queries[query_idx]
                for idx in np.argsort(-scores, kind="stable")[:k]:
                    yield query_idx, candidates[idx], int(scores[idx])
            active_queries = active_queries[~is_done]
            if not len(active_queries):
                break


def _scan_sorted_lists(sorted_values: np.ndarray, row_indices: np.ndarray):
    """Scan each dimension's sorted list from both ends, since query weights can have either sign.

    After each chunk, yield the lower and upper bounds on every component and whether the lists
    are exhausted.
    """
    size, depth = len(sorted_values), 0
    known_values = np.zeros_like(sorted_values)
    seen = np.zeros(sorted_values.shape, bool)
    midpoint = (size + 1) // 2
    while depth < midpoint:
        chunk = np.arange(
            depth, min(midpoint, depth + max((midpoint - depth) // 2, size // 64, 1))
        )
        positions, depth = np.r_[chunk, size - 1 - chunk], chunk[-1] + 1
        np.put_along_axis(
            known_values, row_indices[positions], sorted_values[positions], axis=0
        )
        np.put_along_axis(seen, row_indices[positions], True, axis=0)
        lower, upper = (
            np.where(seen, known_values, sorted_values[i])
            for i in (depth - 1, size - depth)
        )
        yield lower, upper, depth == midpoint
