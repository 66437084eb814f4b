"""Approximate nearest neighbours on a graph built by NN-descent (Dong, Charikar and Li, 2011).

The graph is built in shards of bounded size, so each greedy search runs within a single task. Every
query searches every shard, and the per-shard results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc

from tillscope.llm.vector_blocks import (
    top_k_per_query,
    assign_partitions,
    filter_finite_vectors,
    to_padded_matrices,
    search_shards,
    get_partition_count,
)
from tillscope.scratch import materialize

NODE_SCHEMA = (
    "shard int, node int, ids array<long>, vector array<double>, links array<int>"
)
NUM_ENTRY_POINTS = 32
EXPANSION_BATCH_SIZE = 8


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph with one node per distinct vector in each shard, holding its row ids and neighbours."""

    nodes: DataFrame
    shards: int


def build_graph(
    df: DataFrame,
    degree: int = 16,
    iterations: int = 4,
    shard_rows: int = 8192,
    seed: int = 0,
) -> NeighbourGraph:
    """Index every valid ``vec_id`` and ``embedding``, starting from a random graph.

    Each iteration takes a node's neighbours and their neighbours as candidates. It keeps the
    ``degree`` nearest, plus up to ``degree`` reverse neighbours.
    """

    def init_nodes(shard):
        vectors, node_ids = np.unique(
            to_padded_matrices(shard)[0], axis=0, return_inverse=True
        )
        num_nodes = len(vectors)
        members = np.unique(
            np.column_stack([node_ids.ravel(), shard["vec_id"].to_numpy()]), axis=0
        )
        links = np.random.default_rng(seed).integers(
            num_nodes, size=(num_nodes, degree), dtype=np.int32
        )
        return pa.table(
            {
                "shard": shard["shard"][:num_nodes],
                "node": np.arange(num_nodes, dtype=np.int32),
                "ids": np.split(
                    members[:, 1], np.flatnonzero(np.diff(members[:, 0])) + 1
                ),
                "vector": list(vectors),
                "links": list(links),
            }
        )

    def refine_neighbours(shard, shard_candidates):
        shard = shard.sort_by("node")
        links = _select_neighbours(
            to_padded_matrices(shard)[0], shard_candidates.sort_by("asker"), degree
        )
        return shard.drop_columns("links").append_column("links", links)

    sharded, num_shards = assign_partitions(
        _filter_valid_vectors(df), "shard", shard_rows
    )
    num_partitions = get_partition_count(df)

    def group_by_shard(table):
        return (
            table.toDF(*table.columns)
            .repartition(num_partitions, "shard")
            .groupBy("shard")
        )

    nodes = materialize(group_by_shard(sharded).applyInArrow(init_nodes, NODE_SCHEMA))
    for _ in range(iterations):
        candidates = (
            nodes.selectExpr("shard", "node AS asker", "explode(links) AS node")
            .join(nodes.select("shard", "node", "links"), ["shard", "node"])
            .selectExpr("shard", "asker", "array_append(links, node) AS offered")
        )
        nodes = materialize(
            group_by_shard(nodes)
            .cogroup(group_by_shard(candidates))
            .applyInArrow(refine_neighbours, NODE_SCHEMA)
        )
    return NeighbourGraph(nodes, num_shards)


def find_nearest_neighbours(
    queries: DataFrame, graph: NeighbourGraph, k: int = 10, beam_width: int = 192
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` for the nearest neighbours.

    Self-matches are excluded and ties are broken by the smaller id. Duplicate ids count once, at
    their minimum distance. Missing components are treated as 0. Rows with a null id, or a null, zero
    or non-finite vector, are skipped; an empty table returns no rows. Other columns are ignored.
    """

    def search_shard(query_batch, shard):
        shard = shard.sort_by("node")
        query_vectors, vectors = to_padded_matrices(query_batch, shard)
        links = shard["links"].to_numpy()
        ids = shard["ids"].to_pylist()
        results = []
        for query_id, query_vector in zip(
            query_batch["vec_id"].to_pylist(), query_vectors
        ):
            candidates = zip(
                *_beam_search(query_vector, vectors, links, max(beam_width, k + 1))
            )
            nearest = sorted(
                (distance, vec_id)
                for node, distance in candidates
                for vec_id in ids[node][: k + 1]
            )
            results += [
                (query_id, vec_id, distance) for distance, vec_id in nearest[: k + 1]
            ]
        return results

    matches = search_shards(
        _filter_valid_vectors(queries),
        graph.nodes,
        graph.shards,
        search_shard,
        pa.float64(),
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return top_k_per_query(deduplicated, asc("score"), k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter("exists(vector, x -> x != 0)")


def _compute_distances(
    query_vector: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    differences = vectors.take(nodes, axis=0)
    differences -= query_vector
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _select_neighbours(
    vectors: np.ndarray, shard_candidates: pa.Table, degree: int
) -> pa.Array:
    num_nodes = len(vectors)
    candidate_lists = shard_candidates["offered"].combine_chunks()
    start_rows = np.searchsorted(
        shard_candidates["asker"].to_numpy(), np.arange(1, num_nodes)
    )
    candidates_by_node = np.split(
        candidate_lists.flatten().to_numpy(),
        candidate_lists.offsets.to_numpy()[start_rows],
    )
    links = []
    reverse_links = [[] for _ in range(num_nodes)]
    for node, candidates in enumerate(candidates_by_node):
        candidates = np.sort(candidates[candidates != node])
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        distances = _compute_distances(vectors[node], vectors, candidates)
        nearest = np.argsort(distances)[:degree]
        # A ring through all nodes keeps well separated clusters reachable.
        links.append({*candidates[nearest].tolist(), (node + 1) % num_nodes})
        for neighbour, distance in zip(
            candidates[nearest].tolist(), distances[nearest].tolist()
        ):
            reverse_links[neighbour].append((distance, node))
    for outgoing, incoming in zip(links, reverse_links):
        outgoing.update(node for _, node in sorted(incoming)[:degree])
    return pa.array(map(sorted, links), pa.list_(pa.int32()))


def _beam_search(
    query_vector: np.ndarray, vectors: np.ndarray, links: np.ndarray, beam_width: int
):
    """Expand nodes nearest first until the ``beam_width`` nearest visited nodes are all expanded."""
    visited, expanded = np.zeros((2, len(vectors)), bool)
    nodes, distances = np.empty(0, int), np.empty(0)
    new_nodes = np.arange(0, len(vectors), max(1, len(vectors) // NUM_ENTRY_POINTS))
    while True:
        visited[new_nodes] = True
        nodes = np.concatenate([nodes, new_nodes])
        distances = np.concatenate(
            [distances, _compute_distances(query_vector, vectors, new_nodes)]
        )
        nearest = np.argsort(distances, kind="stable")[:beam_width]
        nodes = nodes[nearest]
        distances = distances[nearest]
        frontier = nodes[~expanded[nodes]][:EXPANSION_BATCH_SIZE]
        if not len(frontier):
            return nodes.tolist(), distances.tolist()
        expanded[frontier] = True
        new_nodes = np.concatenate(links[frontier])
        new_nodes = np.unique(new_nodes[~visited[new_nodes]])
