"""Byte-level byte-pair encoding (BPE) and decoding using a given merge rank table."""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from tillscope.llm.batches import iter_bounded_batches

# Pre-tokenization pattern used to build the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PIECE_CACHE_SIZE = 500_000
# Segment tree widths. Pieces of up to these byte lengths are merged in batches and cached.
TREE_WIDTHS = (8, 16, 32, 64)
TREE_BATCH_SIZE = 4096
_NO_PAIR = 1 << 62

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        pairs = (line.split() for line in rank_file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a piece in O(n log n) by repeatedly merging the lowest-ranked pair (leftmost on ties).

    Leaf ``size + i`` of a segment tree holds ``rank * size + i`` for the pair that starts at byte
    ``i``, so the root identifies the next merge. Each merge updates up to three leaves.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        right_start = next_pos[start]
        rank = (
            ranks.get(piece[start : next_pos[right_start]])
            if right_start < size
            else None
        )
        return _NO_PAIR if rank is None else rank * size + start

    def update_tree(start: int, key: int) -> None:
        node = size + start
        while node and tree[node] != key:
            tree[node] = key
            key = min(key, tree[node ^ 1])
            node >>= 1

    tree = [_NO_PAIR] * size + [get_pair_key(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] != _NO_PAIR:
        start = tree[1] % size
        right_start = next_pos[start]
        next_pos[start] = next_pos[right_start]
        prev_pos[next_pos[start]] = start
        update_tree(right_start, _NO_PAIR)
        update_tree(start, get_pair_key(start))
        if start:
            update_tree(prev_pos[start], get_pair_key(prev_pos[start]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class PieceEncoder:
    """Vectorised :func:`merge_piece` for batches of short pieces, with one segment tree per piece."""

    def __init__(self, ranks: Ranks) -> None:
        self._ranks, self._cache = dict(ranks), {}
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks))
        self._merged = np.array([*pair_ranks.values(), 0])

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """Return the packed token IDs for each pre-tokenized text."""
        cache = self._cache
        if len(cache) > PIECE_CACHE_SIZE:
            cache.clear()
        pieces_by_width = defaultdict(list)
        long_pieces = []
        for piece in set().union(*texts).difference(cache):
            piece_bytes = piece.encode()
            if len(piece_bytes) > TREE_WIDTHS[-1]:
                long_pieces.append(piece)
            if piece_bytes in self._ranks or len(piece_bytes) > TREE_WIDTHS[-1]:
                cache[piece] = np.array(
                    merge_piece(piece_bytes, self._ranks), "<u4"
                ).tobytes()
            else:
                pieces_by_width[
                    TREE_WIDTHS[bisect_left(TREE_WIDTHS, len(piece_bytes))]
                ].append(piece_bytes)
        for width, pieces in pieces_by_width.items():
            for start in range(0, len(pieces), TREE_BATCH_SIZE):
                batch = pieces[start : start + TREE_BATCH_SIZE]
                cache.update(zip(map(bytes.decode, batch), self._merge(batch, width)))
        packed_ids = [b"".join(map(cache.get, pieces)) for pieces in texts]
        for piece in long_pieces:
            del cache[piece]
        return packed_ids

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        # The arrays share the flattened tree layout: node ``n`` of a piece is at ``base + n``.
        # Internal nodes have ID -1, which never pairs, so they are sentinels around the leaves.
        stride = 2 * width
        sizes = np.fromiter(map(len, pieces), int)
        bases = np.arange(len(pieces)) * stride
        nodes = np.arange(stride)
        leaves = np.flatnonzero((nodes >= width) & (nodes < width + sizes[:, None]))
        ids = np.full(len(pieces) * stride + 1, -1)
        tree = np.full(len(pieces) * stride, _NO_PAIR)
        ids[leaves] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)

        def get_pair_keys(starts):
            pair_indices = self._pairs.get_indexer(
                ids[starts] << 32 | ids[next_pos[starts]]
            )
            return np.where(
                pair_indices < 0, _NO_PAIR, self._merged[pair_indices] << 32 | starts
            )

        def update_trees(starts, keys):
            node = starts & (stride - 1)
            base, tree[starts] = starts - node, keys
            for _ in range(width.bit_length() - 1):
                keys = np.minimum(keys, tree[starts ^ 1])
                node >>= 1
                starts = base + node
                tree[starts] = keys

        tree[leaves], trees = get_pair_keys(leaves), tree.reshape(-1, stride)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        while len(bases := bases[tree[bases + 1] != _NO_PAIR]):
            roots = tree[bases + 1]
            starts = roots & 0xFFFFFFFF
            right_starts = next_pos[starts]
            ids[starts], ids[right_starts], next_pos[starts] = (
                roots >> 32,
                -1,
                next_pos[right_starts],
            )
            prev_pos[next_pos[starts]] = starts
            update_trees(right_starts, _NO_PAIR)
            update_trees(starts, get_pair_keys(starts))
            prev_starts = prev_pos[starts[starts - bases > width]]
            update_trees(prev_starts, get_pair_keys(prev_starts))

        packed_ids = ids[ids >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum((ids[:-1] >= 0).reshape(-1, stride).sum(1))).tolist()
        return [packed_ids[start:end] for start, end in zip([0, *ends], ends)]


def encode(docs_df: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids``, packed as little-endian unsigned 32-bit integers, and ``n_tokens``.

    Texts are encoded without truncation or special tokens; null and empty texts produce no IDs.
    All rows are preserved, including duplicates. Existing columns with these names are replaced.
    """
    encode_udf = arrow_udf(
        _make_encoder(docs_df.sparkSession, ranks, pattern), "binary"
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the IDs.
    return _with_token_count(
        docs_df.withColumn("token_ids", encode_udf.asNondeterministic()("text"))
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    Null input decodes to empty bytes. Unknown token IDs raise an error.
    """
    decode_udf = arrow_udf(_make_decoder(encoded_df.sparkSession, ranks), "binary")
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs_df: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` to use one Python worker per task instead of two."""
    encoder = _make_encoder(docs_df.sparkSession, ranks, pattern)
    decoder = _make_decoder(docs_df.sparkSession, ranks)

    @arrow_udf("token_ids binary, decoded binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    struct_df = docs_df.withColumn(
        "token_ids", encode_and_decode.asNondeterministic()("text")
    )
    output_columns = {name: col("token_ids")[name] for name in ("token_ids", "decoded")}
    return _with_token_count(struct_df.withColumns(output_columns))


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", expr("octet_length(token_ids) div 4"))


def _make_encoder(
    spark: SparkSession, ranks: Ranks, pattern: str
) -> Callable[[pa.Array], pa.Array]:
    # Python workers retain broadcast values across tasks, so the encoder's piece cache is reused.
    broadcast_state = spark.sparkContext.broadcast({"ranks": dict(ranks)})
    splitter = regex.compile(pattern)

    def encode_batch(texts: pa.Array) -> pa.Array:
        state, packed_ids = broadcast_state.value, []
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["ranks"])
        for _, chunk in iter_bounded_batches(
            [pa.record_batch({"text": texts})], max_bytes=1024**2
        ):
            split_texts = [
                splitter.findall(text, concurrent=False) for text in chunk.to_pylist()
            ]
            packed_ids += state["encoder"].encode(split_texts)
        return pa.array(packed_ids, pa.binary())

    return encode_batch


def _make_decoder(spark: SparkSession, ranks: Ranks) -> Callable[[pa.Array], pa.Array]:
    token_by_id = {rank: token for token, rank in ranks.items()}
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary())
    )

    def decode_ids(packed_ids):
        tokens = broadcast_vocab.value.take(np.frombuffer(packed_ids, "<u4"))
        if tokens.null_count:
            raise ValueError("A token id is not in the table of ranks.")
        return tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]

    def decode_batch(ids: pa.Array) -> pa.Array:
        rows = (row.as_py() for row in ids)
        return pa.array([decode_ids(row) if row else b"" for row in rows], pa.binary())

    return decode_batch
