"""Cluster near-duplicates by block multiplication of the document-shingle incidence matrix.

1. Build a signature from each document's rarest shingles (prefix filtering). It is just long
   enough to guarantee a size-dependent minimum overlap between any two similar documents.
2. Group documents with similar signatures into families, split into blocks of bounded size.
3. Find candidate block pairs (tiles) from the sparse product of the families' signatures.
4. Multiply the full incidence matrices of each candidate pair. Emit only spanning edges, so a
   large group of duplicates never produces a quadratic number of pairs.

Frequency estimates and families affect performance only, not which documents match. Shingles are
compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillscope.llm.batches import add_text_columns, iter_bounded_batches, tokenize_words
from tillscope.llm.components import connected_components
from tillscope.scratch import materialize

# Signature size and required overlap both grow by one per this many shingles in a document.
SHINGLES_PER_WITNESS = 32
# Minimum document weight in shingles, which bounds the number of rows per block.
MIN_DOC_WEIGHT = 512
COLUMN_BATCH_SIZE = 512
ROW_BATCH_SIZE = 64
COUNTERS_PER_SLICE = 4096
# Use a broadcast join for up to this many candidates to avoid shuffling document text.
BROADCAST_ROWS = 1_000_000
BITMAP_WORDS = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. Text with too few words is one shingle."""
        words, tokens, offsets = tokenize_words(texts)
        vocabulary = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )[tokens]
        shingle_sets = []
        for start, end in zip(offsets[:-1].tolist(), (offsets[1:] - 1).tolist()):
            width = min(self.words, end - start)
            shingles = np.zeros(end - start - width + 1 if width else 0, np.uint64)
            for position in range(start, start + width):
                shingles += token_hashes[position : position + len(shingles)]
                shingles *= _HASH_MULTIPLIER
            shingles = np.sort(shingles.view(np.int64))
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def signature_size(self, size: int) -> int:
        """Return the maximum number of shingles a similar text can lack, plus the required overlap."""
        return size * (100 - self.percent) // 100 + 1 + size // SHINGLES_PER_WITNESS

    def witnesses(self, size: str) -> str:
        """Return SQL for the minimum signature overlap of similar texts with at least ``size`` shingles."""
        return f"least(1 + {size} div {SHINGLES_PER_WITNESS}, {size} * {self.percent} / 100)"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = 500_000,
    counter_bits: int = 22,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's minimum id.

    Full texts are compared with A-Z lower-cased, and the similarity threshold is inclusive. Null
    texts and texts without words never match. Each id must identify a single text; duplicate rows
    yield one row, and rows with a null id are dropped. Other columns are ignored.
    ``shingles_per_block`` bounds the block size, and ``2 ** counter_bits`` counters estimate
    shingle frequencies; neither affects the result.
    """
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    signatures = materialize(_compute_signatures(docs, similarity, counter_bits))
    distinct_docs = signatures.groupBy("fingerprint", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_docs = materialize(distinct_docs.filter("size > 0"))
    incidence = materialize(_build_shared_incidence(signatures, distinct_docs))
    assignments = materialize(_assign_blocks(incidence, similarity, shingles_per_block))
    tiles = materialize(_find_candidate_tiles(incidence, assignments, similarity))
    roots = _link_tiles(docs, assignments, tiles, similarity, shingles_per_block)
    return (
        signatures.select("doc_id", "size", "fingerprint")
        .join(
            distinct_docs.selectExpr("fingerprint", "doc_id AS node"),
            "fingerprint",
            "left",
        )
        .join(roots, "node", "left")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, node, doc_id) AS component_id",
        )
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id, preserving all columns.

    Rows with a null id are dropped. Only candidates for removal are shuffled; all other rows stay
    in their partitions.
    """
    clusters = materialize(cluster_near_duplicates(docs, similarity))
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    rows = _mark_candidates(
        rows,
        clusters.filter("doc_id != component_id").select("doc_id").union(duplicate_ids),
    )
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    ranked_rows = (
        rows.filter("marked")
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("copy", row_number)
    )
    return (
        rows.filter("NOT marked")
        .select("row.*")
        .union(ranked_rows.filter("copy = 1").select("row.*"))
    )


def _mark_candidates(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Set ``marked`` where ``doc_id`` is in ``ids``, using a bounded bitmap that allows false positives."""
    bit_index = f"pmod(xxhash64(bigint(doc_id)), {64 * BITMAP_WORDS})"
    word_index = expr(f"{bit_index} div 64")
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = materialize(
        ids.groupBy(word_index.alias("word")).agg(expr(f"bit_or({bit_mask}) AS bits"))
    )
    joined = rows.withColumn("word", word_index).join(broadcast(bitmap), "word", "left")
    return joined.selectExpr(
        *rows.columns, f"(coalesce(bits, 0) & {bit_mask}) != 0 AS marked"
    )


def _count_shingle_frequencies(
    docs: DataFrame, similarity: SimilarityConfig, num_counters: int
) -> np.ndarray:
    """Count the shingles in each hash bucket across all documents."""

    def compress_slices(slice_ids, slices):
        # Most counts are small, which the general-purpose shuffle codec does not exploit well.
        compressed = [
            pa.compress(counts.tobytes(), "zstd", asbytes=True) for counts in slices
        ]
        return {"slice": slice_ids, "counts": compressed}

    def decompress_slice(counts):
        return np.frombuffer(pa.decompress(counts, 4 * width, "zstd"), np.float32)

    def count_partition(batches):
        totals = np.zeros(num_counters, np.float32)
        for _, texts in iter_bounded_batches(batches):
            np.add.at(
                totals, np.concatenate(similarity.shingles(texts)) & mask, np.float32(1)
            )
        yield pa.record_batch(
            compress_slices(np.arange(num_counters // width), totals.reshape(-1, width))
        )

    def merge_counts(table):
        total = sum(map(decompress_slice, table["counts"].to_pylist()))
        return pa.table(compress_slices(table["slice"][:1], [total]))

    width = min(num_counters, COUNTERS_PER_SLICE)
    mask = num_counters - 1
    schema = "slice long, counts binary"
    # Each task shuffles a full counter array, so coalesce into a few large partitions.
    texts = docs.select("text").coalesce(
        2 * docs.sparkSession.sparkContext.defaultParallelism
    )
    totals = np.zeros((num_counters // width, width), np.float32)
    for row in (
        texts.mapInArrow(count_partition, schema)
        .groupBy("slice")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        totals[row.slice] = decompress_slice(row.counts)
    return totals.ravel()


def _compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, counter_bits: int
) -> DataFrame:
    num_counters = 1 << counter_bits
    counts_bc = docs.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(docs, similarity, num_counters)
    )

    def build_signature(shingles):
        frequency_order = np.argsort(
            counts_bc.value[shingles & (num_counters - 1)], kind="stable"
        )
        return shingles[frequency_order[: similarity.signature_size(len(shingles))]]

    def compute_columns(texts):
        shingle_sets = similarity.shingles(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return (
            list(map(len, shingle_sets)),
            fingerprints,
            list(map(build_signature, shingle_sets)),
        )

    return add_text_columns(
        docs,
        compute_columns,
        "size long, fingerprint binary, signature array<long>",
        False,
    )


def _build_shared_incidence(
    signatures: DataFrame, distinct_docs: DataFrame
) -> DataFrame:
    """Return the signature entries of distinct documents, excluding shingles in only one signature."""
    entries = signatures.select("doc_id", explode("signature").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    shared_entries = entries.join(shingle_stats.filter("n > 1").drop("n"), "shingle")
    return shared_entries.join(distinct_docs.select("doc_id", "size"), "doc_id")


def _total_doc_weight() -> Column:
    return F.sum(greatest("size", lit(MIN_DOC_WEIGHT)))


def _assign_blocks(
    incidence: DataFrame, similarity: SimilarityConfig, shingles_per_block: int
) -> DataFrame:
    """Assign each document to a ``family`` and to a ``block`` within it.

    The family id is the document in which the most signature shingles first occur (by id), or the
    document's own id if that overlap is too small.
    """
    overlaps = incidence.groupBy("doc_id", "size", "first").count()
    best_matches = overlaps.groupBy("doc_id", "size").agg(
        F.max(struct("count", "first")).alias("best")
    )
    family_expr = f"if(best.count >= {similarity.witnesses('size')}, best.first, doc_id) AS family"
    assignments = best_matches.selectExpr("doc_id", "size", family_expr)
    block_counts = assignments.groupBy("family").agg(
        ceil(_total_doc_weight() / shingles_per_block).alias("parts")
    )
    block_expr = "struct(family, pmod(xxhash64(doc_id), parts) AS part) AS block"
    return assignments.join(block_counts, "family").selectExpr(
        "doc_id", "size", "family", block_expr
    )


def _find_candidate_tiles(
    incidence: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the block pairs that pass the size and overlap filters, with the weight of ``b``.

    Within a family, ``a`` is the lower-numbered block. Across families, it has the larger weight.
    """
    size_bounds = (
        incidence.join(assignments.select("doc_id", "family"), "doc_id")
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("low"), F.max("size").alias("high"))
    )
    percent = similarity.percent
    family_pairs = (
        size_bounds.alias("x")
        .join(size_bounds.alias("y"), "shingle")
        .filter("x.family < y.family")
        .filter(
            f"100 * x.high >= {percent} * y.low AND 100 * y.high >= {percent} * x.low"
        )
        .groupBy(col("x.family").alias("of_a"), col("y.family").alias("of_b"))
        .agg(count("*").alias("overlap"), F.min(least("x.low", "y.low")).alias("size"))
        .filter(f"overlap >= {similarity.witnesses('size')}")
    )
    blocks = assignments.groupBy("family", "block").agg(
        count("*"), _total_doc_weight().alias("weight")
    )
    should_swap = "of_a != of_b AND weight > weight_a"
    self_pairs = (
        assignments.groupBy("family")
        .count()
        .filter("count > 1")
        .select("family", "family")
    )
    return (
        family_pairs.select("of_a", "of_b")
        .union(self_pairs)
        .join(blocks.toDF("of_a", "a", "rows", "weight_a"), "of_a")
        .join(blocks.selectExpr("family AS of_b", "block AS b", "weight"), "of_b")
        .filter("a < b OR (a = b AND rows > 1)")
        .selectExpr(
            f"if({should_swap}, b, a) AS a",
            f"if({should_swap}, a, b) AS b",
            f"if({should_swap}, weight_a, weight) AS weight",
        )
    )


def _link_tiles(
    docs: DataFrame,
    assignments: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int,
) -> DataFrame:
    """Compute connected components from the candidate tiles in two passes.

    The first pass covers tiles where ``a`` is its family's first block. The second covers only the
    remaining tiles that could still merge components.
    """
    candidate_blocks = tiles.select(explode(array("a", "b")).alias("block")).distinct()
    candidates = materialize(
        assignments.join(candidate_blocks, "block").select("doc_id", "block")
    )
    if candidates.count() <= BROADCAST_ROWS:
        texts = materialize(docs.join(broadcast(candidates), "doc_id"))
    else:
        prefiltered_docs = (
            _mark_candidates(docs, candidates).filter("marked").drop("marked")
        )
        texts = materialize(prefiltered_docs.join(candidates, "doc_id"))

    def compute_edges(selected_tiles):
        # Batch the paired blocks by weight so block a is not replicated for every small block b.
        cumulative_weight = F.sum("weight").over(Window.partitionBy("a").orderBy("b"))
        batch_blocks = (
            selected_tiles.withColumn(
                "batch", floor(cumulative_weight / shingles_per_block)
            )
            .selectExpr("a", "b", "batch", "explode(array(a, b)) AS block")
            .groupBy("a", "batch", "block")
            .agg(expr("any(block = b) AS in_b"))
        )
        rows = batch_blocks.join(texts, "block").withColumn("in_a", expr("block = a"))
        return rows.groupBy("a", "batch").applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity), "node long, root long"
        )

    is_first_block = expr("a.part = 0")
    roots = connected_components(compute_edges(tiles.filter(is_first_block)))
    labelled = candidates.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    label = coalesce("root", "doc_id")
    block_labels = labelled.groupBy("block").agg(
        when(F.min(label) == F.max(label), F.min(label))
    )
    pending_tiles = materialize(
        tiles.filter(~is_first_block)
        .join(block_labels.toDF("a", "class_a"), "a")
        .join(block_labels.toDF("b", "class_b"), "b")
        .filter("(class_a = class_b) IS NOT TRUE")
    )
    return (
        roots
        if pending_tiles.isEmpty()
        else connected_components(roots.union(compute_edges(pending_tiles)))
    )


def _compute_overlaps(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying two incidence blocks over shared shingles."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = rows[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for column_offset in range(0, columns.max(initial=-1) + 1, COLUMN_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [column_offset, column_offset + COLUMN_BATCH_SIZE]
        )
        submatrix = np.zeros(
            (len(shingle_sets), columns[end - 1] - column_offset + 1), np.float32
        )
        submatrix[rows[start:end], columns[start:end] - column_offset] = 1
        overlaps += (submatrix[left] @ submatrix[right].T).astype(np.int32)
    return overlaps


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return an edge from each non-root document to its component's minimum id within the tile."""
    tile = tile.select(["doc_id", "text", "in_a", "in_b"]).sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    shingle_sets = similarity.shingles(tile["text"].combine_chunks())
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("in_a", "in_b"))
    sizes = np.array(list(map(len, shingle_sets)))
    overlaps = _compute_overlaps(shingle_sets, left, right)
    roots = np.arange(len(ids))
    for row_offset in range(0, len(left), ROW_BATCH_SIZE):
        row_slice = slice(row_offset, row_offset + ROW_BATCH_SIZE)
        intersections = overlaps[row_slice].astype(np.int64)
        unions = sizes[left[row_slice], None] + sizes[right] - intersections
        left_matches, right_matches = np.nonzero(
            100 * intersections >= similarity.percent * unions
        )
        roots = _union_components(
            roots, left[row_slice][left_matches], right[right_matches]
        )
    is_non_root = ids != ids[roots]
    return pa.table({"node": ids[is_non_root], "root": ids[roots][is_non_root]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find on the (``src``, ``dst``) edges and return each row's minimum connected row."""
    while ((src := roots[src]) != (dst := roots[dst])).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
