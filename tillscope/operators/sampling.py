"""Stratified train/test splits and cross-validation folds with exact sizes.

``randomSplit`` and ``sampleBy`` only approximate class sizes, and their results depend on the
partitioning. Here each class is ordered by a seeded hash of its keys and split into contiguous
blocks. Only the keys at block boundaries are collected, and each row is assigned by comparing it
with those literals, so the full rows, however wide, are never sorted or shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillscope.operators.ordering import with_running_totals
from tillscope.sources.tables import create_literal_table

SEED = 42
TEST_FRACTION = Fraction(1, 5)
MIN_FOLDS, MAX_FOLDS = 2, 5

_BUCKET_BITS = 12

BlockSizes = Mapping[int, Sequence[int]]


def allocate_holdout_quotas(
    class_sizes: Mapping[int, int], share: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(share * total)`` test rows across classes by the largest remainder method."""
    total = sum(class_sizes.values())
    test_size = math.ceil(share * total)
    quotas = {label: test_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        quotas, key=lambda label: (-(test_size * class_sizes[label] % total), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def compute_fold_sizes(
    class_sizes: Mapping[int, int], max_folds: int = MAX_FOLDS
) -> dict[int, list[int]]:
    """Compute fold sizes that differ by at most one row, both per class and overall.

    The number of folds is the size of the smallest non-empty class, clamped between ``MIN_FOLDS``
    and ``max_folds``.
    """
    min_class_size = min(filter(None, class_sizes.values()), default=0)
    num_folds = max(MIN_FOLDS, min(max_folds, min_class_size))
    sizes, offset = {}, 0
    for label, size in sorted(class_sizes.items()):
        base_size, remainder = divmod(size, num_folds)
        sizes[label] = [
            base_size + ((fold - offset) % num_folds < remainder)
            for fold in range(num_folds)
        ]
        offset += remainder
    return sizes


def stratified_holdout(
    rows: DataFrame,
    key: str,
    label: str,
    *,
    shared_keys: bool = False,
    share: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), holding out ``share`` of each class's keys.

    Set ``shared_keys`` if keys are not unique. Rows with the same key must have the same label;
    they are counted once and assigned to the same split. ``rows`` is read three times, so it
    should be materialized.
    """

    def compute_block_sizes(class_sizes: Mapping[int, int]) -> BlockSizes:
        test_sizes = allocate_holdout_quotas(class_sizes, share)
        return {
            c: [test_sizes[c], size - test_sizes[c]] for c, size in class_sizes.items()
        }

    block = _assign_shuffled_block(
        rows, key, label, shared_keys, seed, compute_block_sizes
    )
    return rows.withColumn("split", when(block == 0, "test").otherwise("train"))


def holdout_with_folds(
    rows: DataFrame,
    key: str,
    label: str,
    *,
    shared_keys: bool = False,
    share: Fraction = TEST_FRACTION,
    max_folds: int = MAX_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` as in :func:`stratified_holdout`, and a shuffled ``fold`` for training rows."""

    def compute_block_sizes(class_sizes: Mapping[int, int]) -> BlockSizes:
        test_sizes = allocate_holdout_quotas(class_sizes, share)
        fold_sizes = compute_fold_sizes(
            {c: size - test_sizes[c] for c, size in class_sizes.items()}, max_folds
        )
        return {c: [test_sizes[c], *fold_sizes[c]] for c in class_sizes}

    return (
        rows.withColumn(
            "_block",
            _assign_shuffled_block(
                rows, key, label, shared_keys, seed, compute_block_sizes
            ),
        )
        .withColumn("split", expr("if(_block = 0, 'test', 'train')"))
        .withColumn("fold", expr("if(_block > 0, _block - 1, NULL)"))
        .drop("_block")
    )


def assign_ordered_folds(
    rows: DataFrame, key: str, label: str, num_folds: int
) -> DataFrame:
    """Split each class into contiguous folds in key order; the first folds get the remainder.

    Adds the columns ``class_position`` (zero-based) and ``fold``.
    """
    cumulative_df = with_running_totals(rows, [key], {"rows": "1"}, [label])
    position = "(rows_so_far - 1)"
    base_size = f"(rows_in_all div {num_folds})"
    remainder = f"(rows_in_all % {num_folds})"
    fold_sql = f"""CASE WHEN {position} < {remainder} * ({base_size} + 1) THEN {position} div ({base_size} + 1)
               ELSE ({position} - {remainder}) div {base_size} END"""
    return cumulative_df.withColumns(
        {"class_position": expr(position), "fold": expr(fold_sql).cast("int")}
    ).drop("rows_so_far", "rows_in_all")


def _assign_shuffled_block(
    rows: DataFrame,
    key: str,
    label: str,
    shared_keys: bool,
    seed: int,
    compute_block_sizes: Callable[[Mapping[int, int]], BlockSizes],
) -> Column:
    """Return an expression for each key's block index within its hash-ordered class.

    The first pass counts the keys in each of 4096 hash buckets per class. This gives the bucket
    and in-bucket rank of each block boundary, so the second pass ranks only those few buckets.
    """
    keys_df = rows.select(key, label).distinct() if shared_keys else rows
    key_hash = xxhash64(lit(seed), key)
    hashed_df = keys_df.select(
        col(label).alias("label"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
        key_hash.alias("draw"),
        col(key).alias("key"),
    )
    # Non-empty buckets and their start offsets per class. The final offset is the class size.
    buckets = defaultdict(list)
    offsets = defaultdict(lambda: [0])
    for class_label, bucket, size in sorted(
        hashed_df.groupBy("label", "bucket").count().collect()
    ):
        buckets[class_label].append(bucket)
        offsets[class_label].append(offsets[class_label][-1] + size)

    boundaries = []
    for class_label, sizes in compute_block_sizes(
        {c: ends[-1] for c, ends in offsets.items()}
    ).items():
        for position in accumulate(sizes):
            index = bisect_right(offsets[class_label], position) - 1
            if index < len(buckets[class_label]):
                rank = position - offsets[class_label][index] + 1
                boundaries.append((class_label, buckets[class_label][index], rank))

    boundaries_df = create_literal_table(
        keys_df.sparkSession, boundaries, "label long, bucket long, depth int"
    )
    bucket_window = Window.partitionBy("label", "bucket").orderBy("draw", "key")
    boundary_rows = (
        hashed_df.filter(col("bucket").isin([bucket for _, bucket, _ in boundaries]))
        .withColumn("depth", row_number().over(bucket_window))
        .join(broadcast(boundaries_df), ["label", "bucket", "depth"])
        .take(len(boundaries))
    )
    sort_key = struct(key_hash.alias("draw"), col(key).alias("key"))
    block = lit(0)
    for row in boundary_rows:
        boundary = struct(lit(row.draw).alias("draw"), lit(row.key).alias("key"))
        block += ((col(label) == row.label) & (sort_key >= boundary)).cast("int")
    return block
