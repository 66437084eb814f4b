"""Mix sources to target weights with hierarchical token budgets, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    least,
    lit,
    md5,
    octet_length,
    regexp_count,
    shiftright,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillscope.operators.skew import lookup_join
from tillscope.scratch import materialize

PathWeights = Mapping[tuple[str | None, ...], float]

# Estimated broadcast size of one leaf's cutoff, excluding its path.
BYTES_PER_CUT = 128


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def allocate_leaf_budgets(
    leaves: DataFrame,
    depth: int,
    weights: PathWeights,
    budget_share: float,
    max_epochs: int,
) -> DataFrame:
    """Add a ``budget`` column to each leaf, given its ``path`` and token ``supply``.

    Each node splits its budget by weight, capping each child at its subtree's capacity. The excess
    is redistributed to siblings, and to the ancestors' siblings only once all of them are capped.
    """
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        (F.sum("supply") * float(budget_share)).alias("budget")
    )
    sibling_window = Window.partitionBy("parent")
    capacity_window = sibling_window.orderBy(try_divide("capacity", "weight"), "path")
    preceding_window = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
    # Tokens per unit of weight if exactly the preceding siblings are capped; the max is the actual rate.
    rate = try_divide(
        col("budget") - zeroifnull(F.sum("capacity").over(preceding_window)),
        F.sum("weight").over(sibling_window)
        - zeroifnull(F.sum("weight").over(preceding_window)),
    )
    allocation = least(
        "capacity", col("weight") * zeroifnull(F.max("rate").over(sibling_window))
    )
    for level in range(1, depth + 1):
        budgets = (
            leaves.groupBy(F.slice("path", 1, level).alias("path"))
            .agg((F.sum("supply") * max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, level - 1),
                    "weight": _get_level_weight(weights, level),
                }
            )
            .join(budgets.withColumnRenamed("path", "parent"), "parent")
            .withColumn("rate", rate)
            .select("path", allocation.alias("budget"))
        )
    return leaves.join(budgets, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Column | str],
    weights: PathWeights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    range_bits: int = 10,
    broadcast_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Return each sampled row once for every zero-based ``epoch`` in which it is used.

    ``levels`` define a row's path, such as domain, language and source. ``weights`` maps a path or
    path prefix to its weight relative to its siblings; ``"*"`` is a wildcard, later entries take
    precedence, and the default is 1. The total budget is ``budget_share`` times the corpus word
    count. Each leaf contributes full epochs, then the rows that start within its budget in the
    seeded order of its last epoch. That order is split into ``2 ** range_bits`` hash ranges so that
    no task sorts an entire source. Texts are not shuffled if the per-leaf cutoffs fit in
    ``broadcast_bytes``; otherwise a shuffle join is used, with skewed leaves salted.

    Null is a valid path component and id. Texts are never truncated; null and empty texts use no
    budget, and a leaf with no words returns no rows. Duplicate rows all count and are sampled
    together. Ties are broken by a row hash. An existing ``epoch`` column is overwritten.
    """
    if (
        max_epochs < 1
        or budget_share < 0
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "Weights and the budget cannot be negative, and an epoch is needed."
        )
    path = array(*levels).cast("array<string>")
    row_key = struct("doc_id", path.alias("path"), xxhash64("text").alias("text"))
    row_hash = unhex(md5(to_json(row_key)))
    key_cols = path.alias("path"), row_hash.alias("unit")
    token_counts = materialize(
        docs.select(*key_cols, count_words("text").alias("tokens"))
    )
    leaves = (
        token_counts.groupBy("path")
        .agg(F.sum("tokens").alias("supply"))
        .filter("supply > 0")
    )
    plan = allocate_leaf_budgets(
        materialize(leaves), len(levels), weights, budget_share, max_epochs
    )
    plan = materialize(
        plan.selectExpr(
            "path", "budget div supply AS whole", "budget % supply AS remainder"
        )
    )
    (plan_bytes,) = plan.agg(
        F.sum(octet_length(to_json("path")) + BYTES_PER_CUT)
    ).first()

    def join_plan_and_add_sort_key(df, leaf_plan):
        if (plan_bytes or 0) <= broadcast_bytes:
            joined = df.join(broadcast(leaf_plan), "path")
        else:
            joined = lookup_join(df, leaf_plan, "path", spread_by=["unit"])
        sample_hash = xxhash64("unit", "whole", lit(seed)).alias("draw")
        return joined.withColumn("place", struct(sample_hash, "unit"))

    hash_range = shiftright("place.draw", 64 - range_bits)
    boundary_ranges = materialize(
        join_plan_and_add_sort_key(token_counts, plan)
        .groupBy("path", "whole", "remainder", hash_range.alias("range"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("remainder", col("remainder") - _sum_preceding_tokens("range"))
        .filter("remainder BETWEEN 1 AND tokens")
        .drop("tokens")
    )
    cutoffs = (
        join_plan_and_add_sort_key(token_counts, boundary_ranges)
        .filter(hash_range == col("range"))
        .withColumn("start", _sum_preceding_tokens("place"))
        .filter("start < remainder")
        .groupBy("path")
        .agg(F.max("place").alias("cut"))
    )
    keyed_docs = docs.select(*key_cols, struct("*").dropFields("epoch").alias("row"))
    return (
        join_plan_and_add_sort_key(
            keyed_docs, materialize(plan.join(cutoffs, "path", "left"))
        )
        .selectExpr("row", "int(whole) + if(place <= cut, 1, 0) AS uses")
        .selectExpr("row.*", "explode(slice(sequence(0, uses), 1, uses)) AS epoch")
    )


def _get_level_weight(weights: PathWeights, level: int) -> Column:
    weight = lit(1.0)
    for path, value in weights.items():
        if len(path) == level:
            matches = lit(True)
            for index, name in enumerate(path):
                if name != "*":
                    matches &= col("path")[index].eqNullSafe(name)
            weight = when(matches, float(value)).otherwise(weight)
    return weight


def _sum_preceding_tokens(order_col: str) -> Column:
    window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("tokens").over(window))
