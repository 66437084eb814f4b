"""Exact row numbers and running totals over groups of any size.

A window function processes each group in a single task, which fails for very large groups such as
a queue of all reviews or one of two classes. These operators range-partition on the sort order,
compute within each partition, and add an offset for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillscope.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_so_far`` and ``<name>_in_all`` for each named SQL expression in ``amounts``.

    The first is the group's running total including the current row, and the second is the group
    total. Amounts must not be null, and ``order_by`` must be unique within each group.
    """
    # Range bounds are sampled, so materialize to give both reads the same partition assignment.
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_cols = ["_range", *group_by]
    offsets_df = _compute_range_offsets(partitioned_df, amounts, group_by)

    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, amount in amounts.items():
        sum_expr = expr(f"sum({amount})")
        totals[f"{name}_so_far"] = sum_expr.over(running_window) + expr(
            f"coalesce(_{name}_before, 0)"
        )
        totals[f"{name}_in_all"] = coalesce(
            f"_{name}_in_all", sum_expr.over(full_window)
        )
    return (
        partitioned_df.withColumn("_piece", struct(*partition_cols))
        .join(broadcast(offsets_df), "_piece", "left")
        .withColumns(totals)
        .select(*df.columns, *totals)
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, amounts: Mapping[str, str], group_by: Sequence[str]
) -> DataFrame:
    """Return per-partition offsets and group totals for groups that span several range partitions.

    An offset is the group's sum over the preceding partitions. Only a partition's first and last
    group can cross its boundaries, so the result has at most two rows per partition regardless of
    the number of groups.
    """
    window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned_df.groupBy("_range", *group_by)
        .agg(*[expr(f"sum({amount}) AS _{name}") for name, amount in amounts.items()])
        .select(
            struct("_range", *group_by).alias("_piece"),
            F.count("*").over(full_window).alias("_ranges"),
            *[
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in amounts
            ],
            *[
                F.sum(f"_{name}").over(full_window).alias(f"_{name}_in_all")
                for name in amounts
            ],
        )
        .filter("_ranges > 1")
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group as the bigint column ``output_col``."""
    numbered_df = with_running_totals(df, order_by, {output_col: "1"}, group_by)
    return numbered_df.withColumnRenamed(f"{output_col}_so_far", output_col).drop(
        f"{output_col}_in_all"
    )


def sort_with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort once and add a 1-based row number. Writing the result as is preserves the sort order."""
    # Generated ids are consecutive within a partition, and a global sort is range-partitioned.
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_range"))
    offsets_df = sorted_df.groupBy("_range").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    # The offsets are small enough to broadcast: one row per partition.
    joined_df = sorted_df.join(broadcast(offsets_df), "_range")
    return joined_df.withColumn(output_col, expr("_id + _shift")).drop(
        *position_cols, "_shift"
    )


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    count: int = 1,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``output_col``.

    Spark turns the rank filter into a window group limit that runs before the shuffle, so each
    task shuffles at most ``count`` rows per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= count)


def top_n_rows(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows with a 1-based rank in ``output_col``, without a full sort."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
