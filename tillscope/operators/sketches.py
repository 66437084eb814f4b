"""Single-pass, fixed-memory approximations for when an exact result is not worth the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    xxhash64,
)

from tillscope.operators.profiling import (
    QUARTILES,
    unpivot_columns,
    include_empty_columns,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch tracking m items has a maximum error of this factor times total / m.
FREQUENT_SKETCH_ERROR = 3.5
# Merge per-task sketches in this many groups first, so that no single task receives them all.
MERGE_GROUPS = 256


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Return the exact count and approximate quartiles of each column.

    ``rank_error`` is the maximum rank error as a fraction of the count.
    """
    accuracy = math.ceil(1 / rank_error)
    estimates_df = (
        unpivot_columns(df, columns, "double")
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return include_empty_columns(
        estimates_df.selectExpr("column_name", "value_count", *quartile_exprs), columns
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count and approximate distinct count of each column's non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("value"), DISTINCT_SKETCH_BITS)
    estimates_df = (
        unpivot_columns(df, columns, "string")
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )
    return include_empty_columns(estimates_df, columns).fillna({"distinct_estimate": 0})


def approx_frequent_values(
    df: DataFrame, column: str, support: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return values with a relative frequency of at least ``support``, with estimated counts.

    There are no false negatives. Counts are never underestimated, and are overestimated by at most
    ``error`` times the exact ``total_count``, so values within that margin below the threshold
    may also be returned.
    """
    if not 0 < error < support <= 1:
        raise ValueError("The error must be positive and smaller than the support.")
    max_items_tracked = math.ceil(FREQUENT_SKETCH_ERROR / error)
    top_k = min(max_items_tracked, math.ceil(1 / (support - error)))
    merged_df = (
        df.selectExpr(
            f"{column} AS value", f"spark_partition_id() % {MERGE_GROUPS} AS merger"
        )
        .dropna()
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
        # Group by a constant so that empty input, which has no sketch to merge, yields no rows.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(n) AS total_count"),
        )
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_count"
        )
        .toDF(column, "count_estimate", "total_count")
        .filter(f"count_estimate >= cast({support} AS decimal(13, 12)) * total_count")
    )
