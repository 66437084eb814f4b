"""Collect a training sample at a driver cost that is independent of table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import approx_count_distinct, col

# Oversample at the hash threshold to allow for error in the approximate distinct count.
OVERSAMPLING_FACTOR = 1.5


def sample_bottom_k(df: DataFrame, sample_size: int) -> list[Row]:
    """Return up to ``sample_size`` distinct rows with the smallest ``draw``, a uniform 64-bit hash.

    A plain top-k would fetch ``sample_size`` rows from every partition. Filtering on a hash
    threshold first fetches roughly that many in total. Duplicate rows count once.
    """
    (distinct_count,) = df.agg(approx_count_distinct("draw")).first()
    fraction = OVERSAMPLING_FACTOR * (sample_size + 100) / max(distinct_count, 1)
    threshold = min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    other_cols = df.drop("draw").columns
    return (
        df.filter(col("draw") <= threshold)
        .distinct()
        .orderBy("draw", *other_cols)
        .take(sample_size)
    )
