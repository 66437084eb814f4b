"""Element-wise summation of fixed-size arrays computed per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, spark_partition_id

SLICE_SIZE = 256


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``partition_fn`` across partitions, slice by slice, so only the total reaches the driver."""

    def compute_slices(batches):
        slices = np.split(partition_fn(batches), range(SLICE_SIZE, size, SLICE_SIZE))
        yield pa.record_batch({"slice": np.arange(len(slices)), "values": slices})

    def sum_slices(table):
        values = table["values"].combine_chunks().flatten().to_numpy()
        total = values.reshape(len(table), -1).sum(0)
        return pa.table({"slice": table["slice"][:1], "values": [total]})

    schema = "slice long, values array<double>"
    # Aggregate in two stages to keep groups small even with many partitions.
    sums = df.mapInArrow(compute_slices, schema).withColumn(
        "fan", shiftright(spark_partition_id(), 10)
    )
    sums = sums.groupBy("slice", "fan").applyInArrow(sum_slices, schema)
    totals = sums.groupBy("slice").applyInArrow(sum_slices, schema).collect()
    return np.concatenate([values for _, values in sorted(totals)] or [np.zeros(size)])
