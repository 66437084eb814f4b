"""Helpers to search every shard of a vector table with every query block and merge the results."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

QUERIES_PER_BLOCK = 2048


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and an all-finite ``embedding``."""
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    return vectors_df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )


def assign_partitions(
    df: DataFrame, output_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Add a partition id column and return the DataFrame with the number of partitions.

    Rows are hashed by id so that duplicate vectors do not skew a partition.
    """
    count = max(1, math.ceil(df.count() / rows_per_partition))
    return (
        df.withColumn(output_col, pmod(xxhash64("vec_id"), lit(count)).cast("int")),
        count,
    )


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding them all to the same width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths_per_column = [column.value_lengths().to_numpy() for column in columns]
    width = max(lengths.max(initial=1) for lengths in lengths_per_column)
    matrices = []
    for column, lengths in zip(columns, lengths_per_column):
        values = column.flatten().to_numpy()
        matrices.append(np.zeros((len(lengths), width), values.dtype))
        matrices[-1][np.arange(width) < lengths[:, None]] = values
    return matrices


def search_shards(
    queries_df: DataFrame,
    sharded_df: DataFrame,
    num_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], list[tuple]],
    score_type: pa.DataType,
) -> DataFrame:
    """Run ``search_fn`` on each (query block, shard) pair and return ``(query_id, vec_id, score)``."""
    queries_df, num_blocks = assign_partitions(queries_df, "block", QUERIES_PER_BLOCK)
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_cogroup(query_block, shard):
        matches = (
            search_fn(query_block, shard) if len(query_block) and len(shard) else []
        )
        return (
            pa.table(list(map(list, zip(*matches))), schema=schema)
            if matches
            else schema.empty_table()
        )

    def replicate(df, replica_col, num_replicas):
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        # Re-alias the columns to avoid self-join ambiguity: both sides usually share a source table.
        df = df.toDF(*df.columns)
        return df.repartition(get_partition_count(df), "shard", "block").groupBy(
            "shard", "block"
        )

    cogrouped = replicate(queries_df, "shard", num_shards).cogroup(
        replicate(sharded_df, "block", num_blocks)
    )
    return cogrouped.applyInArrow(search_cogroup, from_arrow_schema(schema))


def get_partition_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    An explicit count stops AQE from coalescing partitions that are small but costly to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def top_k_per_query(matches_df: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Rank the matches from all shards and keep the top ``k`` per query, excluding self-matches.

    Spark applies the limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    candidates_df = matches_df.where("query_id != vec_id")
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
