"""Readers for input tables stored at ``<data_dir>/<table>.parquet``, each a file or directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.schemas import SCHEMAS, to_ddl

MAX_BYTES_PER_BATCH = 16 * 1024**3


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, declared: bool = True
) -> DataFrame:
    """Read an input table with its declared schema, or infer one if ``declared`` is False."""
    reader = spark.read.schema(to_ddl(SCHEMAS[table])) if declared else spark.read
    return reader.parquet(get_table_path(data_dir, table))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    # File streams only accept directories and globs; a glob also matches a single-file table.
    glob_pattern = get_table_path(data_dir, "{" + table + "}")
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[table]))
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        # By default, Spark skips files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        .parquet(glob_pattern)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as parameters or model weights.

    Converting through Arrow embeds the rows in the query plan, so Spark knows their exact size
    and needs no Python worker to read them.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
