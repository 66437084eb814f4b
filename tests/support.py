"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.sources.schemas import SCHEMAS, to_ddl
from tillscope.sources.tables import create_literal_table

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@contextmanager
def cluster_planning(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and AQE partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Call ``func`` for each name in a thread pool, since a small query leaves most cores idle.

    Each test then calls ``result()`` on its own future, which re-raises any exception from the call.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    columns = SCHEMAS[table]
    return create_literal_table(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def append_parquet_file(
    data_dir: Path, table: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet file to a table in ``data_dir``."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table])))
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark skips hidden files, so write to one and rename it: a stream never sees a partial file.
    pq.write_table(rows, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_csv_rows(
    path: Path, rows: Iterable[Iterable], encoding: str = "utf-8", **dialect
) -> str:
    """Write a CSV file without Spark and return its path."""
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def read_csv_rows(directory: Path | str, **dialect) -> list[dict[str, str]]:
    """Read a directory of CSV files in file name order, without Spark."""
    csv.field_size_limit(sys.maxsize)
    rows = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, **dialect)
    return rows


def read_json_rows(directory: Path) -> list[dict]:
    """Read a directory of JSON Lines files without Spark."""
    texts = [
        path.read_text(encoding="utf-8") for path in sorted(directory.glob("*.json"))
    ]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def collect_by_key(rows: DataFrame, *key: str) -> dict:
    """Collect rows into a dictionary by key, asserting that the key is unique."""
    collected = rows.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in collected
    }
    assert len(rows_by_key) == len(collected), f"{key} is not unique"
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL query in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection.sql(sql)


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query result."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    rows = expected.fetchall()
    assert rows or may_be_empty, "The input does not exercise this query."
    assert_same_rows(actual_df.collect(), rows)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, with a float tolerance for summation-order error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert all(map(_values_match, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"


def assert_stratified_holdout(assignments: Sequence[tuple[int, str]]) -> None:
    """Assert that the ``(label, split)`` pairs have a 20% holdout, stratified by label."""
    holdout_counts = Counter(label for label, split in assignments if split == "test")
    assert holdout_counts.total() == math.ceil(len(assignments) / 5)
    for label, class_size in Counter(label for label, _ in assignments).items():
        assert (
            abs(
                holdout_counts[label]
                - holdout_counts.total() * class_size / len(assignments)
            )
            <= 0.5
        )


def brute_force_auc(pairs: Iterable[tuple[int, float]]) -> float:
    """Compute ROC AUC of ``(label, score)`` pairs by comparing every positive with every negative."""
    labels, scores = np.array(list(pairs)).T
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])) + 1
        ).mean()
        / 2
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
