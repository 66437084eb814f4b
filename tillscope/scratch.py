"""Scratch storage that survives executor failures.

Intermediate results are written to the shared directory set in ``spark.checkpoint.dir``, so losing
a node only requires rerunning its in-flight tasks.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure Spark checkpoints to the directory shared by all executors, and return its path.

    The setting may only be omitted in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        # Spark checkpoints into a subdirectory of the configured directory.
        active_dir = (sc.getCheckpointDir() or "").rpartition("/")[0]
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
        if not checkpoint_dir:
            if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tillscope-")
        if files.qualify_path(spark, checkpoint_dir) != active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs without an output directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so downstream steps can reuse it without recomputation."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize ``rows`` as a bucketed table, so grouping or joining on ``key`` needs no shuffle.

    Unlike a checkpoint from :func:`materialize`, which loses an adaptive plan's output
    partitioning, a bucketed table retains it. Each bucket is read by a single task, so ``key``
    must not be skewed.
    """
    spark = rows.sparkSession
    table_name = f"tillscope_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key)
    writer.saveAsTable(
        table_name, format="parquet", path=make_scratch_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table only removes its catalog entry; the data stays readable.
        spark.sql(f"DROP TABLE {table_name}")


class SharedTableCache:
    """A thread-safe cache of DataFrames, each materialized once on first access."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, threading.Lock] = {}
        self._tables: dict[Hashable, DataFrame] = {}

    def get(self, name: Hashable, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached table for ``name``, materializing ``build_fn()`` on a cache miss."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._tables:
                self._tables[name] = materialize(build_fn())
            return self._tables[name]


def ensure_min_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` if it has fewer partitions than the default parallelism.

    Use before expensive per-row work to keep all cores busy. Inputs that already have enough
    partitions are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
