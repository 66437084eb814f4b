"""SparkSession builders for the CLI, tests and notebooks.

Every function in the library also works with an externally created session: the settings below
only affect performance, never results.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Boosting checkpoints its residuals every few trees; let Spark clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Hyperparameter search runs the same plans for every fold; keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds a row per person, order or turn, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Local mode runs in a single JVM, where throughput matters more than short GC pauses.
LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:MetaspaceSize=512m"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings; ``spark-submit`` picks the master if unset."""
    builder = SparkSession.builder.appName("tillscope").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(os.cpu_count() if cores == "*" else cores),
    }
    return build_session(f"local[{cores}]", {**local_conf, **(settings or {})})
