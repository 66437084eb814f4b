"""Join and partitioning helpers for skewed data, where a few hot keys account for most rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from tillscope.sources.tables import create_literal_table

ROWS_PER_SLICE = 20_000
ROWS_PER_PARTITION = 500_000
MIN_ROWS_PER_BUCKET = 5000
MAX_SLICES_PER_KEY = 8192
MAX_SALTED_KEYS = 1000
SAMPLED_ROWS_PER_SLICE = 100

_HELPER_COLUMNS = ("_key_hash", "_slices", "_salt")

_log = logging.getLogger(__name__)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return ``rows.join(lookup_df, join_key, how)``, salting hot keys to avoid skewed tasks.

    A plain join is used if either side is within the session's broadcast threshold. Otherwise
    each hot key of ``rows`` (including null) is salted into slices of about ``rows_per_slice``
    rows, and its lookup rows are replicated once per slice. The salt is a hash of the
    ``spread_by`` columns rather than a random number, so partitioning is deterministic across
    task retries. Unsalted keys are joined normally and rely on AQE skew handling.

    Hot key detection makes an extra pass over the join key of ``rows``, so pass a table scan or a
    materialized DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join cannot keep unmatched lookup rows, as {how!r} would."
        )
    if _fits_broadcast(rows) or _fits_broadcast(lookup_df):
        return rows.join(lookup_df, join_key, how)
    hot_keys = _estimate_hot_keys(rows, join_key, rows_per_slice)
    if not hot_keys:
        return rows.join(lookup_df, join_key, how)

    _log.info("Salting %d hot values of %s.", len(hot_keys), join_key)
    # Safe to broadcast: at most MAX_SALTED_KEYS rows.
    slice_counts_df = broadcast(
        create_literal_table(rows.sparkSession, hot_keys, "_key_hash long, _slices int")
    )

    def with_slice_counts(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", xxhash64(col(join_key).cast("string")))
        return hashed_df.join(slice_counts_df, "_key_hash", "left").fillna(
            {"_slices": 1}
        )

    salted_df = with_slice_counts(rows).withColumn(
        "_salt", pmod(F.hash(*spread_by), col("_slices"))
    )
    replicated_df = with_slice_counts(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _slices - 1))")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop(
        *_HELPER_COLUMNS
    )


def repartition_unless_skewed(
    rows: DataFrame,
    key: str,
    judged_by: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Repartition by ``key`` if no key is hot, so that groupings that include it share one shuffle.

    If there is a hot key, ``rows`` is returned unchanged and each grouping does its own partial
    aggregation and shuffle. Pass ``judged_by`` to estimate size and skew from a DataFrame with the
    same keys that is cheaper to read than ``rows``. Large inputs get more partitions than
    ``spark.sql.shuffle.partitions`` to keep the partition size bounded.
    """
    keys_df = rows if judged_by is None else judged_by
    if _fits_broadcast(keys_df):
        return rows.repartition(key)
    if _estimate_hot_keys(keys_df, key, rows_per_slice):
        return rows
    num_partitions = math.ceil(keys_df.count() / ROWS_PER_PARTITION)
    is_large = num_partitions > int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartition(num_partitions, key) if is_large else rows.repartition(key)


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into ``(non-skewed rows, hot key rows)``; the second is None if no key is hot.

    All rows of a key go to the same output. Pass a table scan or a materialized DataFrame.
    """
    hot_key_hashes = [
        key_hash for key_hash, _ in _estimate_hot_keys(rows, key, ROWS_PER_SLICE)
    ]
    if not hot_key_hashes:
        return rows, None
    is_hot = xxhash64(col(key).cast("string")).isin(hot_key_hashes)
    return rows.filter(~is_hot), rows.filter(is_hot)


def get_bucket_count(rows: DataFrame) -> int:
    """Return a bucket count matching the partition count of :func:`repartition_unless_skewed`.

    Small tables get fewer buckets: Spark coalesces nearly empty shuffle partitions, but runs one
    task per bucket.
    """
    row_count = rows.count()
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(shuffle_partitions, row_count // MIN_ROWS_PER_BUCKET),
        math.ceil(row_count / ROWS_PER_PARTITION),
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _estimate_hot_keys(
    rows: DataFrame, key: str, rows_per_slice: int
) -> list[tuple[int, int]]:
    """Sample ``rows`` to estimate ``(key hash, slice count)`` for keys that need multiple slices.

    The estimate only affects how rows are distributed, never which rows match.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / rows_per_slice)
    sampled_per_slice = rows_per_slice * fraction
    hot_key_counts = (
        rows.select(xxhash64(col(key).cast("string")).alias("key_hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(col("count") >= 2 * sampled_per_slice)
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    return [
        (key_hash, min(MAX_SLICES_PER_KEY, int(sample_count / sampled_per_slice)))
        for key_hash, sample_count in hot_key_counts
    ]
