"""Merge-on-read upserts on plain Parquet.

Each upsert writes only its own rows to ``changes/version=N``, and readers deduplicate by key.
Upsert cost therefore scales with the size of the change, not the table. Committed versions are
immutable, so crashes and concurrent reads are safe. The current rows are periodically compacted
into ``snapshots/version=N``, after which readers skip older versions. Files are sorted by key so
that selective lookups can skip unrelated Parquet pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillscope.operators.ordering import top_n_per_group
from tillscope.operators.skew import lookup_join
from tillscope.sources import files

CHANGES_PER_SNAPSHOT = 32
MAX_PUSHDOWN_KEYS = 200


class KeyedTable:
    """A versioned Parquet table with one current row per key.

    The row from the latest version takes precedence. If ``newest_by`` is set, the row with the
    highest value in that column does, regardless of arrival order. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: str | None = None,
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._precedence = [newest_by, "version"] if newest_by else ["version"]
        self._changes_per_snapshot = changes_per_snapshot

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert rows by key as the given or next version and return the written rows."""
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self._path} is already at version {latest}.")
        written_df = self._write(df, self._folder("changes", version))
        if len(self._live_versions()["changes"]) >= self._changes_per_snapshot:
            self._write(self.read(), self._folder("snapshots", self.latest_version()))
        return written_df

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        live_versions = self._live_versions()
        return max(live_versions["snapshots"] + live_versions["changes"], default=None)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, ignoring uncommitted versions.

        ``only`` filters the result and must contain distinct values of the first key column.
        """
        dfs = [
            self._spark.read.option("basePath", f"{self._path}/{kind}").parquet(
                *[self._folder(kind, version) for version in versions]
            )
            for kind, versions in self._live_versions().items()
            if versions
        ]
        if not dfs:
            raise FileNotFoundError(f"Nothing has been written to {self._path} yet.")
        versions_df = dfs[0] if len(dfs) == 1 else dfs[0].unionByName(dfs[1])
        if only is not None:
            versions_df = self._limit_to(versions_df, only)
        newest_first = [desc(name) for name in self._precedence]
        return top_n_per_group(versions_df, "_age", newest_first, self._keys).drop(
            "_age", "version"
        )

    def _limit_to(self, df: DataFrame, only: DataFrame) -> DataFrame:
        key = self._keys[0]
        key_values = [
            value for (value,) in only.select(key).take(MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(key_values) <= MAX_PUSHDOWN_KEYS:
            return df.filter(col(key).isin(key_values))
        return lookup_join(df, only, key, "left_semi", spread_by=self._keys)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.sortWithinPartitions(*self._keys).write.parquet(path, mode="overwrite")
        files.mark_complete(self._spark, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _live_versions(self) -> dict[str, list[int]]:
        """Return the latest committed snapshot version, if any, and later committed changes."""
        snapshot_version = next(self._complete_versions("snapshots", after=None), None)
        return {
            "snapshots": [] if snapshot_version is None else [snapshot_version],
            "changes": list(self._complete_versions("changes", after=snapshot_version)),
        }

    def _complete_versions(self, kind: str, after: int | None) -> Iterator[int]:
        names = files.list_names(self._spark, f"{self._path}/{kind}")
        versions = [
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        ]
        for version in sorted(versions, reverse=True):
            if after is not None and version <= after:
                return
            if files.is_complete(self._spark, self._folder(kind, version)):
                yield version

    def _folder(self, kind: str, version: int) -> str:
        return f"{self._path}/{kind}/version={version}"
