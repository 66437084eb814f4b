"""Writers for job outputs: tables, reports and models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillscope.scratch import make_scratch_path
from tillscope.sources import files
from tillscope.sources.csv_files import CSV_OPTIONS
from tillscope.sources.keyed_table import KeyedTable


class OutputFolder:
    """A directory of named outputs, each a subdirectory of part files written in parallel.

    Writing to an existing name overwrites only that output; the root directory and its other
    contents are left intact. ``path`` defaults to a new path in the session's scratch directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(path).rstrip("/") if path else make_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def keyed_table(
        self, name: str, keys: Sequence[str], newest_by: str | None = None
    ) -> KeyedTable:
        """Return an output table that is upserted instead of overwritten."""
        return KeyedTable(self.spark, self.path(name), keys, newest_by)

    def write_table(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.path(name), mode="overwrite", partitionBy=partition_by
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame, separator: str = ",") -> str:
        """Write CSV files with a header and return the output path.

        If ``df`` is sorted, reading the part files in name order preserves its ordering.
        """
        df.write.options(
            **CSV_OPTIONS,
            sep=separator,
            emptyValue="",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        ).csv(self.path(name), mode="overwrite")
        return self.path(name)

    def write_json(self, name: str, df: DataFrame) -> str:
        """Write one JSON object per row, including null fields, and return the output path."""
        df.write.json(self.path(name), mode="overwrite", ignoreNullFields=False)
        return self.path(name)

    def write_model(self, name: str, model: PipelineModel) -> str:
        """Save a classifier with its preprocessing stages and return the model path."""
        model.write().overwrite().save(self.path(name))
        files.mark_complete(self.spark, self.path(name))
        return self.path(name)

    def write_model_once(self, name: str, fit: Callable[[], PipelineModel]) -> str:
        """Fit and save a model unless a previous run saved it successfully; return its path."""
        if files.is_complete(self.spark, self.path(name)):
            return self.path(name)
        return self.write_model(name, fit())
