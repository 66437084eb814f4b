"""Checkpointed streaming sinks that resume without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.scratch import materialize
from tillscope.sources.outputs import OutputFolder


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class StreamTarget:
    """The output location for a stream's tables and checkpoints, and its trigger.

    With an ``interval`` such as '1 minute', the query runs until stopped; otherwise it processes
    the available data and terminates. Restarting with the same output resumes from the checkpoint.
    """

    output: OutputFolder
    interval: str | None = None

    def append(self, name: str, df: DataFrame) -> StreamingTable:
        """Append to a Parquet table whose commit log hides files from uncommitted batches."""
        path = self.output.path(name)
        query = self._writer(name, df).format("parquet").start(path)
        return StreamingTable(
            query, lambda: self.output.spark.read.schema(df.schema).parquet(path)
        )

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> StreamingTable:
        """Upsert each micro-batch's changed rows; replaying a batch is idempotent."""
        table = self.output.keyed_table(name, keys)
        return StreamingTable(self.for_each_batch(name, df, table.upsert), table.read)

    def upsert_rollup(
        self,
        name: str,
        partials_df: DataFrame,
        keys: Sequence[str],
        enrich: Callable[[DataFrame], DataFrame],
        roll_up: Callable[[DataFrame], DataFrame],
    ) -> StreamingTable:
        """Maintain a rollup table from a stream of partial aggregates.

        Each micro-batch's changed partials are passed to ``enrich`` and upserted by ``keys``, the
        first of which is the rollup key. ``roll_up`` then recomputes each affected key from all
        its stored partials. Lookups thus see one row per partial, regardless of input row count.
        """
        partials_table = self.output.keyed_table(f"{name}_parts", keys)
        rollup_table = self.output.keyed_table(name, keys[:1])

        def upsert_batch(batch_df: DataFrame) -> None:
            # State is committed only if the batch is fully consumed, which a join may not do.
            enriched_df = enrich(materialize(batch_df))
            affected_keys_df = (
                partials_table.upsert(enriched_df).select(keys[0]).distinct()
            )
            rollup_table.upsert(roll_up(partials_table.read(only=affected_keys_df)))

        return StreamingTable(
            self.for_each_batch(name, partials_df, upsert_batch), rollup_table.read
        )

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass each micro-batch's changed rows to ``process_batch``, which must be idempotent."""
        writer = self._writer(name, df).outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, _batch_id: process_batch(batch_df)
        ).start()

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.output.path(f"progress/{name}")
        return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )
