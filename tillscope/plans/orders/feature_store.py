"""A customer feature store that is refreshed incrementally, without rereading old orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from tillscope.functions.times import time_literal
from tillscope.operators.summaries import (
    merge_partial_aggregates,
    finalize_partial_aggregates,
    pre_aggregate,
)
from tillscope.plans.orders.features import (
    CUSTOMER_FEATURES,
    ORDER_COLUMNS,
    enrich_orders,
)
from tillscope.plans.orders.snapshot import PERSON_KEY, join_orders_to_customers
from tillscope.scratch import materialize
from tillscope.sources.orders import OrderTables
from tillscope.sources.outputs import OutputFolder


class FeatureStore:
    """Per-person features as of a cutoff date.

    Means and modes cannot be updated from their previous value alone, so each refresh also stores
    partial aggregates of its orders, partitioned by its starting cutoff. The final step commits
    the refresh by upserting the features with the new cutoff as their version.
    An interrupted refresh is safe to retry: it starts from the same cutoff and overwrites
    its own partition, so no order is double-counted.

    An order is aggregated with the items, payments and reviews available at refresh time. Orders
    that arrive after their date has been processed are excluded; :meth:`late_orders` reports them.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._features = self._folder.keyed_table("customer_features", [PERSON_KEY])

    def cutoff(self) -> date | None:
        """Return the exclusive cutoff date of the last refresh, or None if the store is empty."""
        version = self._features.latest_version()
        return None if version is None else date.fromordinal(version)

    def refresh(self, tables: OrderTables, cutoff: date) -> None:
        """Merge in orders from the stored cutoff (inclusive) to ``cutoff`` (exclusive)."""
        previous_cutoff = self.cutoff()
        if previous_cutoff is not None and cutoff <= previous_cutoff:
            return
        start_date = previous_cutoff or date.min
        new_orders = materialize(
            join_orders_to_customers(tables.purchased_between(start_date, cutoff))
            .dropna(subset=[PERSON_KEY, "purchased_at"])
            .select("order_id", PERSON_KEY, "purchased_at", *ORDER_COLUMNS)
        )
        enriched_orders = enrich_orders(
            new_orders, tables, few_orders=previous_cutoff is not None
        )
        partial_aggs = self._folder.write_table(
            f"tallies/since={start_date}",
            pre_aggregate(enriched_orders, PERSON_KEY, CUSTOMER_FEATURES),
        )
        if previous_cutoff is not None:
            stored_aggs = self._spark.read.parquet(self._folder.path("tallies"))
            affected_aggs = stored_aggs.join(
                partial_aggs.select(PERSON_KEY), PERSON_KEY, "left_semi"
            )
            partial_aggs = merge_partial_aggregates(
                affected_aggs, PERSON_KEY, CUSTOMER_FEATURES
            )
        updated_features = finalize_partial_aggregates(
            partial_aggs, PERSON_KEY, CUSTOMER_FEATURES
        )
        self._features.upsert(updated_features, version=cutoff.toordinal())

    def read(self) -> DataFrame:
        """Return one row per person who ordered before the stored cutoff."""
        return self._features.read()

    def late_orders(self, tables: OrderTables) -> DataFrame:
        """Count each person's ``late_orders``: pre-cutoff orders missing from the stored features."""
        expected_orders = join_orders_to_customers(tables).filter(
            col("purchased_at") < time_literal(self.cutoff())
        )
        return (
            expected_orders.dropna(subset=PERSON_KEY)
            .groupBy(PERSON_KEY)
            .count()
            .join(self.read(), PERSON_KEY, "left")
            .select(
                PERSON_KEY,
                (col("count") - zeroifnull("order_count")).alias("late_orders"),
            )
            .filter("late_orders > 0")
        )

    def changes_since(self, earlier_cutoff: date) -> DataFrame:
        """Return the features with a ``change_kind`` relative to ``earlier_cutoff``.

        The value is 'inserted', 'updated' or 'unchanged'.
        """
        cutoff_time = time_literal(earlier_cutoff)
        change_kind = (
            when(col("first_order_date") >= cutoff_time, "inserted")
            .when(col("last_order_date") >= cutoff_time, "updated")
            .otherwise("unchanged")
        )
        return self.read().withColumn("change_kind", change_kind)
