"""Snapshots that split orders at a cutoff date into history and a prediction window."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, to_date, when

from tillscope.functions.times import time_literal
from tillscope.operators.skew import lookup_join
from tillscope.scratch import materialize
from tillscope.sources.orders import OrderTables

PERSON_KEY = "customer_unique_id"
PREDICTION_DAYS = 90

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Horizon:
    """A prediction window of length ``days`` that starts at midnight on ``cutoff``.

    ``cutoff`` is None if no order has a valid purchase timestamp. ``last_history_purchase`` is
    None if there is no purchase before the cutoff.
    """

    days: int
    cutoff: date | None
    last_history_purchase: datetime | None

    def cutoff_date(self) -> Column:
        """Return the cutoff as a literal date column."""
        return time_literal(self.cutoff).cast("date").alias("cutoff_date")

    def is_history(self, time_column: str = "purchased_at") -> Column:
        """Return a predicate for timestamps before the cutoff."""
        return col(time_column) < time_literal(self.cutoff)

    def is_future(self, time_column: str = "purchased_at") -> Column:
        """Return a predicate for timestamps in the prediction window.

        The end is exclusive, which leaves out the last, incomplete day of data.
        """
        window_end = self.cutoff and self.cutoff + timedelta(days=self.days)
        return ~self.is_history(time_column) & (
            col(time_column) < time_literal(window_end)
        )


@dataclass(frozen=True)
class Snapshot:
    """Orders joined to their account and person, paired with a prediction horizon."""

    horizon: Horizon
    orders: DataFrame

    def history(self) -> DataFrame:
        """Return the orders before the cutoff that have a non-null person key."""
        return self.orders.filter(self.horizon.is_history()).dropna(subset=PERSON_KEY)

    def materialized(self, *columns: str) -> Snapshot:
        """Return a checkpointed snapshot, so the orders are parsed and joined only once.

        Selects the keys, the purchase timestamp and ``columns``, and drops orders with a null
        person key or purchase timestamp.
        """
        valid_orders = self.orders.dropna(subset=[PERSON_KEY, "purchased_at"])
        return Snapshot(
            self.horizon,
            materialize(
                valid_orders.select("order_id", PERSON_KEY, "purchased_at", *columns)
            ),
        )


def create_snapshot(
    tables: OrderTables, prediction_days: int = PREDICTION_DAYS
) -> Snapshot:
    """Create a snapshot with its cutoff ``prediction_days`` before the latest purchase date."""
    (horizon,) = compute_horizons(tables.orders, [prediction_days])
    _log.info("Predicting %d days from the cutoff %s.", horizon.days, horizon.cutoff)
    return Snapshot(horizon, join_orders_to_customers(tables))


def compute_horizons(
    orders: DataFrame, prediction_days: Sequence[int]
) -> list[Horizon]:
    """Compute a horizon for each value in ``prediction_days`` in a single scan.

    Each cutoff is that many days before the latest purchase date.
    """
    if min(prediction_days) < 1:
        raise ValueError("A prediction horizon must be at least one day.")
    # An n-day horizon has at most n + 1 purchase dates on or after its cutoff, so fetching n + 2
    # also finds the last purchase before the cutoff.
    latest_per_day = (
        orders.selectExpr("order_purchase_timestamp AS time")
        .groupBy(to_date("time"))
        .agg(F.max("time").alias("latest"))
        .dropna(subset="latest")
        .orderBy(desc("latest"))
        .take(max(prediction_days) + 2)
    )
    purchase_times = [row.latest for row in latest_per_day]
    horizons = []
    for days in prediction_days:
        cutoff = (
            purchase_times[0].date() - timedelta(days=days) if purchase_times else None
        )
        last_history_purchase = next(
            (ts for ts in purchase_times if ts.date() < cutoff), None
        )
        horizons.append(Horizon(days, cutoff, last_history_purchase))
    return horizons


def compute_consecutive_horizons(
    orders: DataFrame, prediction_days: int, count: int
) -> list[Horizon]:
    """Compute ``count`` contiguous windows, earliest first, ending at the latest purchase date."""
    horizons = compute_horizons(
        orders, [prediction_days * n for n in range(count, 0, -1)]
    )
    return [replace(horizon, days=prediction_days) for horizon in horizons]


def join_orders_to_customers(tables: OrderTables) -> DataFrame:
    """Left join orders to customers, adding the person key and address (null if unmatched)."""
    orders = tables.orders.withColumnRenamed("order_purchase_timestamp", "purchased_at")
    return lookup_join(
        orders, tables.customers, "customer_id", "left", spread_by=["order_id"]
    )


def label_periods(snapshot: Snapshot) -> DataFrame:
    """Label each order's period as 'history', 'future' or 'unused'."""
    horizon = snapshot.horizon
    period = when(horizon.is_history(), "history").when(horizon.is_future(), "future")
    return snapshot.orders.select(
        "order_id",
        PERSON_KEY,
        "purchased_at",
        horizon.cutoff_date(),
        period.otherwise("unused").alias("period"),
    )
