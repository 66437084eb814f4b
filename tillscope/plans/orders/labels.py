"""Repeat-purchase labels and checks that they form a usable training target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    struct,
)

from tillscope.operators.skew import lookup_join
from tillscope.plans.orders.snapshot import PERSON_KEY, Horizon, Snapshot
from tillscope.sources.tables import create_literal_table


class UntrainableDatasetError(ValueError):
    """Raised when the orders cannot be used to train a classifier at the given horizon."""


def build_repeat_purchase_labels(
    orders: DataFrame, horizons: Sequence[Horizon]
) -> DataFrame:
    """Build one label per horizon for each person with an order before its cutoff.

    ``future_orders`` counts orders of any status in the prediction window. ``target`` is 1 if
    there is at least one, and 0 otherwise.
    """
    return (
        _count_orders_by_horizon(orders.dropna(subset=PERSON_KEY), horizons)
        .filter("history_orders > 0")
        .selectExpr(
            "prediction_days",
            PERSON_KEY,
            "cutoff_date",
            "future_orders",
            "int(future_orders > 0) AS target",
        )
    )


def build_person_targets(snapshot: Snapshot) -> DataFrame:
    """``(customer_unique_id, target)`` of everyone who bought before the cutoff."""
    return build_repeat_purchase_labels(snapshot.orders, [snapshot.horizon]).select(
        PERSON_KEY, "target"
    )


def expand_to_accounts(person_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Expand each person's row to one row per account, including accounts without orders."""
    return lookup_join(customers, person_df, PERSON_KEY, spread_by=["customer_id"])


def require_trainable(snapshot: Snapshot) -> None:
    """Fail fast, before any expensive work, if no classifier can be trained on the snapshot."""
    horizon = snapshot.horizon
    if horizon.cutoff is None:
        raise UntrainableDatasetError("No order has a valid purchase time.")
    if horizon.last_history_purchase is None:
        raise UntrainableDatasetError(
            f"The history is empty: nothing was bought before {horizon.cutoff}."
        )
    if (
        not build_person_targets(snapshot)
        .selectExpr("min(target) < max(target)")
        .first()[0]
    ):
        raise UntrainableDatasetError(
            f"The target has one class: within {horizon.days} days, all or none of the earlier "
            "buyers came back. Try another horizon."
        )


def check_horizons(
    orders: DataFrame, customers: DataFrame, horizons: Sequence[Horizon]
) -> DataFrame:
    """Report the dataset size, class balance and validation status for each horizon."""
    account_counts = customers.groupBy(PERSON_KEY).agg(count("*").alias("accounts"))
    dataset_sizes = (
        _count_orders_by_horizon(orders, horizons)
        .join(account_counts, PERSON_KEY, "left")
        .groupBy("prediction_days")
        .agg(
            expr("sum(history_orders) AS history_orders"),
            expr("sum(future_orders) AS future_orders"),
            expr("sum(accounts) FILTER (WHERE history_orders > 0) AS dataset_rows"),
            expr(
                "sum(accounts) FILTER (WHERE history_orders > 0 AND future_orders > 0)"
                " AS positive_rows"
            ),
        )
    )
    horizons_df = create_literal_table(
        orders.sparkSession,
        [(horizon.days, horizon.cutoff) for horizon in horizons],
        "prediction_days int, cutoff_date date",
    )
    verdict_sql = """CASE WHEN cutoff_date IS NULL THEN 'no_valid_dates'
                      WHEN history_orders = 0 THEN 'empty_history'
                      WHEN positive_rows IN (0, dataset_rows) THEN 'one_class'
                      ELSE 'ok' END"""
    checks = horizons_df.join(dataset_sizes, "prediction_days", "left").fillna(0)
    return checks.withColumn("verdict", expr(verdict_sql))


def _count_orders_by_horizon(
    orders: DataFrame, horizons: Sequence[Horizon]
) -> DataFrame:
    """Count historical and future orders per person and horizon in a single shuffle."""
    count_structs = [
        struct(
            lit(horizon.days).alias("prediction_days"),
            horizon.cutoff_date(),
            count_if(horizon.is_history()).alias("history_orders"),
            count_if(horizon.is_future()).alias("future_orders"),
        )
        for horizon in horizons
    ]
    counts_by_person = orders.groupBy(PERSON_KEY).agg(
        array(*count_structs).alias("horizons")
    )
    return counts_by_person.select(PERSON_KEY, inline_outer("horizons"))
