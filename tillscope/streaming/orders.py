"""Streaming per-person and per-order aggregates over orders, payments and reviews.

There is no watermark, because late data must always be counted. State holds one small row of
running aggregates per key rather than the input rows.
"""

from __future__ import annotations

from pyspark.sql.functions import expr

from tillscope.operators.summaries import finalize_partial_aggregates, pre_aggregate
from tillscope.plans.orders.features import ACTIVITY_FEATURES, with_frequency
from tillscope.plans.orders.snapshot import PERSON_KEY
from tillscope.sources.orders import OrderTables
from tillscope.streaming.sinks import StreamingTable, StreamTarget


def start_customer_activity_stream(
    tables: OrderTables, target: StreamTarget
) -> StreamingTable:
    """Maintain ``customer_activity`` from a stream of orders and a static table of accounts.

    Orders are pre-aggregated per account before the person lookup, so high-volume wholesale
    accounts do not skew the join.
    """
    purchases_df = tables.orders.selectExpr(
        "customer_id", "order_purchase_timestamp AS purchased_at"
    )
    person_lookup_df = tables.customers.select("customer_id", PERSON_KEY).dropna()
    return target.upsert_rollup(
        "customer_activity",
        pre_aggregate(purchases_df.dropna(), "customer_id", ACTIVITY_FEATURES),
        keys=[PERSON_KEY, "customer_id"],
        enrich=lambda accounts_df: accounts_df.join(person_lookup_df, "customer_id"),
        roll_up=lambda accounts_df: with_frequency(
            finalize_partial_aggregates(accounts_df, PERSON_KEY, ACTIVITY_FEATURES)
        ),
    )


def start_order_summary_stream(
    tables: OrderTables, target: StreamTarget
) -> StreamingTable:
    """Maintain ``order_summaries`` from independent order, payment and review streams.

    The streams are unioned and aggregated because a stream-stream join would have to keep every
    row in state indefinitely. An order is emitted only once its order record has arrived.
    """
    events_df = (
        tables.orders.selectExpr("order_id", "order_status", "true AS is_order")
        .unionByName(tables.payments.selectExpr("*", "true AS is_payment"), True)
        .unionByName(tables.reviews.select("order_id", "review_score"), True)
    )
    if_paid = "if(bool_or(is_payment), {}, NULL)".format
    summaries_df = events_df.groupBy("order_id").agg(
        expr("bool_or(is_order) AS has_arrived"),
        expr("max(order_status) AS order_status"),
        expr(if_paid("coalesce(sum(payment_value), 0)")).alias("payment_value_sum"),
        expr("avg(payment_installments) AS payment_installments_mean"),
        expr("max(payment_sequential) AS payment_sequential_max"),
        # Streaming does not support count distinct. The set grows with payment types, not rows.
        expr(if_paid("bigint(size(collect_set(payment_type)))")).alias(
            "payment_types_nunique"
        ),
        expr("avg(review_score) AS review_score_mean"),
    )
    known_orders_df = summaries_df.filter("has_arrived").drop("has_arrived")
    return target.upsert("order_summaries", known_orders_df, ["order_id"])
