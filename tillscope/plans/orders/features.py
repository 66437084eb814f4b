"""Core per-person features. All orders are weighted equally, regardless of status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillscope.functions.times import days_between, time_literal
from tillscope.operators.summaries import Measure, summarise, summarise_repartitioned
from tillscope.plans.orders.facts import (
    DELIVERY_COLUMNS,
    ITEM_SUMMARY_MEASURES,
    PAYMENT_SUMMARY_MEASURES,
    UNKNOWN_SQL_LITERAL,
    with_delivery_days,
    with_order_facts,
)
from tillscope.plans.orders.snapshot import PERSON_KEY, Horizon, Snapshot
from tillscope.sources.orders import OrderTables

# Feature inputs: columns of the orders table, and facts aggregated from its child tables.
ORDER_COLUMNS = ("order_status", *DELIVERY_COLUMNS)
ORDER_FACTS = (*ITEM_SUMMARY_MEASURES, *PAYMENT_SUMMARY_MEASURES, "review_score_mean")

ACTIVITY_FEATURES = {
    "order_count": Measure("count", "1"),
    "first_order_date": Measure("min", "purchased_at"),
    "last_order_date": Measure("max", "purchased_at"),
}
BEHAVIOUR_FEATURES = {
    "order_count": ACTIVITY_FEATURES["order_count"],
    "total_spent": Measure("sum", "payment_value_sum"),
    "avg_order_value": Measure("mean", "payment_value_sum"),
    "total_items": Measure("sum", "item_count"),
    "avg_items_per_order": Measure("mean", "item_count"),
    "total_products": Measure("sum", "unique_products"),
    "avg_freight": Measure("mean", "freight_sum"),
    "avg_review_score": Measure("mean", "review_score_mean"),
    "avg_delivery_days": Measure("mean", "delivery_days"),
    "avg_delay_days": Measure("mean", "estimated_delay_days"),
    # Despite its name, this is the most frequent status, not the status of the latest order.
    "last_order_status": Measure("commonest", "order_status", UNKNOWN_SQL_LITERAL),
    "favorite_category": Measure(
        "commonest", "product_category_mode", UNKNOWN_SQL_LITERAL
    ),
    "avg_payment_installments": Measure("mean", "payment_installments_mean"),
    "avg_payment_type_count": Measure("mean", "payment_types_nunique"),
    "avg_sellers": Measure("mean", "unique_sellers"),
    "avg_product_weight": Measure("mean", "product_weight_mean"),
    "avg_product_photos": Measure("mean", "product_photos_mean"),
}
CUSTOMER_FEATURES = BEHAVIOUR_FEATURES | ACTIVITY_FEATURES

# Features that depend on post-purchase events and can therefore leak data from after the cutoff.
LEAKAGE_PRONE_FEATURES = ("avg_review_score", "avg_delivery_days", "avg_delay_days")


def enrich_orders(
    orders: DataFrame, tables: OrderTables, few_orders: bool = False
) -> DataFrame:
    """Add item, payment and review aggregates and delivery times to each order."""
    return with_delivery_days(with_order_facts(orders, tables, ORDER_FACTS, few_orders))


def customer_features(history: DataFrame, tables: OrderTables) -> DataFrame:
    """Compute spending, basket, delivery and satisfaction features for each person."""
    orders = enrich_orders(history, tables)
    return summarise_repartitioned(
        orders, PERSON_KEY, CUSTOMER_FEATURES, judged_by=history
    )


def with_frequency(person_features: DataFrame) -> DataFrame:
    """Add the days between a person's first and last order, and orders per day over that span."""
    lifetime_days = days_between(col("first_order_date"), col("last_order_date"))
    return person_features.withColumn(
        "customer_lifetime_days", lifetime_days
    ).withColumn(
        "purchase_frequency", expr("order_count / (customer_lifetime_days + 1)")
    )


def with_recency(
    person_features: DataFrame, latest_purchase: datetime | None
) -> DataFrame:
    """Add the days from a person's last order to the latest purchase across all customers."""
    recency_days = days_between(col("last_order_date"), time_literal(latest_purchase))
    return person_features.withColumn("recency_days", recency_days)


def with_time_features(person_features: DataFrame, horizon: Horizon) -> DataFrame:
    """Add recency, lifetime, frequency and the days from the first order to the cutoff."""
    age_days = days_between(col("first_order_date"), time_literal(horizon.cutoff))
    enriched_features = with_frequency(
        with_recency(person_features, horizon.last_history_purchase)
    )
    return enriched_features.withColumn("customer_age_days", age_days)


def compute_point_in_time_features(snapshot: Snapshot, reviews: DataFrame) -> DataFrame:
    """Compute ``LEAKAGE_PRONE_FEATURES`` as of the cutoff and count the excluded events.

    An order placed before the cutoff may be delivered or reviewed after it. Training on those
    events would leak information that is unavailable at inference time.
    """
    horizon = snapshot.horizon
    review_summary = summarise(
        reviews.withColumn("known", horizon.is_history("review_answer_timestamp")),
        "order_id",
        {
            "review_score_mean": Measure("mean", "if(known, review_score, NULL)"),
            "hidden_reviews": Measure("sum", "if(known, 0, 1)"),
        },
    )
    history = snapshot.history().drop("review_score_mean")
    orders = with_delivery_days(
        history.withColumn("arrived", horizon.is_history(DELIVERY_COLUMNS[0])),
        delivered=when(col("arrived"), col(DELIVERY_COLUMNS[0])),
    )
    measures = {name: BEHAVIOUR_FEATURES[name] for name in LEAKAGE_PRONE_FEATURES} | {
        "hidden_deliveries": Measure("sum", "if(NOT arrived, 1, 0)"),
        "hidden_reviews": Measure("sum", "hidden_reviews"),
    }
    return summarise(
        orders.join(review_summary, "order_id", "left"), PERSON_KEY, measures
    )
