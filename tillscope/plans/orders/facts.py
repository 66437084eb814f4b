"""Order-level facts aggregated from line items, payments and reviews.

Each child table is aggregated to one row per order before it is joined. This prevents join
fan-out and makes every join one-to-one on the existing partitioning key.
Only the facts requested by the caller are computed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillscope.functions.times import days_between
from tillscope.operators.skew import lookup_join
from tillscope.operators.summaries import Measure, summarise, summarise_repartitioned
from tillscope.scratch import materialize
from tillscope.sources.orders import OrderTables
from tillscope.sources.schemas import SCHEMAS

UNKNOWN_SQL_LITERAL = "'unknown'"

ITEM_SUMMARY_MEASURES = {
    "item_count": Measure("count", "order_item_id"),
    "price_sum": Measure("sum", "price"),
    "freight_sum": Measure("sum", "freight_value"),
    "unique_products": Measure("distinct", "product_id"),
    "unique_sellers": Measure("distinct", "seller_id"),
    "product_category_mode": Measure(
        "commonest", "product_category_name", UNKNOWN_SQL_LITERAL
    ),
    "product_weight_mean": Measure("mean", "product_weight_g"),
    "product_photos_mean": Measure("mean", "product_photos_qty"),
}
ITEM_FACT_MEASURES = ITEM_SUMMARY_MEASURES | {
    "main_category": Measure("commonest", "product_category_name"),
    "unique_categories": Measure("distinct", "product_category_name"),
    "categories": Measure("values", "product_category_name"),
    "name_length_mean": Measure("mean", "product_name_length"),
    "description_length_mean": Measure("mean", "product_description_length"),
    "volume_mean": Measure(
        "mean", "product_length_cm * product_height_cm * product_width_cm"
    ),
}
PAYMENT_SUMMARY_MEASURES = {
    "payment_value_sum": Measure("sum", "payment_value"),
    "payment_installments_mean": Measure("mean", "payment_installments"),
    "payment_sequential_max": Measure("max", "payment_sequential"),
    "payment_types_nunique": Measure("distinct", "payment_type"),
}
PAYMENT_FACT_MEASURES = PAYMENT_SUMMARY_MEASURES | {
    "main_payment_type": Measure("commonest", "payment_type"),
    "payment_types": Measure("values", "payment_type"),
    "payment_installments_max": Measure("max", "payment_installments"),
}
REVIEW_FACT_MEASURES = {
    "review_score_mean": Measure("mean", "review_score"),
    "review_score_min": Measure("min", "review_score"),
    "review_score_max": Measure("max", "review_score"),
}

DELIVERY_COLUMNS = ("order_delivered_customer_date", "order_estimated_delivery_date")

# Product attributes that fall back to the item price when the product table lacks the column.
PRICE_BACKED_ATTRIBUTES = ("product_weight_g", "product_photos_qty")


def join_product_attributes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product attributes onto line items.

    Columns missing from ``products`` are null, except for ``PRICE_BACKED_ATTRIBUTES``.
    """
    product_schema = SCHEMAS["shop_products"]
    available_columns = [name for name in product_schema if name in products.columns]
    enriched_items = lookup_join(
        items,
        products.select(available_columns),
        "product_id",
        "left",
        spread_by=["order_id", "order_item_id"],
    )
    return enriched_items.withColumns(
        {
            name: expr(
                "price"
                if name in PRICE_BACKED_ATTRIBUTES
                else f"cast(NULL AS {data_type})"
            )
            for name, data_type in product_schema.items()
            if name not in available_columns
        }
    )


def summarise_items(
    items: DataFrame,
    products: DataFrame,
    measures: Mapping[str, Measure] = ITEM_SUMMARY_MEASURES,
) -> DataFrame:
    """Aggregate line items to one row per order, without deduplicating them."""
    enriched_items = join_product_attributes(items, products)
    return summarise_repartitioned(
        enriched_items, "order_id", measures, judged_by=items
    )


def summarise_payments(
    payments: DataFrame, measures: Mapping[str, Measure] = PAYMENT_SUMMARY_MEASURES
) -> DataFrame:
    """Aggregate payments to one row per order, without deduplicating them."""
    return summarise_repartitioned(payments, "order_id", measures)


def with_order_facts(
    orders: DataFrame,
    tables: OrderTables,
    fact_names: Sequence[str],
    few_orders: bool = False,
) -> DataFrame:
    """Add the requested facts missing from ``orders``; they are null for orders with no child rows.

    Set ``few_orders`` when ``orders`` is a small subset of all orders, to filter the child tables
    with a semi join before aggregating them.
    """

    def get_missing_measures(facts: Mapping[str, Measure]) -> dict[str, Measure]:
        return {
            name: facts[name]
            for name in fact_names
            if name in facts and name not in orders.columns
        }

    def filter_child_rows(child_df: DataFrame) -> DataFrame:
        if not few_orders:
            return child_df
        order_ids = orders.select("order_id")
        return materialize(
            lookup_join(
                child_df, order_ids, "order_id", "left_semi", spread_by=child_df.columns
            )
        )

    summaries = []
    if measures := get_missing_measures(ITEM_FACT_MEASURES):
        items = filter_child_rows(tables.items)
        if all(measure.of in items.columns for measure in measures.values()):
            summaries.append(summarise(items, "order_id", measures))
        else:
            summaries.append(summarise_items(items, tables.products, measures))
    if measures := get_missing_measures(PAYMENT_FACT_MEASURES):
        summaries.append(
            summarise_payments(filter_child_rows(tables.payments), measures)
        )
    if measures := get_missing_measures(REVIEW_FACT_MEASURES):
        summaries.append(
            summarise(filter_child_rows(tables.reviews), "order_id", measures)
        )
    return reduce(
        lambda left, right: left.join(right, "order_id", "left"), summaries, orders
    )


def with_delivery_days(orders: DataFrame, delivered: Column | None = None) -> DataFrame:
    """Add the days from purchase to delivery, and from estimated to actual delivery."""
    actual_date, estimated_date = map(col, DELIVERY_COLUMNS)
    delivered = actual_date if delivered is None else delivered
    return orders.withColumns(
        {
            "delivery_days": days_between(col("purchased_at"), delivered),
            "estimated_delay_days": days_between(estimated_date, delivered),
        }
    )
