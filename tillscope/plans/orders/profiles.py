"""Behavioural profiles aggregated from order history, with one row per person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lag, to_date

from tillscope.functions.times import SECONDS_PER_HOUR, days_between, seconds_between
from tillscope.operators.ordering import top_n_per_group
from tillscope.operators.skew import repartition_unless_skewed
from tillscope.operators.summaries import (
    Measure,
    summarise,
    finalize_partial_aggregates,
    pre_aggregate,
)
from tillscope.plans.orders.facts import (
    ITEM_FACT_MEASURES,
    UNKNOWN_SQL_LITERAL,
    join_product_attributes,
    with_order_facts,
)
from tillscope.plans.orders.snapshot import PERSON_KEY
from tillscope.scratch import materialize
from tillscope.sources.orders import OrderTables

LAST_ORDER_FACTS = ("main_payment_type", "main_category")
SPEND_FACTS = (
    "item_count",
    "payment_value_sum",
    "payment_installments_max",
    "payment_types",
    "review_score_min",
    "review_score_max",
)
PRODUCT_FACTS = (
    "name_length_mean",
    "description_length_mean",
    "volume_mean",
    "unique_categories",
    "categories",
)
ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def compute_order_gaps(history: DataFrame) -> DataFrame:
    """Compute each person's mean gap between consecutive orders, flooring each gap to whole days.

    Orders on the same date are 0 days apart, so only the first and last order of each date matter.
    Aggregating by date first bounds each window partition by calendar days instead of order count.
    """
    daily_orders = history.groupBy(PERSON_KEY, to_date("purchased_at")).agg(
        count("*").alias("orders"),
        F.min("purchased_at").alias("first"),
        F.max("purchased_at").alias("last"),
    )
    previous_purchase = lag("last").over(
        Window.partitionBy(PERSON_KEY).orderBy("first")
    )
    return (
        daily_orders.withColumn("gap", days_between(previous_purchase, col("first")))
        .groupBy(PERSON_KEY)
        .agg(
            expr("sum(orders) AS order_count"),
            expr(
                "try_divide(coalesce(sum(gap), 0), sum(orders) - 1) AS avg_days_between_orders"
            ),
        )
    )


def last_order_profile(history: DataFrame, tables: OrderTables) -> DataFrame:
    """Return the payment type, main category and purchase time of each person's latest order.

    Ties on purchase time are broken by the highest ``order_id``.
    """
    latest_first = [desc("purchased_at"), desc("order_id")]
    last_orders = top_n_per_group(history, "place", latest_first, [PERSON_KEY])
    return with_order_facts(last_orders, tables, LAST_ORDER_FACTS).selectExpr(
        PERSON_KEY,
        "order_id AS last_order_id",
        "main_payment_type AS last_payment_type",
        "main_category AS last_main_product_category",
        "month(purchased_at) AS last_purchase_month",
        "weekday(purchased_at) AS last_purchase_dayofweek",
        "hour(purchased_at) AS last_purchase_hour",
    )


def purchase_time_profile(history: DataFrame) -> DataFrame:
    """Compute each person's mean purchase hour, weekday and month, and weekend order ratio.

    Means are arithmetic, not circular. Monday is weekday 0.
    """
    return history.groupBy(PERSON_KEY).agg(
        expr("avg(hour(purchased_at)) AS avg_purchase_hour"),
        expr("avg(weekday(purchased_at)) AS avg_purchase_dayofweek"),
        expr("avg(month(purchased_at)) AS avg_purchase_month"),
        expr("avg(int(weekday(purchased_at) >= 5)) AS weekend_purchase_ratio"),
    )


def fulfilment_profile(history: DataFrame) -> DataFrame:
    """Compute each person's count and ratio of 'delivered' orders and mean approval delay."""
    approval_delay = seconds_between(col("purchased_at"), col("order_approved_at"))
    return history.groupBy(PERSON_KEY).agg(
        expr("count(*) AS order_count"),
        expr("count_if(order_status = 'delivered') AS delivered_orders"),
        expr("count_if(order_status = 'delivered') / count(*) AS delivered_ratio"),
        (avg(approval_delay) / SECONDS_PER_HOUR).alias("avg_approval_delay_hours"),
    )


def spend_profile(history: DataFrame, tables: OrderTables) -> DataFrame:
    """Compute max order value, payment usage, spend per item and review score range per person."""
    person_stats = (
        with_order_facts(history, tables, SPEND_FACTS)
        .groupBy(PERSON_KEY)
        .agg(
            expr("max(payment_value_sum) AS max_order_value"),
            expr("max(payment_installments_max) AS max_installments"),
            expr("coalesce(sum(payment_value_sum), 0) AS spent"),
            expr("sum(item_count) AS items"),
            expr("min(review_score_min) AS min_review_score"),
            expr("max(review_score_max) AS max_review_score"),
        )
    )
    payment_type_counts = _count_distinct_values(history, tables, "payment_types")
    return person_stats.join(payment_type_counts, PERSON_KEY, "left").selectExpr(
        PERSON_KEY,
        "max_order_value",
        "max_installments",
        "coalesce(variety, 0) AS payment_types_used",
        "try_divide(spent, items) AS avg_order_value_per_item",
        "min_review_score",
        "max_review_score",
    )


def product_profile(history: DataFrame, tables: OrderTables) -> DataFrame:
    """Compute mean product text lengths, mean volume and distinct category counts per person.

    Lengths and volume are averaged per order first, then across the person's orders.
    """
    orders = _with_product_facts(history, tables)
    person_stats = orders.groupBy(PERSON_KEY).agg(
        expr("avg(name_length_mean) AS avg_product_name_length"),
        expr("avg(description_length_mean) AS avg_product_description_length"),
        expr("avg(volume_mean) AS avg_product_volume"),
        expr("avg(unique_categories) AS avg_distinct_categories"),
    )
    return (
        person_stats.join(
            _count_distinct_values(orders, tables, "categories"), PERSON_KEY, "left"
        )
        .fillna({"variety": 0})
        .withColumnRenamed("variety", "unique_product_categories")
    )


def location_profile(history: DataFrame) -> DataFrame:
    """Count each person's distinct zip prefixes and states, and find their modal city and state."""
    measures = {
        "unique_zip_prefixes": Measure("distinct", "customer_zip_code_prefix"),
        "unique_states": Measure("distinct", "customer_state"),
        "customer_city": Measure("commonest", "customer_city", UNKNOWN_SQL_LITERAL),
        "customer_state": Measure("commonest", "customer_state", UNKNOWN_SQL_LITERAL),
    }
    return summarise(history, PERSON_KEY, measures)


def _with_product_facts(history: DataFrame, tables: OrderTables) -> DataFrame:
    """Materialize the person key and ``PRODUCT_FACTS`` for each order.

    Returns ``history`` unchanged if it already has all of the fact columns.
    """
    measures = {
        name: ITEM_FACT_MEASURES[name]
        for name in PRODUCT_FACTS
        if name not in history.columns
    }
    if not measures:
        return history
    line_items = join_product_attributes(tables.items, tables.products)
    partitioned_items = repartition_unless_skewed(
        line_items, "order_id", judged_by=tables.items
    )
    order_facts = finalize_partial_aggregates(
        pre_aggregate(partitioned_items, "order_id", measures), "order_id", measures
    )
    if partitioned_items is not line_items:
        # Partition sizes are bounded after repartitioning, so use a hash join to avoid a sort.
        order_facts = order_facts.hint("shuffle_hash")
    return materialize(
        history.join(order_facts, "order_id", "left").select(PERSON_KEY, *PRODUCT_FACTS)
    )


def _count_distinct_values(
    history: DataFrame, tables: OrderTables, fact_column: str
) -> DataFrame:
    """Count the distinct elements of an array-valued fact across each person's orders."""
    return (
        with_order_facts(history, tables, [fact_column])
        .select(PERSON_KEY, explode(fact_column).alias("value"))
        .groupBy(PERSON_KEY)
        # Categories and payment types have low cardinality, and count_distinct would shuffle twice.
        .agg(expr("bigint(size(collect_set(value))) AS variety"))
    )
