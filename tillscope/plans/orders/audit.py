"""Integrity checks for orders and child rows that cause missing or incomplete customer features."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit

from tillscope.functions.times import parse_time
from tillscope.operators.skew import lookup_join

# Each check is (table, problem, SQL deriving the affected row count from the per-order counts).
INTEGRITY_CHECKS = (
    ("shop_orders", "unknown_account", "unknown_account"),
    ("shop_orders", "no_person", "no_person"),
    ("shop_orders", "bad_purchase_time", "bad_time"),
    ("shop_orders", "no_items", "if(items = 0, orders, 0)"),
    ("shop_orders", "no_payments", "if(payments = 0, orders, 0)"),
    ("order_items", "unknown_product", "unknown_product"),
    ("order_items", "unknown_order", "if(orders = 0, items, 0)"),
    ("order_payments", "unknown_order", "if(orders = 0, payments, 0)"),
    ("order_reviews", "unknown_order", "if(orders = 0, reviews, 0)"),
)


def audit_order_tables(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Count integrity violations per table, order id and problem, including duplicate rows.

    All tables are unioned into one aggregation by order id, so very large orders are
    pre-aggregated before the shuffle.
    """
    accounts = read_raw("shop_customers").selectExpr(
        "customer_id", "customer_unique_id IS NULL AS anonymous"
    )
    orders = read_raw("shop_orders").select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    products = read_raw("shop_products").selectExpr("product_id", "true AS listed")
    items = read_raw("order_items").select("order_id", "order_item_id", "product_id")
    flag_dfs = [
        lookup_join(
            orders, accounts, "customer_id", "left", spread_by=["order_id"]
        ).select(
            "order_id",
            lit(True).alias("orders"),
            isnull("anonymous").alias("unknown_account"),
            col("anonymous").alias("no_person"),
            parse_time(col("order_purchase_timestamp")).isNull().alias("bad_time"),
        ),
        lookup_join(
            items,
            products,
            "product_id",
            "left",
            spread_by=["order_id", "order_item_id"],
        ).selectExpr("order_id", "true AS items", "listed IS NULL AS unknown_product"),
        read_raw("order_payments").selectExpr("order_id", "true AS payments"),
        read_raw("order_reviews").selectExpr("order_id", "true AS reviews"),
    ]
    flags = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), flag_dfs
    )
    counts_by_order = flags.groupBy("order_id").agg(
        *(count_if(c).alias(c) for c in flags.columns[1:])
    )
    stack_args = ", ".join(
        f"'{table}', '{problem}', {count_sql}"
        for table, problem, count_sql in INTEGRITY_CHECKS
    )
    unpivoted = counts_by_order.selectExpr(
        "order_id",
        f"stack({len(INTEGRITY_CHECKS)}, {stack_args}) AS (table_name, problem, row_count)",
    )
    return unpivoted.filter("row_count > 0").select(
        "table_name", "order_id", "problem", "row_count"
    )
