"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import get_physical_plan
from tillscope.plans.catalog.queries import catalog_line_problems
from tillscope.plans.orders import queries as orders
from tillscope.plans.orders.datasets import build_scoring_dataset
from tillscope.sources.orders import OrderTables
from tillscope.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_catalog_line_validation_does_not_shuffle(spark, tiny_dir):
    assert "Exchange" not in get_physical_plan(catalog_line_problems(spark, tiny_dir))


def test_each_table_is_shuffled_by_order_id_once(spark, tiny_dir):
    plan = get_physical_plan(orders.enriched_orders(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(order_id") == 4
    assert not any(
        keyword in plan
        for keyword in ("Cartesian", "NestedLoop", "SinglePartition", "Python")
    )


def test_last_order_profile_prunes_unused_columns_and_tables(spark, tiny_dir):
    plan = get_physical_plan(orders.last_order_profile(spark, tiny_dir))
    for unused_column in (
        "order_approved_at",
        "customer_city",
        "seller_id",
        "payment_value",
        "review_score",
    ):
        assert unused_column not in plan


def test_refresh_date_filter_is_pushed_down(spark, tiny_dir):
    tables = OrderTables.from_parquet(spark, tiny_dir)
    plan = get_physical_plan(
        tables.purchased_between(date(2024, 1, 1), date(2024, 2, 1)).orders
    )
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_features_are_built_without_exploding_rows(spark, tiny_dir):
    assert "Generate" not in get_physical_plan(
        build_scoring_dataset(OrderTables.from_parquet(spark, tiny_dir))
    )
