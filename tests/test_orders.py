"""Tests for the order plans, using synthetic data small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_same_rows, create_input_df, collect_by_key, run_sql
from tillscope.plans.orders import datasets, facts, features, profiles, queries
from tillscope.plans.orders.feature_store import FeatureStore
from tillscope.plans.orders.labels import UntrainableDatasetError
from tillscope.plans.orders.snapshot import label_periods, create_snapshot
from tillscope.plans.specifications import load_sql_specification
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.orders import OrderTables

# This order has no customer. With a 10-day horizon, it sets the cutoff to 2020-03-31.
LATEST_ORDER = ("latest", None, "2020-04-10 15:00:00")


def create_order_tables(spark, orders, delivered=None, **child_tables):
    """Create order tables in which account 'a1' belongs to person 'a', and so on."""
    rows_by_table = {
        "shop_customers": [
            {"customer_id": customer_id, "customer_unique_id": customer_id[0]}
            for customer_id in ("a1", "a2", "b1", "c1")
        ],
        "shop_orders": [
            {
                "order_id": order_id,
                "customer_id": customer_id,
                "order_purchase_timestamp": timestamp,
                "order_delivered_customer_date": (delivered or {}).get(order_id),
            }
            for order_id, customer_id, timestamp in orders
        ],
        **child_tables,
    }
    return OrderTables(
        lambda table: create_input_df(spark, table, rows_by_table.get(table, []))
    )


def test_prediction_window_includes_cutoff_and_excludes_last_day(spark):
    timestamps = [
        "2020-03-30 23:59:59",
        "2020-03-31 00:00:00",
        "2020-04-09 23:59:59",
        "2020-04-10 00:00:00",
    ]
    tables = create_order_tables(
        spark, [*[(ts, "a1", ts) for ts in timestamps], LATEST_ORDER]
    )
    periods = collect_by_key(label_periods(create_snapshot(tables, 10)), "order_id")
    assert [periods[ts].period for ts in timestamps] == [
        "history",
        "future",
        "future",
        "unused",
    ]
    assert periods["latest"].cutoff_date == date(2020, 3, 31)


def test_accounts_of_same_person_share_history_and_target(spark):
    orders = [
        ("1", "a1", "2020-01-01 12:00:00"),
        ("2", "a1", "2020-01-31 12:00:00"),
        ("3", "a2", "2020-04-01 00:00:00"),
        ("4", "b1", "2020-03-01 00:00:00"),
        ("5", "c1", "2020-04-02 00:00:00"),
        ("6", "unknown account", "2020-03-05 00:00:00"),
        LATEST_ORDER,
    ]
    payments = [{"order_id": "1", "payment_value": 10.0}] * 2
    items = [{"order_id": "1", "order_item_id": item_id} for item_id in (1, 2, 3)]
    tables = create_order_tables(
        spark, orders, order_payments=payments, order_items=items
    )
    accounts = collect_by_key(
        datasets.build_account_dataset(tables, 10, checked=True), "customer_id"
    )

    assert set(accounts) == {"a1", "a2", "b1"}
    assert accounts["a1"][1:] == accounts["a2"][1:]
    a, b = accounts["a1"], accounts["b1"]
    assert (a.total_spent, a.avg_order_value, a.total_items) == (20, 20, 3)
    assert (a.purchase_frequency, a.target) == (2 / 31, 1)
    assert (b.total_spent, b.avg_order_value, b.favorite_category) == (
        0,
        None,
        "unknown",
    )
    assert (b.recency_days, b.target) == (4, 0)

    scoring_rows = collect_by_key(datasets.build_scoring_dataset(tables), "customer_id")
    assert (scoring_rows["a1"].order_count, scoring_rows["c1"].recency_days) == (3, 8)


@pytest.mark.parametrize(
    ("orders", "message"),
    [
        ([("1", "a1", "yesterday")], "valid purchase time"),
        ([LATEST_ORDER], "history is empty"),
        ([("1", "a1", "2020-01-01 00:00:00"), LATEST_ORDER], "one class"),
        ([("1", None, "2020-01-01 00:00:00"), LATEST_ORDER], "one class"),
    ],
)
def test_untrainable_dataset_raises(spark, orders, message):
    with pytest.raises(UntrainableDatasetError, match=message):
        datasets.build_account_dataset(
            create_order_tables(spark, orders), 10, checked=True
        )


def test_dataset_is_overwritten_on_success_and_preserved_on_failure(
    spark, awkward_dir, empty_dir, tmp_path
):
    queries.customer_dataset(spark, awkward_dir, 90, str(tmp_path))
    queries.customer_dataset(spark, awkward_dir, 365, str(tmp_path))
    with pytest.raises(UntrainableDatasetError):
        queries.customer_dataset(spark, empty_dir, 90, str(tmp_path))
    all_horizons = run_sql(load_sql_specification("horizon_datasets"), awkward_dir)
    expected = all_horizons.filter("prediction_days = 365")
    stored_df = spark.read.parquet(str(tmp_path / "customer_dataset"))
    assert_same_rows(stored_df.collect(), expected.fetchall())


def test_missing_product_columns_fall_back_to_price(spark):
    items_df = create_input_df(
        spark, "order_items", [{"order_id": "1", "price": p} for p in (2.0, 4.0)]
    )
    products_df = create_input_df(spark, "shop_products", []).select(
        "product_id", "product_photos_qty"
    )
    (row,) = facts.summarise_items(items_df, products_df).collect()
    assert (row.product_weight_mean, row.product_photos_mean) == (3, None)
    assert row.product_category_mode == "unknown"


def test_order_gaps_are_floored_before_averaging(spark):
    times = ["01 00:00:00", "01 00:00:00", "01 23:00:00", "02 22:00:00", "05 21:00:00"]
    tables = create_order_tables(
        spark,
        [*[(str(i), "a1", f"2020-01-{t}") for i, t in enumerate(times)], LATEST_ORDER],
    )
    assert profiles.compute_order_gaps(
        create_snapshot(tables, 10).history()
    ).collect() == [("a", 5, 2 / 4)]


def test_point_in_time_features_use_only_events_before_cutoff(spark):
    reviews = [
        {"order_id": "1", "review_score": score, "review_answer_timestamp": answered_at}
        for score, answered_at in (
            (5, "2020-03-30 23:59:59"),
            (1, "2020-03-31 00:00:00"),
            (1, None),
        )
    ]
    tables = create_order_tables(
        spark,
        [
            ("1", "a1", "2020-03-20 00:00:00"),
            ("2", "a1", "2020-03-21 00:00:00"),
            LATEST_ORDER,
        ],
        delivered={"1": "2020-03-22 00:00:00", "2": "2020-03-31 00:00:00"},
        order_reviews=reviews,
    )
    features_df = features.compute_point_in_time_features(
        create_snapshot(tables, 10), tables.reviews
    )
    assert features_df.collect() == [("a", 5, 2, None, 1, 2)]
    for point_in_time, expected in ((True, (5, 2)), (False, (7 / 3, 6))):
        row = datasets.build_account_dataset(
            tables, 10, point_in_time=point_in_time
        ).first()
        assert (row.avg_review_score, row.avg_delivery_days) == expected


def test_refresh_does_not_double_count_orders_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    tables = OrderTables.from_parquet(spark, awkward_dir)
    store = FeatureStore(spark, str(tmp_path))
    cutoff = create_snapshot(tables).horizon.cutoff
    store.refresh(tables, date(2023, 9, 1))
    store.refresh(tables, date(2024, 2, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        store.refresh(tables, date(2024, 12, 1))
    assert store.cutoff() == date(2024, 2, 1)

    store.refresh(tables, cutoff)
    store.refresh(tables, cutoff)
    expected = run_sql(
        load_sql_specification("customer_features"), awkward_dir
    ).fetchall()
    assert_same_rows(store.read().collect(), expected)


def test_late_arriving_order_is_reported(spark, tmp_path):
    on_time_orders = [
        ("first", "a1", "2020-01-01 00:00:00"),
        ("future", "a1", "2020-02-01 00:00:00"),
    ]
    store = FeatureStore(spark, str(tmp_path))
    store.refresh(create_order_tables(spark, on_time_orders), date(2020, 2, 1))
    tables_with_late_order = create_order_tables(
        spark, [*on_time_orders, ("late", "a1", "2020-01-31 23:59:59")]
    )
    assert store.late_orders(tables_with_late_order).collect() == [("a", 1)]
