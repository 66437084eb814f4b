"""Tests against hand-computed results on synthetic data covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import append_parquet_file, run_concurrently
from tillscope.cli import discover_queries

NAN = float("nan")

# The cutoff, derived from the latest purchase, is 00:00 on Sunday, 31 March.
TABLES = {
    "shop_customers": (
        "customer_id customer_unique_id customer_zip_code_prefix customer_city",
        [
            ("a1", "p", 1, "b"),
            ("a2", "p", 2, "B"),
            ("idle", "p", 3, "A"),
            ("a4", "q", None, None),
        ],
    ),
    "shop_orders": (
        "order_id customer_id order_status order_purchase_timestamp order_approved_at",
        [
            ("o1", "a1", "delivered", "2024-03-30 23:59:59", "2024-03-31 00:29:59"),
            ("o2", "a2", "Delivered", "2024-03-30 23:59:59", "2024-03-30 22:29:59"),
            ("o3", "a1", "delivered", "2024-03-31 00:00:00", None),
            ("o4", "a4", None, "2024-01-01 00:00:00", "2024-02-30 00:00:00"),
            ("o5", None, "created", "2024-06-29 12:00:00", None),
        ],
    ),
    "order_items": (
        "order_id order_item_id product_id",
        [
            ("o1", 1, "x"),
            ("o1", 1, "x"),
            ("o1", 2, "y"),
            ("o2", 1, "y"),
            ("o2", 2, "unlisted"),
        ],
    ),
    "shop_products": (
        "product_id product_category_name product_name_length product_description_length "
        "product_length_cm product_height_cm product_width_cm",
        [
            ("x", "toys", 10.0, 100.0, 1.0, 2.0, 3.0),
            ("y", "art", 40.0, NAN, 1.0, None, 1.0),
        ],
    ),
    "order_payments": (
        "order_id payment_type payment_installments payment_value",
        [
            *[("o1", "card", 3, 10.0)] * 2,
            ("o2", "wallet", 1, 5.0),
            ("o2", "CARD", None, NAN),
        ],
    ),
    "order_reviews": (
        "order_id review_score",
        [("o1", 2), ("o1", 5), ("o3", 1), ("o4", None)],
    ),
    "catalog_categories": (
        "category_name displayed",
        [("Tools", "1"), (" Tools ", "0"), ("tools", "1"), ("Bare", "0"), (" ", "1")],
    ),
    "catalog_products": (
        "line_no product_code active product_name price categories long_description image_urls",
        [
            (1, "c1", "1", "Old Name", "5", "Tools", "d", "i"),
            (2, "c2", "0", "Red Cod", "30", "Tools", "d", "i"),
            (3, "c3", "1", "RED CAP", "60.00", "Tools,Tools", "d", "i"),
            (4, "c4", "1", "Red Cot", "60.01", "tools", "d", "i"),
            (5, "c1", "1", "Red Cup", "20", "Tools", "d", "i"),
            (6, "c1", "1", "Red Car", "12,50", "Tools", "d", " "),
        ],
    ),
    "catalog_reviews": (
        "comment_id product_name rating review_status",
        [
            (1, "Red Cup", "5", "Approved"),
            (2, "Red Cup", "2", "Approved"),
            (3, "Red Cup", "five", "Approved"),
            (4, "Red Cup", "1", "Pending"),
        ],
    ),
}

EXPECTED = {
    "purchase_time_profile": [("p", 23, 5, 3, 1), ("q", 0, 0, 1, 0)],
    "fulfilment_profile": [("p", 2, 1, 0.5, -0.5), ("q", 1, 0, 0, None)],
    "location_profile": [
        ("p", 2, 0, "B", "unknown"),
        ("q", 0, 0, "unknown", "unknown"),
    ],
    "last_order_profile": [
        ("p", "o2", "CARD", "art", 3, 5, 23),
        ("q", "o4", None, None, 1, 0, 0),
    ],
    "spend_profile": [("p", 20, 3, 3, 5, 2, 5), ("q", None, None, 0, None, None, None)],
    "product_profile": [("p", 30, 100, 6, 1.5, 2), ("q", None, None, None, None, 0)],
    "dataset_checks": [
        (1, date(2024, 6, 28), 4, 0, 4, 0, "one_class"),
        (30, date(2024, 5, 30), 4, 0, 4, 0, "one_class"),
        (90, date(2024, 3, 31), 3, 1, 4, 3, "ok"),
        (365, date(2023, 6, 30), 0, 4, 0, 0, "empty_history"),
        (730, date(2022, 6, 30), 0, 4, 0, 0, "empty_history"),
    ],
    "validate_catalog": [
        ("bad_price", 1, False),
        ("enough_categories", 3, True),
        ("enough_products", 4, False),
        ("missing_code", 0, True),
        ("missing_description", 0, True),
        ("missing_image", 1, False),
        ("missing_name", 0, True),
        ("no_known_category", 0, True),
    ],
    "category_summary": [
        ("Bare", 0, None, None),
        ("Tools", 3, "Red Cod", "RED CAP"),
        ("tools", 1, "Red Cot", None),
    ],
    "search_products": [(3, "c1", "Red Cup", 20), (3, "c3", "RED CAP", 60)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    queries = discover_queries()
    for table, (columns, rows) in TABLES.items():
        append_parquet_file(
            data_dir,
            table,
            [dict(zip(columns.split(), row, strict=True)) for row in rows],
        )

    def run_query(name):
        return sorted(queries[name](spark, str(data_dir)).collect())

    return run_concurrently(run_query, [*EXPECTED, "product_pages"])


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert list(map(tuple, results[name].result())) == EXPECTED[name]


def test_product_pages_use_only_active_products_and_approved_numeric_ratings(results):
    ratings = [
        (page.product_code, *page[-3:]) for page in results["product_pages"].result()
    ]
    assert ratings == [("c1", 3, 2, 3.5), ("c3", 0, 0, None), ("c4", 0, 0, None)]
