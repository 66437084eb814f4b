"""Tests for recurring jobs: catalog imports, closing reports and the backtest.

All product data is synthetic.
"""

from __future__ import annotations

from datetime import timedelta
from threading import Barrier

import pytest

from tests.support import (
    assert_same_rows,
    brute_force_auc,
    read_csv_rows,
    write_csv_rows,
)
from tillscope.ml.training import train
from tillscope.plans.catalog.importing import Shop, import_files
from tillscope.plans.orders.datasets import DATASET_COLUMNS, build_account_dataset
from tillscope.plans.purchase.backtest import run_backtest
from tillscope.sources.orders import OrderTables
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import CATEGORY_HEADERS, PRODUCT_HEADERS


def product_file(path, prices):
    defaults = dict.fromkeys(PRODUCT_HEADERS, "1") | {"categories": "Tools"}
    rows = [
        [
            *(defaults | {"product_code": code, "price": price}).values(),
            f"note {line_no}",
        ]
        for line_no, (code, price) in enumerate(prices, start=1)
    ]
    return write_csv_rows(
        path, [[*PRODUCT_HEADERS.values(), "Note"], *rows], delimiter=";"
    )


def test_partial_import_upserts_products_and_is_idempotent(spark, tmp_path):
    categories = [CATEGORY_HEADERS.values(), ["Tools", "", "1"]]
    category_file = write_csv_rows(
        tmp_path / "categories.csv", categories, delimiter=";"
    )
    initial_file = product_file(
        tmp_path / "1.csv", [("k", "1"), ("m", "?"), ("s", "3"), ("u", "10")]
    )
    update_file = product_file(
        tmp_path / "2.csv", [("u", "99"), ("m", "2"), ("s", "3.00")]
    )
    products = Shop(OutputFolder(spark, tmp_path)).products

    import_files(spark, initial_file, category_file, str(tmp_path))
    report_df = import_files(spark, update_file, category_file, str(tmp_path))
    changes_df = report_df.select(
        "product_code", "change_kind", "previous_price", "price", "other_fields"
    )
    assert sorted(changes_df.collect()) == [
        ("k", "kept", 1, 1, None),
        ("m", "inserted", None, 2, {"Note": "note 2"}),
        ("s", "unchanged", 3, 3, {"Note": "note 3"}),
        ("u", "updated", 10, 99, {"Note": "note 1"}),
    ]
    rejected_dfs = [
        spark.read.parquet(f"{tmp_path}/imports/{import_no}/rejected_lines")
        for import_no in (1, 2)
    ]
    assert [df.select("line_no", "problems").collect() for df in rejected_dfs] == [
        [(2, ["bad_price"])],
        [],
    ]

    stored_rows = sorted(products.read().collect())
    assert [row.price for row in stored_rows] == [1, 2, 3, 99]
    import_files(spark, update_file, category_file, str(tmp_path))
    assert sorted(products.read().collect()) == stored_rows


def test_backtest_evaluates_each_model_on_next_snapshot(spark, tiny_dir, tmp_path):
    earlier, later = sorted(
        run_backtest(spark, tiny_dir, str(tmp_path), snapshots=3).collect()
    )
    assert later.cutoff_date - earlier.cutoff_date == timedelta(days=90)
    assert (later.train_rows, later.train_positives) == (
        earlier.test_rows,
        earlier.test_positives,
    )

    def read_latest_period(table):
        return spark.read.parquet(str(tmp_path / table)).filter(
            f"cutoff_date = '{later.cutoff_date}'"
        )

    expected_df = build_account_dataset(
        OrderTables.from_parquet(spark, tiny_dir), point_in_time=True
    )
    assert_same_rows(
        read_latest_period("snapshots").select(*DATASET_COLUMNS).collect(),
        expected_df.collect(),
    )
    scores = (
        read_latest_period("backtest_scores").select("label", "probability").collect()
    )
    assert len(scores) == later.test_rows
    assert later.roc_auc == pytest.approx(brute_force_auc(scores))
    assert len(read_csv_rows(tmp_path / "backtest_figures")) == 2


def test_backtest_without_purchases_returns_no_rows(spark, empty_dir, tmp_path):
    assert run_backtest(spark, empty_dir, str(tmp_path), snapshots=2).isEmpty()


def test_backtest_periods_are_fitted_concurrently(
    spark, tiny_dir, tmp_path, monkeypatch
):
    start_barrier = Barrier(2, timeout=30)

    def train_after_barrier(*args):
        start_barrier.wait()
        return train(*args)

    monkeypatch.setattr("tillscope.plans.purchase.backtest.train", train_after_barrier)
    assert (
        run_backtest(spark, tiny_dir, str(tmp_path), snapshots=3).dropna().count() == 2
    )
