"""End-to-end tests for the jobs and the CLI, from input files to output files.

Hyperparameter searches are kept small because these tests focus on job I/O and control flow.
"""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.support import read_csv_rows, read_json_rows, run_sql, write_csv_rows
from tillscope.cli import main
from tillscope.plans.specifications import load_sql_specification
from tillscope.sources.orders import EXPORT_NAMES
from tillscope.sources.schemas import CATEGORY_HEADERS, PRODUCT_HEADERS


def export_query_to_csv(
    sql: str, data_dir: str, path: Path, header=None, **dialect
) -> str:
    table = run_sql(sql, data_dir)
    return write_csv_rows(path, [header or table.columns, *table.fetchall()], **dialect)


def row_count(spec_name: str, data_dir: str) -> int:
    return len(run_sql(load_sql_specification(spec_name), data_dir).fetchall())


def run_cli(spark, *words, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags], spark)


def assert_reports_agree(
    output_dir: Path, model: str, test_row_count: int, accuracy: float, f1: float
):
    report = {
        row["report_line"]: row
        for row in read_json_rows(output_dir / f"classification_report_{model}")
    }
    assert (report["positive"]["accuracy"], report["positive"]["f1"]) == (accuracy, f1)
    cells = read_csv_rows(output_dir / f"confusion_matrix_{model}")
    assert sum(int(cell["row_count"]) for cell in cells) == test_row_count


@pytest.fixture
def order_exports(tiny_dir, tmp_path) -> str:
    for table, export_name in EXPORT_NAMES.items():
        export_query_to_csv(f"FROM {table}", tiny_dir, tmp_path / f"{export_name}.csv")
    return str(tmp_path)


def test_catalog_commands_write_import_file_and_load_products(
    spark, tiny_dir, tmp_path, monkeypatch
):
    products_sql = "SELECT * EXCLUDE (line_no) FROM catalog_products ORDER BY line_no"
    product_file = export_query_to_csv(
        products_sql,
        tiny_dir,
        tmp_path / "p.csv",
        PRODUCT_HEADERS.values(),
        delimiter=";",
    )
    category_file = export_query_to_csv(
        "FROM catalog_categories",
        tiny_dir,
        tmp_path / "c.csv",
        CATEGORY_HEADERS.values(),
        delimiter=";",
    )
    monkeypatch.setenv("IMAGE_BASE_URL", "https://images.example")

    assert run_cli(spark, "import-file", source=product_file, destination=tmp_path) == 0
    output_rows = read_csv_rows(tmp_path / "products_import", delimiter=";")
    assert output_rows[0][PRODUCT_HEADERS["image_urls"]].startswith(
        "https://images.example/"
    )

    inputs = {"product_file": product_file, "category_file": category_file}
    assert run_cli(spark, "shop-load", **inputs, output_dir=tmp_path) == 0
    stored_df = spark.read.parquet(str(tmp_path / "products" / "changes"))
    assert stored_df.count() == row_count("catalog_shop_load", tiny_dir)


def test_missing_inputs_print_error_and_exit_nonzero(spark, tmp_path, capsys):
    assert (
        run_cli(
            spark, "purchase-model", data_dir=tmp_path, output_dir=tmp_path / "output"
        )
        == 1
    )
    assert "order_reviews.csv" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()
