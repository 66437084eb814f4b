"""Test the catalog import and storefront pages. All products are synthetic."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    run_sql,
    write_csv_rows,
)
from tillscope.plans.catalog import queries, storefront, validation
from tillscope.plans.catalog.importing import Shop, write_import_file
from tillscope.plans.specifications import load_sql_specification
from tillscope.sources.catalog import read_comment_file
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import COMMENT_HEADERS, PRODUCT_HEADERS
from tillscope.sources.tables import create_literal_table, read_table


def test_import_file_rewrites_only_image_urls(spark, tmp_path, as_on_a_cluster):
    lines = [
        {header: line[column] or "" for column, header in PRODUCT_HEADERS.items()}
        for line in generate_edge_case_rows()["catalog_products"]
    ]
    rows = [PRODUCT_HEADERS.values(), *[line.values() for line in lines]]
    source_path = write_csv_rows(tmp_path / "products.csv", rows, delimiter=";")

    write_import_file(spark, source_path, str(tmp_path), "http://old.example")
    output_dir = write_import_file(
        spark, source_path, str(tmp_path), "http://new.example//"
    )
    output_rows = read_csv_rows(output_dir, delimiter=";")

    image_header = PRODUCT_HEADERS["image_urls"]
    assert list(output_rows[0]) == list(PRODUCT_HEADERS.values())
    assert output_rows == [
        line
        | {image_header: "http://new.example/" + line[image_header].rpartition("/")[2]}
        for line in lines
    ]


def test_batch_loads_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    shop = Shop(OutputFolder(spark, tmp_path))
    categories_df = shop.load_categories(
        read_table(spark, awkward_dir, "catalog_categories")
    )
    lines_df = read_table(spark, awkward_dir, "catalog_products")
    for batch_filter in ("line_no >= 400", "line_no < 450", "line_no < 100"):
        shop.load_products(lines_df.filter(batch_filter), categories_df)

    assert_matches_sql(
        shop.products.read(), load_sql_specification("catalog_shop_load"), awkward_dir
    )
    errors_df = validation.explode_validation_errors(shop.rejected_lines.read())
    assert_matches_sql(
        errors_df, load_sql_specification("catalog_line_problems"), awkward_dir
    )


def test_category_join_matches_inlined_lookup(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "catalog_products")
    categories_df = validation.build_category_table(
        read_table(spark, awkward_dir, "catalog_categories")
    )
    assert_same_rows(
        validation.validate_lines(lines_df, categories_df, max_inlined=2).collect(),
        validation.validate_lines(lines_df, categories_df).collect(),
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_every_product_gets_max_available_suggestions(
    spark, request, folder, as_on_a_cluster
):
    input_dir = request.getfixturevalue(folder)
    codes_by_category = defaultdict(set)
    candidates = defaultdict(set)
    suggestions = defaultdict(dict)
    for category, code, *_ in run_sql(
        load_sql_specification("category_listing"), input_dir
    ).fetchall():
        codes_by_category[category].add(code)
    for codes in codes_by_category.values():
        for code in codes:
            candidates[code] |= codes - {code}
    for code, slot, related_code in queries.related_products(
        spark, input_dir
    ).collect():
        suggestions[code][slot] = related_code

    assert suggestions and set(suggestions) <= set(candidates)
    for code, candidate_codes in candidates.items():
        assert sorted(suggestions[code]) == list(
            range(1, min(4, len(candidate_codes)) + 1)
        )
        assert len(candidate_codes.intersection(suggestions[code].values())) == len(
            suggestions[code]
        )


def test_suggestions_are_nearest_in_price(spark):
    rows = [("Rings", code, Decimal(price)) for price, code in enumerate("gfedcba")]
    listing_df = create_literal_table(
        spark, rows, "category_name string, product_code string, price decimal"
    )
    related_df = storefront.find_related_products(listing_df, suggestions=2).filter(
        "product_code IN ('a', 'd')"
    )
    assert sorted(related_df.collect()) == [
        ("a", 1, "b"),
        ("a", 2, "c"),
        ("d", 1, "c"),
        ("d", 2, "e"),
    ]


def test_keeps_only_approved_comments_from_file(spark, tmp_path):
    rows = [
        COMMENT_HEADERS.values(),
        ("Cup", "x", "5", "no", "Pending"),
        (" Cup", "y", "4.5", "a;b", "Approved "),
    ]
    comments_df = read_comment_file(
        spark, write_csv_rows(tmp_path / "c.csv", rows, delimiter=";")
    )
    assert storefront.filter_approved_comments(comments_df).collect() == [
        ("Cup", 2, "y", None, "a;b")
    ]
