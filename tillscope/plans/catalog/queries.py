"""Catalog jobs that read from a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.catalog import storefront, validation
from tillscope.plans.catalog.importing import IMAGE_BASE_URL, Shop, get_latest_products
from tillscope.plans.catalog.storefront import ProductSearch
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import read_table

EXAMPLE_SEARCHES = (
    ProductSearch("pewter"),
    ProductSearch("ŽĖRUT", category="Anklets"),
    ProductSearch("ed c", min_price=Decimal("20.00"), max_price=Decimal("60.00")),
)


def catalog_line_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors that cause product lines to be rejected."""
    return validation.explode_validation_errors(_load_validated_lines(spark, data_dir))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog completeness and size checks and return the result of each."""
    return validation.run_acceptance_checks(
        _load_validated_lines(spark, data_dir), _load_categories(spark, data_dir)
    )


def catalog_shop_load(
    spark: SparkSession,
    data_dir: str,
    base_url: str = IMAGE_BASE_URL,
    output_dir: str | None = None,
) -> DataFrame:
    """Import categories and then products into the shop's tables, and return its products."""
    shop = Shop(OutputFolder(spark, output_dir), base_url)
    categories_df = shop.load_categories(
        read_table(spark, data_dir, "catalog_categories")
    )
    shop.load_products(read_table(spark, data_dir, "catalog_products"), categories_df)
    return shop.products.read()


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and two example products for each category."""
    return storefront.category_summary(
        _load_products(spark, data_dir), _load_categories(spark, data_dir)
    )


def category_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, price and image of the active products in each displayed category."""
    return storefront.category_listing(
        _load_products(spark, data_dir), _load_categories(spark, data_dir)
    )


def related_products(
    spark: SparkSession,
    data_dir: str,
    suggestions: int = storefront.MAX_RELATED_PRODUCTS,
) -> DataFrame:
    """Return similarly priced products from the same category for each product page."""
    return storefront.find_related_products(
        category_listing(spark, data_dir), suggestions
    )


def search_products(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[ProductSearch] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Return the active products that match each search."""
    return storefront.search(_load_products(spark, data_dir), searches)


def approved_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approved comments for each product."""
    comments_df = read_table(spark, data_dir, "catalog_reviews")
    return storefront.join_product_comments(
        _load_products(spark, data_dir), comments_df
    )


def product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page content and average rating of each active product."""
    comments_df = read_table(spark, data_dir, "catalog_reviews")
    return storefront.product_pages(_load_products(spark, data_dir), comments_df)


def product_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slug of each product's name and the number of products that share it."""
    return storefront.build_product_slugs(_load_products(spark, data_dir))


def _load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.build_category_table(
        read_table(spark, data_dir, "catalog_categories")
    )


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = read_table(spark, data_dir, "catalog_products")
    return validation.validate_lines(lines_df, _load_categories(spark, data_dir))


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_products(_load_validated_lines(spark, data_dir))
