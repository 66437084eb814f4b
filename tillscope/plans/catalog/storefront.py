"""Storefront views: category pages, product pages, comments, related products and search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    split,
    when,
)

from tillscope.functions.text import slugify, strip
from tillscope.operators.skew import lookup_join
from tillscope.operators.ordering import top_n_per_group, with_row_number
from tillscope.scratch import materialize

APPROVED = "Approved"
MAX_RELATED_PRODUCTS = 4


@dataclass(frozen=True)
class ProductSearch:
    """A substring search on product name, with optional filters. Price bounds are inclusive."""

    text: str
    category: str | None = None
    min_price: Decimal | None = None
    max_price: Decimal | None = None

    def matches(self) -> Column:
        """Return the search predicate. Name matching is case-insensitive but accent-sensitive."""
        predicate = lower("product_name").contains(lower(lit(self.text)))
        if self.category is not None:
            predicate &= array_contains(split("categories", ","), self.category)
        if self.min_price is not None:
            predicate &= col("price") >= self.min_price
        if self.max_price is not None:
            predicate &= col("price") <= self.max_price
        return predicate


def search(products_df: DataFrame, searches: Sequence[ProductSearch]) -> DataFrame:
    """Match active products against all searches in a single scan. ``search_no`` starts at 1."""
    match_exprs = [
        when(query.matches(), i) for i, query in enumerate(searches, start=1)
    ]
    search_no = explode(array_compact(array(*match_exprs))).alias("search_no")
    return products_df.filter("is_active").select(
        search_no, "product_code", "product_name", "price"
    )


def category_summary(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Count each category's products, active or not, and list the first two by line number."""
    category_products_df = _explode_categories(products_df).select(
        "category_name", "line_no", "product_name"
    )
    category_products_df = materialize(category_products_df)
    counts_df = category_products_df.groupBy("category_name").agg(
        count("*").alias("product_count")
    )
    examples_df = (
        top_n_per_group(
            category_products_df, "place", ["line_no"], ["category_name"], count=2
        )
        .groupBy("category_name")
        .agg(
            expr("max(product_name) FILTER (WHERE place = 1) AS first_example"),
            expr("max(product_name) FILTER (WHERE place = 2) AS second_example"),
        )
    )
    return (
        categories_df.select("category_name")
        .join(counts_df.join(examples_df, "category_name"), "category_name", "left")
        .fillna({"product_count": 0})
    )


def category_listing(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Return one row for each active product in each displayed category."""
    displayed_df = categories_df.filter("is_displayed").select("category_name")
    category_products_df = _explode_categories(products_df.filter("is_active"))
    listing_df = lookup_join(
        category_products_df,
        displayed_df,
        "category_name",
        "left_semi",
        spread_by=["product_code"],
    )
    return listing_df.select(
        "category_name", "product_code", "product_name", "price", "image_url"
    )


def find_related_products(
    listing_df: DataFrame, suggestions: int = MAX_RELATED_PRODUCTS
) -> DataFrame:
    """Return each listed product's nearest neighbours by price rank within its categories.

    Each product is joined only to those within ``suggestions`` positions of it, which avoids a
    full self-join per category. The result is still exact: that range either covers the whole
    category or contains enough candidates to fill every slot.
    """
    category_products_df = listing_df.select("category_name", "product_code", "price")
    ranked_df = with_row_number(
        category_products_df, "position", ["price", "product_code"], ["category_name"]
    )
    offsets = lit([offset for offset in range(-suggestions, suggestions + 1) if offset])
    neighbours_df = ranked_df.withColumn("step", explode(offsets)).selectExpr(
        "category_name",
        "position + step AS position",
        "product_code AS related_code",
        "step",
    )
    candidates_df = (
        ranked_df.join(neighbours_df, ["category_name", "position"])
        .repartition("product_code")
        .groupBy("product_code", "related_code")
        .agg(expr("min(abs(step)) AS distance"))
    )
    order_by = ["distance", "related_code"]
    related_df = top_n_per_group(
        candidates_df, "slot", order_by, ["product_code"], suggestions
    )
    return related_df.select("product_code", "slot", "related_code")


def filter_approved_comments(comments_df: DataFrame) -> DataFrame:
    """Return the approved comments, setting any rating other than 1 to 5 to null."""
    rating = strip("rating")
    return comments_df.filter(strip("review_status") == APPROVED).select(
        strip("product_name").alias("product_name"),
        "comment_id",
        "reviewer",
        when(rating.isin(*"12345"), rating.try_cast("int")).alias("rating"),
        "review",
    )


def join_product_comments(products_df: DataFrame, comments_df: DataFrame) -> DataFrame:
    """Join each approved comment to all products matching on name, the only available join key."""
    product_names_df = products_df.select("product_name", "product_code")
    joined_df = lookup_join(
        filter_approved_comments(comments_df),
        product_names_df,
        "product_name",
        spread_by=["comment_id"],
    )
    return joined_df.select(
        "product_code", "comment_id", "reviewer", "rating", "review"
    )


def product_pages(products_df: DataFrame, comments_df: DataFrame) -> DataFrame:
    """Return each active product with the count and average rating of its approved comments."""
    ratings_df = (
        filter_approved_comments(comments_df)
        .groupBy("product_name")
        .agg(
            count("*").alias("review_count"),
            count("rating").alias("rating_count"),
            avg("rating").alias("avg_rating"),
        )
    )
    active_df = materialize(products_df.filter("is_active"))
    pages_df = lookup_join(
        active_df, ratings_df, "product_name", "left", spread_by=["product_code"]
    )
    return pages_df.fillna({"review_count": 0, "rating_count": 0}).select(
        "product_code",
        "product_name",
        "long_description",
        "price",
        "categories",
        "image_url",
        "review_count",
        "rating_count",
        "avg_rating",
    )


def build_product_slugs(products_df: DataFrame) -> DataFrame:
    """Return each product's slug and the number of products sharing it, to detect collisions."""
    slugs_df = materialize(
        products_df.select("product_code", slugify("product_name").alias("slug"))
    )
    slug_counts_df = slugs_df.groupBy("slug").agg(count("*").alias("sharing_count"))
    joined_df = lookup_join(
        slugs_df, slug_counts_df, "slug", spread_by=["product_code"]
    )
    return joined_df.select("product_code", "slug", "sharing_count")


def _explode_categories(products_df: DataFrame) -> DataFrame:
    return products_df.withColumn("category_name", explode(split("categories", ",")))
