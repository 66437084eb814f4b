"""Streaming upserts into the shop's product table as rows are added to the product file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillscope.plans.catalog.importing import IMAGE_BASE_URL, Shop
from tillscope.streaming.sinks import StreamingTable, StreamTarget


def start_product_import_stream(
    product_lines_df: DataFrame,
    category_lines_df: DataFrame,
    target: StreamTarget,
    base_url: str = IMAGE_BASE_URL,
) -> StreamingTable:
    """Run the batch product import on each micro-batch, against a static set of categories."""
    shop = Shop(target.output, base_url)
    categories = shop.load_categories(category_lines_df)
    query = target.for_each_batch(
        "products",
        product_lines_df,
        lambda batch_df: shop.load_products(batch_df, categories),
    )
    return StreamingTable(query, shop.products.read)
