"""Streaming queries over a directory of Parquet tables.

Each function processes all available files and returns its output table. Calling it again with
the same ``output_dir`` resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.reviews.queries import prepare_reviews
from tillscope.sources.orders import OrderTables
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import read_table, stream_table
from tillscope.streaming import catalog, chat, orders, reviews
from tillscope.streaming.sinks import StreamTarget


def stream_prepare_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and label reviews as they arrive."""
    reviews_df = stream_table(spark, data_dir, "labelled_reviews")
    return reviews.start_review_preparation_stream(
        reviews_df, _make_stream_target(spark, output_dir)
    ).result()


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the shop's products as new and updated rows arrive."""
    products_df = stream_table(spark, data_dir, "catalog_products")
    categories_df = read_table(spark, data_dir, "catalog_categories")
    return catalog.start_product_import_stream(
        products_df, categories_df, _make_stream_target(spark, output_dir)
    ).result()


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each person's order count, first and last purchase, and purchase frequency."""
    tables = _read_order_streams(spark, data_dir)
    return orders.start_customer_activity_stream(
        tables, _make_stream_target(spark, output_dir)
    ).result()


def stream_order_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's payment and review summary, regardless of event arrival order."""
    tables = _read_order_streams(spark, data_dir)
    return orders.start_order_summary_stream(
        tables, _make_stream_target(spark, output_dir)
    ).result()


def stream_transcripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble transcripts from speech segments as they arrive."""
    segments_df = stream_table(spark, data_dir, "speech_segments")
    return chat.start_transcript_stream(
        segments_df, _make_stream_target(spark, output_dir)
    ).result()


def stream_chat_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track chat sessions and close each at its first stop phrase."""
    turns_df = stream_table(spark, data_dir, "chat_turns")
    segments_df = read_table(spark, data_dir, "speech_segments")
    return chat.start_session_endings_stream(
        turns_df, segments_df, _make_stream_target(spark, output_dir)
    ).result()


def _make_stream_target(spark: SparkSession, output_dir: str | None) -> StreamTarget:
    return StreamTarget(OutputFolder(spark, output_dir))


def _read_order_streams(spark: SparkSession, data_dir: str) -> OrderTables:
    def load_table(table: str) -> DataFrame:
        reader = read_table if table == "shop_customers" else stream_table
        return reader(spark, data_dir, table)

    return OrderTables(load_table)
