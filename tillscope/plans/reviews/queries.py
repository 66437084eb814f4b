"""Review text queries over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillscope.operators.sketches import approx_frequent_values
from tillscope.plans.reviews.preparation import prepare
from tillscope.scratch import materialize, ensure_min_partitions
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import read_table


def prepare_reviews(
    spark: SparkSession,
    data_dir: str,
    text_column: str = "review",
    label_column: str = "sentiment",
) -> DataFrame:
    """Load the valid labelled reviews with cleaned text, a binary label and text lengths."""
    reviews = read_table(spark, data_dir, "labelled_reviews", declared=False)
    return prepare(
        ensure_min_partitions(reviews, "review_id"), text_column, label_column
    )
