"""Preprocessing of raw review text and manual labels into training data.

All transformations are projections or filters, so they need no shuffle and also work on streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, col, explode, length, lower, when

from tillscope.functions.text import REVIEW_WHITE_SPACE, clean_text, strip, word_count
from tillscope.sources.schemas import quoted

# Accepted values for each label, after trimming and lowercasing.
POSITIVE_LABELS = ("positive", "pos", "1")
NEGATIVE_LABELS = ("negative", "neg", "0")


def with_clean_text(reviews: DataFrame, text_column: str = "review") -> DataFrame:
    """Add ``clean_text`` and its character and word counts, dropping reviews left empty."""
    # Drop empty text with explode: a filter would be pushed down and evaluate the cleaning twice.
    non_empty_text = explode(array_remove(array(clean_text(quoted(text_column))), ""))
    return reviews.withColumn("clean_text", non_empty_text).withColumns(
        {"char_count": length("clean_text"), "word_count": word_count("clean_text")}
    )


def with_label(reviews: DataFrame, label_column: str = "sentiment") -> DataFrame:
    """Add the normalised ``sentiment`` and its ``label``: 1, 0, or null if unrecognised."""
    sentiment = lower(
        strip(col(quoted(label_column)).cast("string"), REVIEW_WHITE_SPACE)
    )
    label = when(sentiment.isin(*POSITIVE_LABELS), 1).when(
        sentiment.isin(*NEGATIVE_LABELS), 0
    )
    return reviews.withColumns({"sentiment": sentiment, "label": label})


def prepare(
    reviews: DataFrame, text_column: str = "review", label_column: str = "sentiment"
) -> DataFrame:
    """Return reviews with a valid label and non-empty cleaned text, without deduplicating."""
    labelled = with_label(reviews, label_column).filter("label IS NOT NULL")
    return with_clean_text(labelled, text_column).select(
        "review_id", "sentiment", "label", "clean_text", "char_count", "word_count"
    )
