"""Stateless streaming jobs for reviews and product comments."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillscope.plans.reviews.preparation import prepare, with_clean_text
from tillscope.plans.reviews.triage import DECISION_COLUMNS
from tillscope.plans.sentiment.job import flag_with_model
from tillscope.streaming.sinks import StreamingTable, StreamTarget


def start_review_preparation_stream(
    reviews_df: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Clean labelled reviews and append the valid ones to ``prepared_reviews``."""
    return target.append("prepared_reviews", prepare(reviews_df))


def start_comment_scoring_stream(
    comments_df: DataFrame, model_path: str, target: StreamTarget
) -> StreamingTable:
    """Score comments with a saved sentiment model and append results to ``comment_decisions``."""
    flagged_df = flag_with_model(
        PipelineModel.load(model_path), with_clean_text(comments_df)
    )
    decisions_df = flagged_df.select(
        "comment_id", "word_count", "negative_probability", *DECISION_COLUMNS
    )
    return target.append("comment_decisions", decisions_df)
