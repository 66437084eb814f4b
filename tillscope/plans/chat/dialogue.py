"""Derive the user's text and the assistant's reply for each turn.

The logs have at-least-once delivery, so duplicate rows are counted only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, coalesce, col, expr, lit, when

from tillscope.functions.text import strip

TURN_KEY = ["conv_id", "turn"]

# Fallback replies, in Lithuanian, for blank input and for an empty service response.
NOT_UNDERSTOOD_REPLY = "Atsiprašau, nepavyko atpažinti jūsų klausimo."
NO_ANSWER_REPLY = "Atsiprašau, neradau tinkamo atsakymo."


def build_transcripts(segments: DataFrame) -> DataFrame:
    """Concatenate each segment's top alternative, in order, into one transcript per voice turn.

    Accepts batch or streaming input. Segments are deduplicated before the shuffle, so a turn's
    aggregation state is bounded by the size of its transcript.
    """
    top_alternatives = expr(
        "collect_set(struct(segment_no, get(alternatives, 0) AS reading)) AS readings"
    )
    return (
        segments.groupBy(*TURN_KEY)
        .agg(top_alternatives)
        .select(
            *TURN_KEY,
            expr("bigint(size(readings)) AS segment_count"),
            strip(expr("array_join(sort_array(readings).reading, ' ')")).alias(
                "transcript"
            ),
        )
    )


def join_turn_transcripts(turns: DataFrame, segments: DataFrame) -> DataFrame:
    """Deduplicate turns, join their ``transcript`` and derive ``user_text`` based on the channel."""
    user_text = when(col("channel") == "text", strip("typed_text")).otherwise(
        col("transcript")
    )
    return (
        turns.dropDuplicates(TURN_KEY)
        .join(build_transcripts(segments).drop("segment_count"), TURN_KEY, "left")
        .withColumn("user_text", coalesce(user_text, lit("")))
    )


def with_reply(turns: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``bot_text`` from ``user_text`` and the service's raw ``messages``."""
    texts = expr("array_compact(flatten(array_compact(messages.texts)))")
    is_blank = col("user_text") == ""
    has_answer = array_size(texts) > 0
    outcome = when(is_blank, "not_understood").when(has_answer, "answered")
    reply = when(is_blank, NOT_UNDERSTOOD_REPLY).when(
        has_answer, strip(array_join(texts, " "))
    )
    return turns.withColumns(
        {
            "outcome": outcome.otherwise("no_answer"),
            "bot_text": reply.otherwise(NO_ANSWER_REPLY),
        }
    )
