"""Batch pipeline for recorded questions: transcribe, generate a reply and synthesise speech.

Recognition, dialogue and synthesis are external services supplied by the caller. Invalid
recordings and blank questions are never sent, and reply texts are deduplicated before synthesis.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, pandas_udf

from tillscope.functions.audio import is_speech_wav
from tillscope.functions.text import strip
from tillscope.operators.skew import lookup_join
from tillscope.plans.chat.dialogue import with_reply
from tillscope.scratch import materialize
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.schemas import SCHEMAS

Transform = Callable[[DataFrame], DataFrame]
ClientFactory = Callable[[], Callable]


@dataclass(frozen=True)
class VoiceServices:
    """Three service transforms that each add one column to their input DataFrame.

    ``recognise`` adds ``segments`` from ``audio``; each is a list of alternatives, best first.
    ``respond`` adds ``messages`` from ``user_text``.
    ``speak`` adds ``reply_audio`` from ``bot_text``.
    """

    recognise: Transform
    respond: Transform
    speak: Transform


def make_recognition_transform(client_factory: ClientFactory) -> Transform:
    """Build a ``recognise`` transform; the factory's client maps WAV bytes to segments."""
    return _make_client_transform(
        client_factory, "audio", "segments", "array<array<string>>"
    )


def make_dialogue_transform(client_factory: ClientFactory) -> Transform:
    """Build a ``respond`` transform; the factory's client maps text to ``[{"texts": [...]}]``."""
    return _make_client_transform(
        client_factory, "user_text", "messages", SCHEMAS["chat_turns"]["messages"]
    )


def make_synthesis_transform(client_factory: ClientFactory) -> Transform:
    """Build a ``speak`` transform; the factory's client maps text to WAV bytes."""
    return _make_client_transform(client_factory, "bot_text", "reply_audio", "binary")


def answer_recordings(
    recordings: DataFrame,
    keys: Sequence[str],
    services: VoiceServices,
    output: OutputFolder,
) -> DataFrame:
    """Write the ``answers`` table with each recording's transcript, reply text and reply audio.

    A recording in the wrong format has ``is_usable`` set to false and is treated as an empty
    transcript. Each service's results are materialized before the next is called, so a downstream
    failure does not repeat its calls.
    """
    validated_recordings = recordings.withColumn("is_usable", is_speech_wav("audio"))
    transcript = expr(
        "array_join(transform(segments, readings -> get(readings, 0)), ' ')"
    )
    transcribed = materialize(
        _transform_where("is_usable", services.recognise, validated_recordings).select(
            *keys, "is_usable", coalesce(strip(transcript), lit("")).alias("user_text")
        )
    )
    replies = materialize(
        with_reply(
            _transform_where("user_text <> ''", services.respond, transcribed)
        ).drop("messages")
    )
    spoken_replies = output.write_table(
        "spoken_replies", services.speak(replies.select("bot_text").distinct())
    )
    answers = lookup_join(replies, spoken_replies, "bot_text", spread_by=keys)
    return output.write_table(
        "answers", answers.select(*replies.columns, "reply_audio")
    )


def _transform_where(condition: str, transform: Transform, df: DataFrame) -> DataFrame:
    """Apply ``transform`` to rows matching ``condition``; the new column is null for the rest."""
    unmatched_df = df.where(f"NOT ({condition})")
    return transform(df.where(condition)).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _make_client_transform(
    client_factory: ClientFactory, input_col: str, output_col: str, return_type: str
) -> Transform:
    """Build a transform that calls a client for every row, using one connection per task."""

    def call_client(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client = client_factory()
        for batch in batches:
            yield batch.map(client)

    def transform(df: DataFrame) -> DataFrame:
        # Mark the UDF as nondeterministic so the optimiser does not evaluate it twice per row.
        client_udf = pandas_udf(call_client, return_type).asNondeterministic()
        return df.withColumn(output_col, client_udf(input_col))

    return transform
