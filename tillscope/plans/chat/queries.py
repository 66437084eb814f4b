"""Chat log queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.chat import dialogue, sessions
from tillscope.plans.chat.inspection import build_recording_report
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.tables import read_table


def assemble_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one transcript per voice turn."""
    return dialogue.build_transcripts(read_table(spark, data_dir, "speech_segments"))


def resolve_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each turn, using a fallback for blank input or an empty response."""
    replies = dialogue.with_reply(_load_transcribed_turns(spark, data_dir))
    return replies.select(*dialogue.TURN_KEY, "user_text", "outcome", "bot_text")


def session_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop turn and stop reason for each session."""
    return sessions.find_session_endings(*_load_chat_logs(spark, data_dir))


def chat_session_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every session's dialogue up to its stop phrase, and write it as a table."""
    dialogues = sessions.replay_sessions(_load_transcribed_turns(spark, data_dir))
    return OutputFolder(spark, output_dir).write_table("dialogues", dialogues)


def chat_fallback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the assistant failed to understand or answer, per day and channel."""
    return sessions.compute_fallback_rates(_load_transcribed_turns(spark, data_dir))


def _load_chat_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "chat_turns"), read_table(
        spark, data_dir, "speech_segments"
    )


def _load_transcribed_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return dialogue.join_turn_transcripts(*_load_chat_logs(spark, data_dir))


def inspect_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each recording's format, duration, peak level and validity for speech recognition."""
    return build_recording_report(
        read_table(spark, sf_dir, "recordings", declared=False)
    )
