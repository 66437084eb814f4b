"""Stream transcripts and session endings from logs with late, out-of-order or duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillscope.plans.chat import sessions
from tillscope.plans.chat.dialogue import TURN_KEY, build_transcripts
from tillscope.scratch import materialize
from tillscope.streaming.sinks import StreamingTable, StreamTarget


def start_transcript_stream(
    segments_df: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Maintain ``transcripts``, merging late segments into the stored text in segment order."""
    return target.upsert("transcripts", build_transcripts(segments_df), TURN_KEY)


def start_session_endings_stream(
    turns_df: DataFrame, segments_df: DataFrame, target: StreamTarget
) -> StreamingTable:
    """Maintain ``session_endings`` from a stream of turns and a static table of segments.

    A late-arriving stop phrase can invalidate any retained turn, so all turn numbers must stay in
    state. Storing them as small bitmaps spreads an unbounded session's state across partitions.
    """
    spoken_stops_df = materialize(sessions.build_spoken_stop_bitmaps(segments_df))
    return target.upsert_rollup(
        "session_endings",
        sessions.build_turn_bitmaps(turns_df),
        keys=["conv_id", "block"],
        enrich=lambda blocks_df: sessions.with_first_stop(blocks_df, spoken_stops_df),
        roll_up=sessions.endings,
    )
