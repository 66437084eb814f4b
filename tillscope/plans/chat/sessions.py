"""Detect where each session ends and reconstruct its dialogue up to that point.

A kiosk session may never end and can account for a large share of all turns. Because of this
skew, a session's turns are never gathered into a single window partition or array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, lower, when

from tillscope.functions.text import strip
from tillscope.operators.skew import lookup_join
from tillscope.operators.ordering import with_row_number
from tillscope.plans.chat.dialogue import TURN_KEY, build_transcripts, with_reply
from tillscope.scratch import materialize

# Inputs that end a session: a message in text chat, or a key command or utterance in voice chat.
TYPED_STOP_PHRASES = ("exit", "quit", "stop", "baigti")
STOP_COMMANDS = ("q", "quit", "exit", "stop")
SPOKEN_STOP_PHRASES = ("baigti", "stop", "viso gero")

# A block spans 2**BLOCK_BITS turns, so its bitmap fits in a bigint with headroom for arithmetic.
BLOCK_BITS = 5


def build_turn_bitmaps(turns: DataFrame) -> DataFrame:
    """Aggregate turns into bitmaps, one row per session and block of 32 turn numbers.

    Blocks are fixed-size and unaffected by row order or duplicates, so the log is pre-aggregated
    before the shuffle and the same rows can serve as streaming state.
    """
    return _aggregate_bitmaps(
        turns,
        seen=lit(True),
        typed=_is_typed_stop(),
        command=_is_command_stop(),
        by_voice=col("channel") == "voice",
    )


def build_spoken_stop_bitmaps(segments: DataFrame) -> DataFrame:
    """Build bitmaps of the turns whose transcript is a stop phrase."""
    return _aggregate_bitmaps(
        build_transcripts(segments).filter(_is_spoken_stop()), spoken=lit(True)
    )


def with_first_stop(blocks: DataFrame, spoken_stops: DataFrame) -> DataFrame:
    """Return each block's ``seen`` bitmap with the turn and reason of its first ``stop``."""
    stop_sql = f"""struct(
        shiftleft(block, {BLOCK_BITS}) + bit_count(first - 1) AS turn,
        CASE first WHEN first & typed THEN 'typed' WHEN first & command THEN 'command'
                   ELSE 'spoken' END AS reason)"""
    return (
        blocks.join(spoken_stops, ["conv_id", "block"], "left")
        .withColumn("stops", expr("typed | command | (by_voice & coalesce(spoken, 0))"))
        .withColumn("first", expr("stops & -stops"))
        .selectExpr(
            "conv_id", "block", "seen", f"if(stops = 0, NULL, {stop_sql}) AS stop"
        )
    )


def endings(blocks: DataFrame) -> DataFrame:
    """Return each session's first stop and its kept and dropped turn counts.

    Expects the output of :func:`with_first_stop`. The stop turn and later turns count as dropped.
    """
    blocks = materialize(blocks)
    first_stops = (
        blocks.dropna(subset="stop").groupBy("conv_id").agg(F.min("stop").alias("stop"))
    )
    kept_bitmap_sql = f"""CASE WHEN stop IS NULL OR block < {_block_index_sql("stop.turn")} THEN seen
                    WHEN block = {_block_index_sql("stop.turn")} THEN seen & ({_bit_mask_sql("stop.turn")} - 1)
                    ELSE 0 END"""
    return (
        lookup_join(
            blocks.drop("stop"), first_stops, "conv_id", "left", spread_by=["block"]
        )
        .groupBy(
            "conv_id",
            expr("stop.turn AS stop_turn"),
            expr("stop.reason AS stop_reason"),
        )
        .agg(
            expr(f"sum(bit_count({kept_bitmap_sql})) AS kept_turns"),
            expr(
                f"sum(bit_count(seen) - bit_count({kept_bitmap_sql})) AS dropped_turns"
            ),
        )
    )


def find_session_endings(turns: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute :func:`endings` for a complete chat log."""
    return endings(
        with_first_stop(build_turn_bitmaps(turns), build_spoken_stop_bitmaps(segments))
    )


def get_turns_before_stop(transcribed_turns: DataFrame, *columns: str) -> DataFrame:
    """Add replies and select the given columns for turns before their session's first stop."""
    is_spoken_stop = (col("channel") == "voice") & _is_spoken_stop()
    is_stop = (_is_typed_stop() | _is_command_stop() | is_spoken_stop).alias("is_stop")
    flagged_turns = materialize(
        with_reply(transcribed_turns).select(*TURN_KEY, *columns, is_stop)
    )
    first_stops = (
        flagged_turns.filter("is_stop")
        .groupBy("conv_id")
        .agg(F.min("turn").alias("stop_turn"))
    )
    return (
        lookup_join(flagged_turns, first_stops, "conv_id", "left", spread_by=["turn"])
        .filter("stop_turn IS NULL OR turn < stop_turn")
        .select(*TURN_KEY, *columns)
    )


def replay_sessions(transcribed_turns: DataFrame) -> DataFrame:
    """Return each session's exchanges before its first stop, numbered from 1 in turn order."""
    columns = ("channel", "user_text", "outcome", "bot_text")
    exchanges = with_row_number(
        get_turns_before_stop(transcribed_turns, *columns),
        "exchange_no",
        ["turn"],
        ["conv_id"],
    )
    return exchanges.select(*TURN_KEY, "exchange_no", *columns)


def compute_fallback_rates(transcribed_turns: DataFrame) -> DataFrame:
    """Compute fallback counts and rates per day and channel, over turns before the first stop."""
    return (
        get_turns_before_stop(transcribed_turns, "logged_at", "channel", "outcome")
        .groupBy(expr("date(logged_at) AS log_date"), "channel")
        .agg(
            expr("count(*) AS turn_count"),
            expr("count(DISTINCT conv_id) AS session_count"),
            expr("count_if(outcome = 'not_understood') AS not_understood_count"),
            expr("count_if(outcome = 'no_answer') AS no_answer_count"),
            expr("count_if(outcome <> 'answered') / count(*) AS fallback_rate"),
        )
    )


def _is_typed_stop() -> Column:
    return (col("channel") == "text") & lower(strip("typed_text")).isin(
        *TYPED_STOP_PHRASES
    )


def _is_command_stop() -> Column:
    return (col("channel") == "voice") & lower(strip("typed_text")).isin(*STOP_COMMANDS)


def _is_spoken_stop() -> Column:
    return lower("transcript").isin(*SPOKEN_STOP_PHRASES)


def _block_index_sql(turn_col: str) -> str:
    return f"shiftright({turn_col}, {BLOCK_BITS})"


def _bit_mask_sql(turn_col: str) -> str:
    return f"shiftleft(1L, int({turn_col} & {2**BLOCK_BITS - 1}))"


def _aggregate_bitmaps(turns: DataFrame, **conditions: Column) -> DataFrame:
    """Build a bitmap of the turns matching each condition, per session and block."""
    bit_mask = expr(_bit_mask_sql("turn"))
    return turns.groupBy("conv_id", expr(_block_index_sql("turn")).alias("block")).agg(
        *[
            bit_or(when(condition, bit_mask).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ]
    )
