"""Tests for transcripts, replies and sessions, using synthetic data and stub services."""

from __future__ import annotations

import io
import wave

from tests.support import create_input_df, collect_by_key
from tillscope.plans.chat import dialogue, sessions, voice
from tillscope.sources.outputs import OutputFolder
from tillscope.sources.recordings import read_recordings


def create_chat_tables(spark, turns, utterances=()):
    """Create the ``chat_turns`` and ``speech_segments`` DataFrames.

    Turns are ``(conv_id, turn, channel, typed_text)``; utterances are ``(conv_id, turn, text)``.
    """
    columns = ("conv_id", "turn", "channel", "typed_text")
    segments = [
        {"conv_id": conv_id, "turn": turn, "segment_no": 0, "alternatives": [text]}
        for conv_id, turn, text in utterances
    ]
    return (
        create_input_df(
            spark,
            "chat_turns",
            [dict(zip(columns, turn, strict=True)) for turn in turns],
        ),
        create_input_df(spark, "speech_segments", segments),
    )


def test_transcript_concatenates_first_alternatives_in_segment_order(spark):
    alternatives_by_segment = {
        10: ["end "],
        2: [""],
        1: [" Start", "other"],
        3: [None, "unused"],
        4: [],
        5: None,
    }
    rows = [
        {
            "conv_id": 1,
            "turn": 1,
            "segment_no": segment_no,
            "alternatives": alternatives,
        }
        for segment_no, alternatives in alternatives_by_segment.items()
    ]
    result = dialogue.build_transcripts(
        create_input_df(spark, "speech_segments", rows + rows)
    )
    assert result.collect() == [(1, 1, 6, "Start  end")]


def test_each_channel_has_its_own_stop_phrases(spark):
    turns = [
        (1, 0, "text", "q"),
        (2, 0, "text", " Baigti\t"),
        (3, 0, "voice", "Q"),
        (4, 0, "voice", "baigti"),
        (5, 0, "voice", None),
        (6, 0, "file", "stop"),
    ]
    utterances = [(1, 0, "stop"), (3, 0, "stop"), (5, 0, "Viso gero"), (6, 0, "stop")]
    endings = sorted(
        sessions.find_session_endings(
            *create_chat_tables(spark, turns, utterances)
        ).collect()
    )
    assert [row.stop_reason for row in endings] == [
        None,
        "typed",
        "command",
        None,
        "spoken",
        None,
    ]


def test_long_session_is_numbered_consecutively_until_first_stop(
    spark, as_on_a_cluster
):
    text_by_turn = {30: "stop.", 1500: "STOP", 1800: "exit"}
    tables = create_chat_tables(
        spark,
        [(1, turn, "text", text_by_turn.get(turn, "hi")) for turn in range(0, 2100, 3)]
        * 2,
    )
    replay = sorted(
        sessions.replay_sessions(dialogue.join_turn_transcripts(*tables)).collect()
    )
    assert [(row.exchange_no, row.turn) for row in replay] == list(
        enumerate(range(0, 1500, 3), 1)
    )
    assert sessions.find_session_endings(*tables).collect() == [
        (1, 1500, "typed", 500, 200)
    ]


def test_answer_recordings_minimises_service_calls(spark, tmp_path):
    recordings_dir = tmp_path / "recordings"
    recordings_dir.mkdir()
    (recordings_dir / "broken.wav").write_bytes(b"not audio")
    for name, sample_rate, samples in [
        ("first", 16_000, b"open|now"),
        ("second", 16_000, b"open|now"),
        ("silent", 16_000, b""),
        ("strange", 16_000, b"hm"),
        ("wrong_rate", 44_100, b"open|now"),
    ]:
        with wave.open(str(recordings_dir / f"{name}.wav"), "wb") as recording:
            recording.setparams((1, 2, sample_rate, 0, "NONE", ""))
            recording.writeframes(samples)
    call_counts = {
        name: spark.sparkContext.accumulator(0)
        for name in ("recognise", "respond", "speak")
    }

    def recognise(audio):
        call_counts["recognise"].add(1)
        with wave.open(io.BytesIO(audio)) as file:
            return [
                [word, "second best"]
                for word in file.readframes(99).decode().split("|")
            ]

    def respond(text):
        call_counts["respond"].add(1)
        return [{"texts": ["Until", "six."]}] if text == "open now" else []

    def speak(text):
        call_counts["speak"].add(1)
        return text.encode()

    services = voice.VoiceServices(
        voice.make_recognition_transform(lambda: recognise),
        voice.make_dialogue_transform(lambda: respond),
        voice.make_synthesis_transform(lambda: speak),
    )
    answers_df = voice.answer_recordings(
        read_recordings(spark, str(recordings_dir)),
        ["path"],
        services,
        OutputFolder(spark, tmp_path),
    )

    rows_by_filename = {
        path.rpartition("/")[2]: row
        for path, row in collect_by_key(answers_df, "path").items()
    }
    assert {
        name: (row.is_usable, row.bot_text) for name, row in rows_by_filename.items()
    } == {
        "first.wav": (True, "Until six."),
        "second.wav": (True, "Until six."),
        "silent.wav": (True, dialogue.NOT_UNDERSTOOD_REPLY),
        "strange.wav": (True, dialogue.NO_ANSWER_REPLY),
        "wrong_rate.wav": (False, dialogue.NOT_UNDERSTOOD_REPLY),
        "broken.wav": (False, dialogue.NOT_UNDERSTOOD_REPLY),
    }
    assert all(
        row.reply_audio == row.bot_text.encode() for row in rows_by_filename.values()
    )
    assert [counter.value for counter in call_counts.values()] == [4, 3, 3]
