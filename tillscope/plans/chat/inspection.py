"""Validate stored recordings before they are sent to speech recognition."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.functions.audio import CHANNELS, PCM, SAMPLE_BYTES, SAMPLE_RATE

REPORT_SCHEMA = (
    "conv_id long, turn long, status string, format_code int, channels int, sample_rate long, "
    "sample_bits int, sample_count long, duration_seconds double, peak_level int"
)
SPEECH_FORMAT = {
    "format_code": PCM,
    "channels": CHANNELS,
    "sample_rate": SAMPLE_RATE,
    "sample_bits": 8 * SAMPLE_BYTES,
}


def build_recording_report(recordings: DataFrame) -> DataFrame:
    """Report each turn's WAV status and format, plus duration and peak level for valid files.

    Rows are deduplicated after decoding to avoid shuffling audio data.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

    def iter_riff_chunks(audio):
        offset = 12 if audio[:4] == b"RIFF" and audio[8:12] == b"WAVE" else len(audio)
        while offset + 8 <= len(audio):
            chunk_id, chunk_size = struct.unpack_from("<4sI", audio, offset)
            yield chunk_id, chunk_size, audio[offset + 8 : offset + 8 + chunk_size]
            offset += 8 + chunk_size + chunk_size % 2

    def inspect_data_chunk(audio_format, chunk_size, payload):
        if audio_format != SPEECH_FORMAT:
            return {"status": "wrong_format"}
        if chunk_size > len(payload):
            return {"status": "truncated"}
        if chunk_size < SAMPLE_BYTES:
            return {"status": "empty"}
        samples = np.frombuffer(payload, "<i2", chunk_size // SAMPLE_BYTES)
        return {
            "status": "ok",
            "sample_count": len(samples),
            "duration_seconds": len(samples) / SAMPLE_RATE,
            "peak_level": max(int(samples.max()), -int(samples.min())),
        }

    def inspect_wav(audio):
        audio_format = None
        for chunk_id, chunk_size, payload in iter_riff_chunks(audio or b""):
            if chunk_id == b"fmt " and len(payload) >= 16 and not audio_format:
                audio_format = dict(
                    zip(SPEECH_FORMAT, struct.unpack_from("<HHI6xH", payload))
                )
            elif chunk_id == b"data":
                if not audio_format:
                    break
                return audio_format | inspect_data_chunk(
                    audio_format, chunk_size, payload
                )
        return {"status": "unreadable" if audio else "missing"}

    def inspect_batches(batches):
        for batch in batches:
            rows = [row | inspect_wav(row["audio"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        recordings.select("conv_id", "turn", "audio")
        .mapInArrow(inspect_batches, REPORT_SCHEMA)
        .distinct()
    )
