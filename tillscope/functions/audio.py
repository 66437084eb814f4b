"""Column functions for validating WAV file headers."""

from __future__ import annotations

import struct

from pyspark.sql import Column
from pyspark.sql.functions import decode

# Format required for speech recognition: uncompressed PCM, mono, 16 kHz, 16-bit.
PCM = 1
CHANNELS = 1
SAMPLE_RATE = 16_000
SAMPLE_BYTES = 2

_FRAME_BYTES = CHANNELS * SAMPLE_BYTES
_FORMAT = (
    PCM,
    CHANNELS,
    SAMPLE_RATE,
    SAMPLE_RATE * _FRAME_BYTES,
    _FRAME_BYTES,
    8 * SAMPLE_BYTES,
)
_FORMAT_BYTES = "".join(rf"\x{byte:02x}" for byte in struct.pack("<HHIIHH", *_FORMAT))
_SPEECH_WAV_PATTERN = r"(?s)\ARIFF.{4}WAVE.*?fmt .{4}" + _FORMAT_BYTES


def is_speech_wav(audio: Column | str) -> Column:
    """Return true if the bytes are a WAV file in the format required for speech recognition."""
    return decode(audio, "ISO-8859-1").rlike(_SPEECH_WAV_PATTERN).eqNullSafe(True)
