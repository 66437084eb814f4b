"""Reader for audio recordings of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_recordings(spark: SparkSession, recordings_dir: str) -> DataFrame:
    """Recursively read the WAV files in a directory as ``(path, audio)`` rows."""
    reader = spark.read.format("binaryFile")
    wav_df = reader.load(
        recordings_dir, pathGlobFilter="*.[wW][aA][vV]", recursiveFileLookup=True
    )
    return wav_df.selectExpr("path", "content AS audio")
