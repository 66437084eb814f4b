"""Interfaces shared by the text and tabular feature encoders."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from tillscope.scratch import SharedTableCache

FEATURES_COL = "features"


@dataclass(frozen=True)
class FittedEncoder:
    """Fitted stages that add a ``features`` vector, row by row and without a shuffle.

    For each feature index, ``slot_names`` holds the feature name and ``slot_rows`` holds the
    number of training rows that use the feature.
    """

    stages: list[Transformer]
    slot_names: list[str]
    slot_rows: list[int]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column."""
        return PipelineModel(self.stages).transform(df)


class Encoder(Protocol):
    """Configuration of an unfitted feature encoder. Instances are compared by value."""

    def fit(
        self, df: DataFrame, cache: SharedTableCache | None = None
    ) -> FittedEncoder:
        """Fit on training data; ``cache`` holds tables that other encoders derived from it."""
