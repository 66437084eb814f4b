"""A quality classifier: ridge regression on random Fourier features, with isotonic calibration."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop, zeroifnull

from tillscope.llm.batches import add_text_columns
from tillscope.llm.partial_sums import sum_over_partitions
from tillscope.scratch import materialize

# Character classes whose relative frequencies are included in the document statistics.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 5
# Without a minimum standard deviation, a nearly constant statistic would dominate all distances.
MIN_STDDEV = 0.02
CALIBRATION_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """The feature map, the ridge coefficients, and the knots of the calibration curve."""

    frequencies: np.ndarray
    phases: np.ndarray
    coefficients: np.ndarray
    knots: tuple = ((0.0,), (0.5,))

    def features(self, statistics: pa.Array) -> np.ndarray:
        """Return random Fourier features approximating a Gaussian kernel, plus an intercept column."""
        inputs = statistics.flatten().to_numpy().reshape(-1, NUM_STATISTICS)
        fourier_features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([fourier_features, np.ones(len(inputs))])


def with_document_statistics(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add or replace ``statistics``: character class ratios, length and repetition of the full text."""
    class_masks = np.array(
        [[chr(byte) in chars for byte in range(256)] for chars in CHARACTER_CLASSES],
        float,
    )

    def compute_statistics(text):
        num_bytes, words = len(text) or 1, text.split()
        lines = [line for line in text.split(b"\n") if line]
        distinct_lines = set(lines)
        return [
            *(
                class_masks
                @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                / num_bytes
            ),
            np.log1p(len(words)),
            len(words) / num_bytes,
            len(set(words)) / (len(words) or 1),
            (len(lines) - len(distinct_lines)) / (len(lines) or 1),
            (sum(map(len, lines)) - sum(map(len, distinct_lines))) / num_bytes,
        ]

    def process_batch(texts):
        return [
            [compute_statistics(text) for text in texts.cast(pa.binary()).to_pylist()]
        ]

    return add_text_columns(docs, process_batch, "statistics array<double>", keep_text)


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on all :func:`with_document_statistics` rows whose ``doc_id`` has a ``quality`` of 0 or 1.

    Multiple labels for a document are averaged. With no labels, the model scores everything 0.5.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("y"))
    )
    train_df = materialize(
        doc_stats.select("doc_id", "statistics").join(targets, "doc_id")
    )
    stat_cols = [col("statistics")[index] for index in range(NUM_STATISTICS)]
    stddevs = train_df.select(
        [zeroifnull(stddev_pop(column)) for column in stat_cols]
    ).first()
    bandwidths = np.maximum(stddevs, MIN_STDDEV)[:, None] * np.sqrt(NUM_STATISTICS)
    rng = np.random.default_rng(seed)
    num_coefs = num_features + 1
    untrained = QualityModel(
        rng.standard_normal((NUM_STATISTICS, num_features)) / bandwidths,
        rng.uniform(0, 2 * np.pi, num_features),
        np.zeros(num_coefs),
    )

    def build_normal_equations(batches):
        total = np.zeros((num_coefs, num_coefs + 1))
        for batch in batches:
            design = untrained.features(batch["statistics"])
            total += design.T @ np.column_stack([design, batch["y"].to_numpy()])
        return total.ravel()

    system = sum_over_partitions(
        train_df, build_normal_equations, num_coefs * (num_coefs + 1)
    ).reshape(num_coefs, -1)
    solution = np.linalg.solve(
        system[:, :-1] + l2_penalty * np.eye(num_coefs), system[:, -1]
    )
    # Before calibration, the knots only clip the scores, which bounds the number of bins.
    model = replace(untrained, coefficients=solution, knots=((-1.0, 2.0), (-1.0, 2.0)))
    score_bin = (
        F.round(_build_score_column(model) * CALIBRATION_STEPS) / CALIBRATION_STEPS
    )
    bins = (
        train_df.select(score_bin.alias("level"), "y")
        .groupBy("level")
        .agg(F.sum("y"), F.count("*"))
    )
    return replace(
        model, knots=fit_isotonic_knots(sorted(bins.collect())) or untrained.knots
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    Null texts are scored as empty. Returns one row per input row, including duplicates. Existing
    output columns are overwritten.
    """
    scored = doc_stats.withColumn("score", _build_score_column(model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_isotonic_knots(bins: list[tuple[float, float, int]]) -> tuple:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    ``bins`` holds (score, positives, count) in ascending score order. Returns the mean scores and
    positive rates of the pools.
    """
    pools = []
    for score, positives, count in bins:
        pool = np.array([score * count, positives, count])
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    return tuple(
        zip(
            *(
                (score_sum / count, positives / count)
                for score_sum, positives, count in pools
            )
        )
    )


def _build_score_column(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(model.features(statistics) @ model.coefficients, *model.knots)
        )

    return score("statistics")
