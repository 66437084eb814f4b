"""Training and scoring for pipelines that combine preprocessing with a classifier."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillscope.ml.encoding import FEATURES_COL, Encoder, FittedEncoder
from tillscope.ml.learners import BALANCED_WEIGHT_COL, Learner, DatasetShape
from tillscope.operators.metrics import predicted_label
from tillscope.operators.profiling import class_balance
from tillscope.scratch import SharedTableCache, materialize, ensure_min_partitions
from tillscope.sources.schemas import quoted

BYTES_PER_TASK = 128 * 1024**2

_PROBABILITIES_COL = "_probabilities"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineSpec:
    """An unfitted pipeline consisting of a feature encoder and a learner."""

    encoder: Encoder
    learner: Learner

    def with_settings(self, **settings) -> PipelineSpec:
        """Return a copy with the given encoder or learner settings overridden."""
        encoder_settings = {
            name: settings.pop(name) for name in vars(self.encoder) if name in settings
        }
        return PipelineSpec(
            replace(self.encoder, **encoder_settings), replace(self.learner, **settings)
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline. ``head`` maps feature vectors to probabilities."""

    encoding: FittedEncoder
    head: list[Transformer]

    @property
    def model(self) -> PipelineModel:
        """Preprocessing and classifier as one model, to save or pass to :func:`score`."""
        return PipelineModel([*self.encoding.stages, *self.head])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the class 1 ``probability`` and the ``prediction``. Supports streaming DataFrames."""
    probability = vector_to_array(col(_PROBABILITIES_COL))[1].alias("probability")
    scored_df = model.transform(df).select(*map(quoted, df.columns), probability)
    return scored_df.withColumn("prediction", predicted_label(col("probability")))


def train(spec: PipelineSpec, df: DataFrame, key: str, label_col: str) -> Classifier:
    """Fit the encoder, class weights and model on ``df``, which is scanned several times."""
    encoding = spec.encoder.fit(df)
    return TrainingSet(encoding, encode(encoding, df, key, label_col)).fit(spec.learner)


def train_and_score(
    spec: PipelineSpec, df: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Train on the rows whose ``split`` is 'train', then score all rows."""
    classifier = train(spec, df.filter("split = 'train'"), key, label_col)
    return score(classifier.model, ensure_min_partitions(df, key))


def encode(
    encoding: FittedEncoder, df: DataFrame, key: str, label_col: str, *extra_cols: str
) -> DataFrame:
    """Materialize ``(key, label, features)`` and any ``extra_cols`` for reuse across fits."""
    if not encoding.slot_names:
        raise ValueError("The training rows give no features to learn from.")
    # Keep only the feature count, to avoid sending per-feature metadata to every task.
    metadata = {"ml_attr": {"num_attrs": len(encoding.slot_names)}}
    return materialize(
        encoding.transform(df).select(
            col(key).alias("key"),
            col(label_col).cast("double").alias("label"),
            col(FEATURES_COL).alias(FEATURES_COL, metadata=metadata),
            *extra_cols,
        )
    )


class TrainingSet:
    """Training data from :func:`encode`, reusable across multiple learners."""

    def __init__(self, encoding: FittedEncoder, encoded_df: DataFrame) -> None:
        class_sizes, weights = [0, 0], [0.0, 0.0]
        for row in class_balance(encoded_df, "label").collect():
            class_sizes[row.class_label], weights[row.class_label] = (
                row.row_count,
                row.balanced_weight,
            )
        weight = when(col("label") == 1, weights[1]).otherwise(weights[0])
        self._encoding = encoding
        self._vectors = encoded_df.withColumn(BALANCED_WEIGHT_COL, weight)
        self._shape = DatasetShape(
            *class_sizes,
            slots=len(encoding.slot_names),
            entries=sum(encoding.slot_rows),
        )
        self._layouts = SharedTableCache()

    def fit(self, learner: Learner) -> Classifier:
        """Fit a learner on all rows and features."""
        shape = self._shape
        estimator = learner.estimator(shape)
        estimator.setProbabilityCol(_PROBABILITIES_COL).setPredictionCol(
            ""
        ).setRawPredictionCol("")

        # Truncate the lineage: a fit runs hundreds of jobs, and each would ship the upstream plan.
        num_partitions = self._tasks(learner)
        train_df = self._layouts.get(
            num_partitions, lambda: self._laid_out(num_partitions)
        )
        start_time = time.monotonic()
        model = learner.fit(estimator, train_df, shape)
        _log.info(
            "Fitted %s on %s in %.1f s.", learner, shape, time.monotonic() - start_time
        )
        return Classifier(self._encoding, [model])

    def fit_all(self, learners: Mapping[str, Learner]) -> dict[str, Classifier]:
        """Fit the named learners concurrently to make use of otherwise idle cores."""
        wrap = inheritable_thread_target(self._vectors.sparkSession)
        with ThreadPoolExecutor(max(1, len(learners))) as pool:
            futures = {
                name: pool.submit(wrap(self.fit), learner)
                for name, learner in learners.items()
            }
            return {name: future.result() for name, future in futures.items()}

    def _laid_out(self, num_partitions: int) -> DataFrame:
        """Repartition the training data by key and sort within each partition.

        Trees sample rows by position, so a deterministic order keeps fits reproducible, even when
        tasks are retried.
        """
        sorted_df = self._vectors.repartition(
            num_partitions, "key"
        ).sortWithinPartitions("key")
        return sorted_df.select("label", BALANCED_WEIGHT_COL, FEATURES_COL)

    def _tasks(self, learner: Learner) -> int:
        """Return a partition count large enough for each partition to fit in memory.

        Trees sample per partition, so the count depends on the data and never on the cluster size.
        """
        shape = self._shape
        min_for_parallelism = min(
            learner.tasks_for_small_sets, shape.rows // learner.worthwhile_task_rows
        )
        min_for_memory = math.ceil(
            shape.rows * learner.bytes_per_row(shape) / BYTES_PER_TASK
        )
        return max(1, min_for_memory, min_for_parallelism)
