"""Learners for the four classifier types, which map hyperparameters and data to an MLlib model.

Hyperparameters are independent of the number of rows and features, so a given ``c_value``, for
example, has the same meaning for a fold and for the full training set.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Literal

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from tillscope.ml.blocks import sparse_blocks
from tillscope.ml.boosting import Booster, BoostingRun, describe
from tillscope.ml.forest import ForestGrower
from tillscope.ml.forest_model import GrownForest
from tillscope.ml.histograms import bin_blocks, zero_bins
from tillscope.ml.network import fit_weights
from tillscope.ml.saved_models import network_model, tree_model
from tillscope.operators.sampling import SEED

MAX_TREE_DEPTH = 30
BYTES_PER_ENTRY = 80
BALANCED_WEIGHT_COL = "balanced_weight"


@dataclass(frozen=True)
class DatasetShape:
    """Training set dimensions; ``slots`` counts features and ``entries`` stored vector values."""

    negatives: int
    positives: int
    slots: int
    entries: int

    @property
    def rows(self) -> int:
        """Total row count across both classes."""
        return self.negatives + self.positives


class Learner(ABC):
    """Base class for a classifier's hyperparameters and training logic."""

    # Below this many rows per task, scheduling overhead exceeds compute time.
    worthwhile_task_rows: ClassVar[int]
    tasks_for_small_sets: ClassVar[int] = 4

    @abstractmethod
    def estimator(self, shape: DatasetShape) -> Estimator:
        """Build the MLlib estimator for a training set of this shape."""

    def fit(
        self, estimator: Estimator, train_df: DataFrame, shape: DatasetShape
    ) -> Model:
        """Fit the model configured by this learner's estimator."""
        return estimator.fit(train_df)

    def canonical(self) -> Learner:
        """Return a normalised learner, so that equivalent configurations are fitted only once."""
        return self

    def source(self, candidates: Sequence[Learner]) -> Learner:
        """Return the learner to fit to derive this model and as many ``candidates`` as possible."""
        return self

    def derive(
        self, spark: SparkSession, model: Model, learners: Sequence[Learner]
    ) -> Iterator[Model]:
        """Derive a model from ``model`` for each of ``learners``, whose source is this learner."""
        return (model for _ in learners)

    def bytes_per_row(self, shape: DatasetShape) -> int:
        """Estimate the memory used per row during training."""
        return 1024


class SparseLearner(Learner):
    """A learner that trains directly on sparse vectors, which MLlib would convert to dense."""

    def bytes_per_row(self, shape: DatasetShape) -> int:
        return max(1024, BYTES_PER_ENTRY * shape.entries // max(1, shape.rows))


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression minimising the coefficient penalty plus ``c_value`` * summed log loss."""

    c_value: float = 1.0
    penalty: Literal["l1", "l2"] = "l2"
    balanced: bool = False
    max_iterations: int = 1000
    tolerance: float = 1e-4

    worthwhile_task_rows = 50_000

    def estimator(self, shape: DatasetShape) -> Estimator:
        return LogisticRegression(
            family="binomial",
            # MLlib adds the penalty to the mean loss and by default penalises standardised coefficients.
            regParam=1 / (self.c_value * shape.rows),
            standardization=False,
            elasticNetParam={"l1": 1.0, "l2": 0.0}[self.penalty],
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol=BALANCED_WEIGHT_COL if self.balanced else "",
        )

    def converged(self) -> Logistic:
        """Return a copy with a tolerance tight enough for stable coefficients, not just predictions."""
        return replace(self, tolerance=1e-8)


@dataclass(frozen=True)
class Forest(SparseLearner):
    """A random forest that considers sqrt(number of features) features at each split.

    ``max_depth=None`` uses MLlib's maximum depth of 30. Nodes with fewer than ``min_split_rows``
    rows are not split; this count is unweighted and includes bootstrap duplicates.
    """

    trees: int = 100
    max_depth: int | None = None
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    balanced: bool = False

    worthwhile_task_rows = 4000
    tasks_for_small_sets = 8

    def __post_init__(self) -> None:
        if (self.max_depth or 0) > MAX_TREE_DEPTH:
            raise ValueError(f"A tree can be at most {MAX_TREE_DEPTH} levels deep.")
        if min(self.trees, self.min_leaf_rows) < 1:
            raise ValueError("A forest needs a tree, and a leaf needs a row.")

    def canonical(self) -> Forest:
        return replace(self, max_depth=self.max_depth or MAX_TREE_DEPTH)

    def source(self, candidates: Sequence[Learner]) -> Forest:
        """Return a forest large enough to be pruned to this one or to any compatible candidate.

        Trees do not depend on later trees, so a smaller forest is a prefix of a larger one.
        """
        compatible = [
            other.canonical()
            for other in (self, *candidates)
            if isinstance(other, Forest)
            and other._grown_to(1, 1) == self._grown_to(1, 1)
        ]
        return self._grown_to(
            max(rf.trees for rf in compatible), max(rf.max_depth for rf in compatible)
        )

    def derive(
        self, spark: SparkSession, model: Model, learners: Sequence[Forest]
    ) -> Iterator[Model]:
        for rf in learners:
            yield (
                model
                if rf == self
                else model.cut(rf.trees, rf.max_depth, rf.min_split_rows)
            )

    def fit(
        self, estimator: Estimator, train_df: DataFrame, shape: DatasetShape
    ) -> Model:
        class_sizes = shape.negatives, shape.positives
        weights = tuple(
            shape.rows / 2 / size if self.balanced and size else 1.0
            for size in class_sizes
        )
        grower = ForestGrower(
            self.trees, estimator.getMaxDepth(), self.min_leaf_rows, weights, SEED
        )
        blocks, thresholds = bin_blocks(
            sparse_blocks(train_df), shape.rows, shape.slots
        )
        trees = grower.grow(blocks, zero_bins(thresholds))
        blocks.unpersist()
        unpruned_model = GrownForest(estimator, grower, trees, thresholds)
        return next(
            self.source([]).derive(
                train_df.sparkSession, unpruned_model, [self.canonical()]
            )
        )

    def _grown_to(self, num_trees: int, max_depth: int) -> Forest:
        return replace(self, trees=num_trees, max_depth=max_depth, min_split_rows=2)

    def estimator(self, shape: DatasetShape) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.canonical().max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            weightCol=BALANCED_WEIGHT_COL if self.balanced else "",
            seed=SEED,
        )


@dataclass(frozen=True)
class Boosting(SparseLearner):
    """Gradient-boosted trees with log loss. Rows and features are subsampled for each tree."""

    trees: int = 150
    max_depth: int = 5
    learning_rate: float = 0.08
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_rows: int = 1

    worthwhile_task_rows = 20_000

    def __post_init__(self) -> None:
        rates = self.learning_rate, self.row_share, self.feature_share
        if min(self.trees, self.max_depth, self.min_leaf_rows) < 1 or min(rates) <= 0:
            raise ValueError("All settings of boosting must be positive.")

    def source(self, candidates: Sequence[Learner]) -> Learner:
        members = tuple(
            dict.fromkeys(
                other for other in (*candidates, self) if isinstance(other, Boosting)
            )
        )
        return JointBoosting(members) if len(members) > 1 else self

    def fit(
        self, estimator: Estimator, train_df: DataFrame, shape: DatasetShape
    ) -> Model:
        return _fit_boosters({self: estimator}, train_df, shape)[self]

    def estimator(self, shape: DatasetShape) -> Estimator:
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                str(self.feature_share) if self.feature_share < 1 else "all"
            ),
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )


@dataclass(frozen=True)
class JointBoosting(SparseLearner):
    """Several boosters fitted in shared passes over the data, with one model stage per booster."""

    members: tuple[Boosting, ...]

    worthwhile_task_rows = Boosting.worthwhile_task_rows

    def estimator(self, shape: DatasetShape) -> Estimator:
        return GBTClassifier()

    def fit(
        self, estimator: Estimator, train_df: DataFrame, shape: DatasetShape
    ) -> Model:
        estimators = {learner: learner.estimator(shape) for learner in self.members}
        for member in estimators.values():
            for param_name in ("probabilityCol", "predictionCol", "rawPredictionCol"):
                member.set(
                    member.getParam(param_name), estimator.getOrDefault(param_name)
                )
        return PipelineModel(list(_fit_boosters(estimators, train_df, shape).values()))

    def derive(
        self, spark: SparkSession, model: Model, learners: Sequence[Learner]
    ) -> Iterator[Model]:
        return (model.stages[self.members.index(learner)] for learner in learners)


@dataclass(frozen=True)
class Network(SparseLearner):
    """A feed-forward neural network with sigmoid activations.

    The loss is the mean log loss plus ``l2_penalty`` times half the sum of squared weights.
    Biases are not regularised.
    """

    hidden_layers: tuple[int, ...] = (100,)
    max_iterations: int = 20
    l2_penalty: float = 0.0

    worthwhile_task_rows = 10_000

    def estimator(self, shape: DatasetShape) -> Estimator:
        return MultilayerPerceptronClassifier(
            layers=[shape.slots, *self.hidden_layers, 2],
            maxIter=self.max_iterations,
            seed=SEED,
        )

    def fit(
        self, estimator: Estimator, train_df: DataFrame, shape: DatasetShape
    ) -> Model:
        blocks = sparse_blocks(train_df)
        layers = estimator.getLayers()
        weights = fit_weights(
            blocks, layers, self.max_iterations, self.l2_penalty, SEED
        )
        return network_model(train_df.sparkSession, estimator, weights)

    def bytes_per_row(self, shape: DatasetShape) -> int:
        return max(super().bytes_per_row(shape), 16 * sum(self.hidden_layers))


def _fit_boosters(
    estimators: dict[Boosting, Estimator], train_df: DataFrame, shape: DatasetShape
) -> dict[Boosting, Model]:
    spark = train_df.sparkSession
    model_cls = GBTClassificationModel
    models = {}
    boosters = [Booster(**vars(learner)) for learner in estimators]
    blocks, thresholds = bin_blocks(sparse_blocks(train_df), shape.rows, shape.slots)
    ensembles = BoostingRun(boosters, zero_bins(thresholds), SEED).grow(blocks)
    blocks.unpersist()
    for (learner, estimator), booster, trees in zip(
        estimators.items(), boosters, ensembles
    ):
        weights = [booster.weight(tree_idx) for tree_idx in range(len(trees))]
        models[learner] = tree_model(
            spark, model_cls, estimator, trees, weights, thresholds, describe
        )
    return models
