"""Tests for training on synthetic, high-dimensional sparse feature vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from tillscope.ml.encoding import FittedEncoder
from tillscope.ml.learners import Boosting, Forest, DatasetShape
from tillscope.ml.training import TrainingSet, score

NUM_FEATURES = 100
WIDE_SHAPE = DatasetShape(
    negatives=900_000, positives=100_000, slots=50_000, entries=20_000_000
)


@pytest.fixture(scope="module")
def vectors(spark):
    """Create labelled feature vectors, of which every fifth is dense.

    The label is 1 if feature 0 is negative or feature 1 is nonzero.
    """
    rows = []
    for i in range(600):
        vector = Vectors.sparse(
            NUM_FEATURES, {0: i % 3 - 1, 1: i % 4 == 0, 2 + i % 97: 1}
        )
        label = float(i % 3 == 0 or i % 4 == 0)
        rows.append((i, label, vector if i % 5 else Vectors.dense(vector.toArray())))
    return spark.createDataFrame(rows, ["key", "label", "features"])


@pytest.fixture(scope="module")
def training(vectors):
    return TrainingSet(
        FittedEncoder([], list(map(str, range(NUM_FEATURES))), [18] * NUM_FEATURES),
        vectors,
    )


def test_forest_trains_on_sparse_features_across_partitions(
    training, vectors, monkeypatch
):
    assert Forest().bytes_per_row(WIDE_SHAPE) < WIDE_SHAPE.slots / 10
    monkeypatch.setattr(Forest, "worthwhile_task_rows", 200)
    classifier = training.fit(Forest(trees=60, max_depth=10, balanced=True))
    assert set(np.argsort(classifier.head[0].featureImportances.toArray())[-2:]) == {
        0,
        1,
    }
    assert all(
        row.prediction == row.label
        for row in score(classifier.model, vectors).collect()
    )


@pytest.mark.parametrize("task_rows", [200, 600])
def test_sparse_boosting_matches_mllib(training, vectors, monkeypatch, task_rows):
    learner = Boosting(
        trees=7, max_depth=1, learning_rate=0.3, row_share=1.0, feature_share=1.0
    )
    assert learner.bytes_per_row(WIDE_SHAPE) < WIDE_SHAPE.slots / 10
    monkeypatch.setattr(Boosting, "worthwhile_task_rows", task_rows)
    classifier = training.fit(learner)
    mllib_model = learner.estimator(WIDE_SHAPE).fit(vectors)
    probabilities = [
        row.probability for row in score(classifier.model, vectors).collect()
    ]
    assert probabilities == pytest.approx(
        [row.probability[1] for row in mllib_model.transform(vectors).collect()]
    )
    importances = classifier.head[0].featureImportances.toArray()
    assert importances == pytest.approx(mllib_model.featureImportances.toArray())


def test_jointly_fitted_boosters_match_standalone_fits(spark, training):
    learners = [
        Boosting(trees=4, max_depth=1),
        Boosting(trees=7, max_depth=3, learning_rate=0.2),
    ]
    (source_learner,) = {learner.source(learners) for learner in learners}
    derived_models = source_learner.derive(
        spark, training.fit(source_learner).head[0], learners
    )
    for learner, model in zip(learners, derived_models, strict=True):
        (standalone_model,) = training.fit(learner).head
        assert (
            model.toDebugString.splitlines()[1:]
            == standalone_model.toDebugString.splitlines()[1:]
        )
