"""Repeat-purchase classifiers and their hyperparameter grids."""

from __future__ import annotations

from dataclasses import dataclass

from tillscope.ml.learners import Boosting, Forest, Logistic
from tillscope.ml.table_encoder import TableEncoder
from tillscope.ml.training import PipelineSpec
from tillscope.ml.tuning import Grid
from tillscope.plans.orders.datasets import FEATURE_COLUMNS

KEY, LABEL = "customer_id", "target"

ENCODER = TableEncoder(FEATURE_COLUMNS)

# Repeat buyers are rare, so logistic regression and the random forest use balanced class weights.
LOGISTIC = PipelineSpec(
    ENCODER, Logistic(c_value=1.0, penalty="l1", balanced=True, max_iterations=800)
)
FOREST = PipelineSpec(ENCODER, Forest(trees=120, balanced=True))
BOOSTING = PipelineSpec(ENCODER, Boosting(trees=150))

RECIPES = {
    "logistic_regression": LOGISTIC,
    "random_forest": FOREST,
    "gradient_boosting": BOOSTING,
}


@dataclass(frozen=True)
class CandidateModel:
    """A model selection candidate: an untuned baseline and the hyperparameter grid to search."""

    untuned: PipelineSpec
    grid: Grid

    def with_settings(self, **settings) -> CandidateModel:
        """Return a copy with ``settings`` applied to both the untuned baseline and the grid."""
        return CandidateModel(
            self.untuned.with_settings(**settings), self.grid.with_settings(**settings)
        )


# Boosting comes first so its slow, low-parallelism refit overlaps with the other models' CV folds.
CANDIDATES_BY_MODE = {
    "fast": {
        "gradient_boosting": CandidateModel(
            BOOSTING, Grid(BOOSTING, max_depth=[4, 6], learning_rate=[0.05, 0.1])
        ),
        "random_forest": CandidateModel(
            FOREST.with_settings(trees=100),
            Grid(FOREST, trees=[120], max_depth=[10, None], min_split_rows=[2, 5]),
        ),
        "logistic_regression": CandidateModel(
            LOGISTIC.with_settings(penalty="l2"),
            Grid(LOGISTIC, c_value=[0.5, 1.0], penalty=["l1", "l2"]),
        ),
    },
    "full": {
        "gradient_boosting": CandidateModel(
            BOOSTING.with_settings(trees=250),
            Grid(
                BOOSTING.with_settings(trees=250),
                max_depth=[4, 6, 8],
                learning_rate=[0.03, 0.05, 0.1],
                row_share=[0.8, 1.0],
                feature_share=[0.8, 1.0],
            ),
        ),
        "random_forest": CandidateModel(
            FOREST.with_settings(trees=100),
            Grid(
                FOREST,
                trees=[150, 250],
                max_depth=[10, 20, None],
                min_split_rows=[2, 5, 10],
                min_leaf_rows=[1, 2],
            ),
        ),
        "logistic_regression": CandidateModel(
            LOGISTIC.with_settings(penalty="l2"),
            Grid(LOGISTIC, c_value=[0.1, 0.5, 1.0, 2.0], penalty=["l1", "l2"]),
        ),
    },
}
