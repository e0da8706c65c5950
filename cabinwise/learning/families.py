"""The three model families and their production, baseline and grid search hyperparameters."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product, starmap
from typing import Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cabinwise.learning.boosting import BoostedTrees, BoostingSettings
from cabinwise.learning.dataset import Samples
from cabinwise.learning.forest import Forest, ForestSettings
from cabinwise.learning.logistic import LogisticModel, LogisticSettings

Settings = LogisticSettings | ForestSettings | BoostingSettings


class Classifier(Protocol):
    """Interface a model must implement to be trained, tuned, published and served."""

    @classmethod
    def fit(cls, samples: Samples, settings: Settings) -> Self:
        """Fit a model on all samples."""

    @classmethod
    def out_of_fold(cls, samples: Samples, grid: Sequence[Settings]) -> DataFrame:
        """Return each sample's `fold_no`, `label` and out-of-fold `predictions` per setting."""

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add per-class `probabilities` predicted from the `features` column."""

    def importances(self) -> np.ndarray | None:
        """Return the split gain per feature in arbitrary units, or None for non-tree models."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model's files to `folder`."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model. Its predictions must exactly match the original's."""


@dataclass(frozen=True)
class ModelFamily:
    """Training uses the `production` settings; tuning searches `grid` to improve on `baseline`."""

    name: str
    classifier: type[Classifier]
    production: Settings
    baseline: Settings
    grid: Sequence[Settings]


LOGISTIC_REGRESSION = ModelFamily(
    "logistic_regression",
    LogisticModel,
    production=LogisticSettings(c_value=1.0),
    baseline=LogisticSettings(c_value=1.0),
    grid=tuple(map(LogisticSettings, (0.01, 0.1, 1.0, 10.0))),
)
RANDOM_FOREST = ModelFamily(
    "random_forest",
    Forest,
    production=ForestSettings(max_depth=20, min_split=2, n_trees=200),
    baseline=ForestSettings(max_depth=0, min_split=2, n_trees=200),
    grid=tuple(starmap(ForestSettings, product((0, 10, 20), (2, 5), (100, 200)))),
)
BOOSTED_TREES = ModelFamily(
    "boosted_trees",
    BoostedTrees,
    production=BoostingSettings(learning_rate=0.1, max_depth=5, n_rounds=200),
    baseline=BoostingSettings(learning_rate=0.3, max_depth=6, n_rounds=200),
    grid=tuple(
        starmap(BoostingSettings, product((0.05, 0.1, 0.2), (3, 5, 7), (100, 200)))
    ),
)

FAMILIES = {
    family.name: family
    for family in (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_TREES)
}
