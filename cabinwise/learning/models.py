"""A fitted classifier together with its feature encoding and scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cabinwise.learning.dataset import SplitTrips
from cabinwise.learning.families import FAMILIES, Classifier, ModelFamily
from cabinwise.learning.features import FeatureSpace
from cabinwise.sources import files


class NoSavedModel(LookupError):
    """Raised when a job needs a saved model and none has been published."""

    def __init__(self, place: str) -> None:
        super().__init__(
            f"There is no saved model in {place}. Train and publish one first."
        )


@dataclass(frozen=True)
class Model:
    name: str
    space: FeatureSpace
    classifier: Classifier

    @classmethod
    def train(cls, family: ModelFamily, data: SplitTrips) -> "Model":
        """Fit a model family with its production settings on the oversampled training trips."""
        classifier = family.classifier.fit(data.balanced_samples(), family.production)
        return cls(family.name, data.space, classifier)

    @property
    def classes(self) -> Sequence[str]:
        return self.space.classes

    @property
    def features(self) -> Sequence[str]:
        return self.space.features

    @property
    def bundle_id(self) -> None:
        """Always None: trained models are identified by timestamp and not in `model_bundles`."""

    def inputs(self, trips: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Select `passthrough_cols`, the `n_unseen` label count and standardized `z_<feature>`s."""
        return self.space.with_features(trips).select(
            *passthrough_cols, "n_unseen", *self.space.z_columns()
        )

    def with_probabilities(self, trips: DataFrame) -> DataFrame:
        """Add class probabilities to trips that have the raw feature columns."""
        return self.classifier.with_probabilities(self.space.with_features(trips))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, writing the manifest last to mark the folder as complete."""
        self.space.save(folder)
        self.classifier.save(spark, folder)
        manifest = {
            "name": self.name,
            "classes": self.classes,
            "features": self.features,
        }
        files.write_json(spark, f"{folder}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        name = files.read_json(spark, f"{folder}/manifest.json")["name"]
        classifier = FAMILIES[name].classifier.load(spark, folder)
        return cls(name, FeatureSpace.load(spark, folder), classifier)
