"""A file-based registry of published models.

    model_<timestamp>/          a model, immutable once complete
    metrics_<timestamp>.json    the metrics of its training run
    latest/<timestamp>.json     written last; the newest timestamp identifies the latest model

Publishing is append-only. An interrupted run leaves the previous model as the latest, and readers
never see a partially written model.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from cabinwise.learning.models import Model, NoSavedModel
from cabinwise.sources import files
from cabinwise.sources.tables import read_table

log = logging.getLogger(__name__)

STAMP_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class ModelRegistry:
    spark: SparkSession
    folder: str

    def _new_stamp(self) -> str:
        """Return the current UTC timestamp, or one second after the last one if that is later."""
        timestamp = datetime.now(UTC).replace(tzinfo=None)
        for path in files.glob_paths(
            self.spark, f"{self.folder}/model_????????_??????"
        )[-1:]:
            last_timestamp = datetime.strptime(
                path.rpartition("model_")[2], STAMP_FORMAT
            )
            timestamp = max(timestamp, last_timestamp + timedelta(seconds=1))
        return timestamp.strftime(STAMP_FORMAT)

    def save(self, model: Model) -> str:
        """Save the model without promoting it, and return its new timestamp."""
        timestamp = self._new_stamp()
        model.save(self.spark, f"{self.folder}/model_{timestamp}")
        return timestamp

    def promote(self, timestamp: str) -> None:
        """Mark a newly saved model as the latest."""
        marker = {"model": f"model_{timestamp}"}
        files.write_json(self.spark, f"{self.folder}/latest/{timestamp}.json", marker)
        log.info("Published model_%s in %s", timestamp, self.folder)

    def publish(self, model: Model) -> str:
        """Save and promote the model, and return its timestamp."""
        timestamp = self.save(model)
        self.promote(timestamp)
        return timestamp

    def latest_stamp(self) -> str:
        markers = files.glob_paths(self.spark, f"{self.folder}/latest/*.json")
        if not markers:
            raise NoSavedModel(self.folder)
        return markers[-1].rpartition("/")[2].removesuffix(".json")

    def load(self, timestamp: str | None = None) -> Model:
        """Load the model with the given timestamp, defaulting to the latest."""
        return Model.load(
            self.spark, f"{self.folder}/model_{timestamp or self.latest_stamp()}"
        )
