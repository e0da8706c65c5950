"""Score a stream of requests with the latest published model."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from cabinwise.learning import scoring
from cabinwise.learning.models import Model
from cabinwise.learning.registry import ModelRegistry
from cabinwise.sources.requests import validate_requests, rejected_requests
from cabinwise.sources.tables import create_literal_table
from cabinwise.streaming.copies import deduplicate_stream
from cabinwise.streaming.sinks import AppendTable, append_to_tables, running_stream

log = logging.getLogger(__name__)

RESPONSE_SCHEMA = """
    request_id bigint, outcome string, predicted_class string, confidence double,
    probabilities map<string, double>, model_used string, model_stamp string"""


class RequestScorer:
    """Streaming scorer that appends to `responses` and `quarantine`. Requires a published model."""

    def __init__(self, registry: ModelRegistry, output_path: str) -> None:
        self._registry = registry
        self._folder = output_path
        self._stamp = registry.latest_stamp()
        self._model = self._load(self._stamp)

    def serving(
        self, requests_df: DataFrame, every: str | None
    ) -> AbstractContextManager[StreamingQuery]:
        """Return a context manager that scores each distinct request once while it is open."""
        validated_df = validate_requests(
            deduplicate_stream(requests_df, ["request_id"])
        )
        write_batch = append_to_tables(
            self._folder, responses=self._answer, quarantine=rejected_requests
        )
        return running_stream(validated_df, write_batch, self._folder, every)

    def responses(self) -> DataFrame:
        responses_df = AppendTable(f"{self._folder}/responses").read(
            self._registry.spark, RESPONSE_SCHEMA
        )
        return scoring.flat_answers(responses_df, "request_id")

    def _load(self, stamp: str) -> Model:
        """Load a model and smoke-test it on an average trip to verify its files are readable."""
        model = self._registry.load(stamp)
        sample_rows = [([0.0] * len(model.features),)]
        sample_df = create_literal_table(
            self._registry.spark, sample_rows, "features array<double>"
        )
        model.classifier.with_probabilities(sample_df).collect()
        return model

    def _reload(self) -> None:
        """Switch to a newer model if there is one. A failed load is retried on the next batch."""
        try:
            if (stamp := self._registry.latest_stamp()) != self._stamp:
                self._model, self._stamp = self._load(stamp), stamp
        except Exception:
            log.exception(
                "Could not load the latest model; model_%s goes on serving", self._stamp
            )

    def _answer(self, validated_df: DataFrame) -> DataFrame:
        self._reload()
        return scoring.answer(validated_df.drop("payload"), self._model).select(
            "request_id",
            "outcome",
            "predicted_class",
            "confidence",
            "probabilities",
            "model_used",
            lit(self._stamp).alias("model_stamp"),
        )
