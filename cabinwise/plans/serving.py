"""Jobs that validate and score trips with a saved model.

Jobs use the latest model published to `models_dir`. If no directory is given, they use the latest
bundle in the `model_bundles` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
)

from cabinwise.domain import FAILED_PREDICTION, FEATURES, TARGET
from cabinwise.functions.measures import derived_features, has_valid_log_inputs
from cabinwise.learning import bundles, families, scoring
from cabinwise.learning.dataset import SplitTrips, materialize_modeling_table
from cabinwise.learning.models import Model
from cabinwise.learning.registry import ModelRegistry, served_model
from cabinwise.operators import metrics
from cabinwise.operators.trips import build_trip_facts
from cabinwise.sources import requests
from cabinwise.sources.tables import (
    create_literal_table,
    read_bookings,
    read_table,
    write_table,
    write_tables,
)
from cabinwise.workspace import checkpoint, resolve_output_dir, repartition_across_cores

PREDICTION_COLUMNS = ("predicted_class", "confidence", "probabilities", "model_used")


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests and checkpoint them to avoid reparsing payloads per filter and output."""
    return checkpoint(
        requests.validate_requests(requests.read_requests(spark, data_dir))
    )


def model_info(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the latest saved model's name, classes and features. Only bundles have an ID."""
    model = served_model(spark, data_dir, models_dir)
    return create_literal_table(
        spark,
        [
            (
                model.bundle_id,
                model.name,
                model.classes,
                len(model.features),
                model.features,
            )
        ],
        """bundle_id bigint, model_name string, classes array<string>, n_features int,
        feature_names array<string>""",
    )


def validate_trip_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each single-trip request's validation result and invalid fields.

    Writes `accepted` and `quarantine`.
    """
    validated_df = _load_validated_requests(spark, data_dir)
    outputs = {
        "accepted": requests.accepted_requests(validated_df),
        "quarantine": requests.rejected_requests(validated_df),
    }
    write_tables(outputs, resolve_output_dir(spark, out_dir))
    return validated_df.select("request_id", "accepted", "bad_fields")


def validate_batch_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each batch's validation result and first invalid trip index. Writes `quarantine`."""
    validated_df = checkpoint(
        requests.validate_batches(requests.read_batches(spark, data_dir))
    )
    write_table(
        requests.get_rejected_batches(validated_df),
        resolve_output_dir(spark, out_dir),
        "quarantine",
    )
    return validated_df.select(
        "batch_id", "n_trips", "n_invalid", "first_invalid", "accepted"
    )


def request_features(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return the latest saved model's input features for each scorable request."""
    model = served_model(spark, data_dir, models_dir)
    scorable_df = _load_validated_requests(spark, data_dir).filter(
        col("accepted") & has_valid_log_inputs()
    )
    bundle_id = lit(model.bundle_id).cast("bigint").alias("bundle_id")
    return model.inputs(
        scorable_df.withColumns(derived_features()), "request_id", bundle_id
    )


def answer_trip_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Build a response for every single-trip request using the latest saved model.

    Writes `responses`, with the probabilities keyed by class, and `quarantine`.
    """
    model = served_model(spark, data_dir, models_dir)
    validated_df = _load_validated_requests(spark, data_dir)
    scored_df = scoring.answer(
        repartition_across_cores(validated_df.drop("payload")), model
    )
    outputs = {
        "responses": scored_df.select("request_id", "outcome", *PREDICTION_COLUMNS),
        "quarantine": requests.rejected_requests(validated_df),
    }
    written_tables = write_tables(outputs, resolve_output_dir(spark, out_dir))
    return scoring.flat_answers(written_tables["responses"], "request_id")


def score_trip_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Train and publish a new random forest, then reload it and score the requests."""
    output_dir = resolve_output_dir(spark, out_dir)
    models_dir = models_dir or f"{output_dir}/models"
    splits = SplitTrips.of(materialize_modeling_table(spark, data_dir))
    ModelRegistry(spark, models_dir).publish(
        Model.train(families.RANDOM_FOREST, splits)
    )
    return answer_trip_requests(spark, data_dir, output_dir, models_dir)


def _build_batch_responses(validated_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Build one response per accepted batch, with predictions in trip order.

    Each collected array is no longer than the request's trip array, which already fit in one row.
    """
    sorted_predictions = array_sort(
        collect_list(struct("trip_index", *PREDICTION_COLUMNS)),
        lambda left, right: left["trip_index"] - right["trip_index"],
    )
    predictions_df = (
        scored_df.filter(col("outcome") != "rejected")
        .groupBy("batch_id")
        .agg(sorted_predictions.alias("predictions"))
    )
    return (
        validated_df.filter("accepted")
        .join(predictions_df, "batch_id", "left")
        .select(
            "batch_id",
            coalesce("predictions", array()).alias("predictions"),
            col("n_trips").alias("total"),
        )
    )


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score the trips in every batch request. Trips that fail scoring get an error result.

    Writes `responses`, one per accepted batch with predictions in trip order, and `quarantine`.
    """
    model = served_model(spark, data_dir, models_dir)
    validated_df = checkpoint(
        requests.validate_batches(requests.read_batches(spark, data_dir))
    )
    is_error = col("outcome") == "error"
    error_values = {
        "predicted_class": FAILED_PREDICTION,
        "confidence": 0.0,
        "model_used": FAILED_PREDICTION,
    }
    scored_df = scoring.answer(
        requests.explode_batch_trips(validated_df), model
    ).withColumns(
        {
            name: when(is_error, value).otherwise(col(name))
            for name, value in error_values.items()
        }
    )
    scored_df = checkpoint(
        scored_df.select("batch_id", "trip_index", "outcome", *PREDICTION_COLUMNS)
    )
    outputs = {
        "responses": _build_batch_responses(validated_df, scored_df),
        "quarantine": requests.get_rejected_batches(validated_df),
    }
    write_tables(outputs, resolve_output_dir(spark, out_dir))
    return scoring.flat_answers(scored_df, "batch_id", "trip_index")


def score_booked_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the predicted and actual class of every usable trip. Writes `predictions`."""
    model = served_model(spark, data_dir, models_dir)
    scored_df = scoring.predict_booked(
        build_trip_facts(**read_bookings(spark, data_dir)), model
    )
    predictions_df = scored_df.select(
        "travel_code", TARGET, "predicted_class", "confidence", "is_hit"
    )
    return write_table(
        predictions_df, resolve_output_dir(spark, out_dir), "predictions"
    )


def saved_model_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and F1 per model bundle and travel year to measure the impact of drift.

    The bundles are broadcast to the trips, so evaluation shuffles only confusion counts.
    """
    bundles_df = read_table(spark, data_dir, "model_bundles")
    group_keys = ["bundle_id", "travel_year"]
    trips_df = (
        build_trip_facts(**read_bookings(spark, data_dir))
        .filter("usable")
        .withColumns(derived_features())
        .select(TARGET, "travel_year", *FEATURES)
    )
    predictions_df = bundles.scored_by_every_bundle(trips_df, bundles_df).select(
        *group_keys,
        col(TARGET).alias("actual_class"),
        scoring.likeliest_class(bundles.BUNDLE_CLASSES, by="scores").alias(
            "predicted_class"
        ),
    )
    scores_df = metrics.compute_weighted_scores(
        metrics.compute_confusion_counts(predictions_df, group_keys), group_keys
    )
    return scores_df.select(
        *group_keys, col("n_samples").alias("n_trips"), "accuracy", "f1_score"
    )
