"""Streaming jobs that validate and score incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cabinwise.functions.measures import derived_features
from cabinwise.learning import bundles, scoring
from cabinwise.learning.registry import ModelRegistry
from cabinwise.sources import requests
from cabinwise.sources.tables import read_table, stream_table
from cabinwise.streaming.copies import deduplicate_stream
from cabinwise.streaming.responder import RequestScorer
from cabinwise.streaming.sinks import AppendTable, append_to_tables, run_stream
from cabinwise.workspace import resolve_models_dir, resolve_output_dir

PREDICTION_SCHEMA = "outcome string, predicted_class string, confidence double"


def _read_validated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests without a watermark, then validate them. State holds only the IDs."""
    deduplicated_df = deduplicate_stream(
        stream_table(spark, data_dir, "trip_requests"), ["request_id"]
    )
    return requests.validate_requests(deduplicated_df)


def _count_daily_requests(checked: DataFrame) -> DataFrame:
    is_malformed = col("bad_fields") == requests.MALFORMED_PAYLOAD_FIELD
    return checked.groupBy(col("received_at").cast("date").alias("received_day")).agg(
        count("*").alias("n_requests"),
        count_if("accepted").alias("n_accepted"),
        count_if(is_malformed).alias("n_malformed"),
        count_if(~col("accepted") & ~is_malformed).alias("n_invalid"),
    )


def stream_validate_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming requests to `accepted` or `quarantine` and return daily counts.

    Each batch appends partial counts to `daily_counts`, so totals never rescan the requests.
    """
    output_path = resolve_output_dir(spark, out_dir)
    validated_df = _read_validated_stream(spark, data_dir)
    write_batch = append_to_tables(
        output_path,
        accepted=requests.accepted_requests,
        quarantine=requests.rejected_requests,
        daily_counts=_count_daily_requests,
    )
    run_stream(validated_df, write_batch, output_path, every)
    counts_df = AppendTable(f"{output_path}/daily_counts").read(
        spark, _count_daily_requests(validated_df).schema
    )
    day_col, *count_cols = counts_df.columns
    return counts_df.groupBy(day_col).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def stream_score_with_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each request with the latest model bundle as of the time it was received.

    Bundles are reloaded for every batch, so new ones are served without a restart. Appends to
    `responses` and `quarantine`.
    """

    def score_batch(checked: DataFrame) -> DataFrame:
        bundles_df = read_table(checked.sparkSession, data_dir, "model_bundles")
        trips_df = bundles.with_bundle_in_service(checked, bundles_df).withColumns(
            derived_features()
        )
        has_no_bundle = col("bundle_id").isNull()
        scored_df = bundles.scored_by_own_bundle(trips_df, bundles_df).unionByName(
            trips_df.filter(has_no_bundle), allowMissingColumns=True
        )
        outcome = when(col("accepted") & has_no_bundle, "no_model").otherwise(
            col("outcome")
        )
        return scoring.with_answers(scored_df, bundles.BUNDLE_CLASSES).select(
            "request_id",
            "bundle_id",
            outcome.alias("outcome"),
            "predicted_class",
            "confidence",
        )

    output_path = resolve_output_dir(spark, out_dir)
    write_batch = append_to_tables(
        output_path, responses=score_batch, quarantine=requests.rejected_requests
    )
    run_stream(_read_validated_stream(spark, data_dir), write_batch, output_path, every)
    schema = f"request_id bigint, bundle_id bigint, {PREDICTION_SCHEMA}"
    return AppendTable(f"{output_path}/responses").read(spark, schema)


def stream_score_published(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming requests with the latest published model, regardless of model family.

    A new model is loaded before the next batch. Appends to `responses` and `quarantine`.
    """
    registry = ModelRegistry(spark, resolve_models_dir(spark, models_dir))
    scorer = RequestScorer(registry, resolve_output_dir(spark, out_dir))
    with scorer.serving(stream_table(spark, data_dir, "trip_requests"), every) as query:
        query.awaitTermination()
    return scorer.responses()
