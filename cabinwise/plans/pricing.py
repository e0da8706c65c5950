"""Training and evaluation of the trip price regression model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, sqrt

from cabinwise.domain import TARGET
from cabinwise.learning.fares import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    fit_fare_model,
)
from cabinwise.operators import sampling
from cabinwise.operators.trips import build_trip_facts
from cabinwise.sources.tables import read_bookings, write_table
from cabinwise.workspace import resolve_output_dir, materialize_as_parquet


def _compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Compute holdout MAE and RMSE, plus a baseline MAE using each class's mean training price."""
    class_means = (
        predictions.filter(~col("held_out"))
        .groupBy(TARGET)
        .agg(avg("price").alias("guess"))
    )
    return (
        predictions.filter("held_out")
        .join(broadcast(class_means), TARGET)
        .agg(
            count("*").alias("n_trips"),
            avg(F.abs("residual")).alias("mean_absolute_error"),
            sqrt(avg(col("residual") ** 2)).alias("root_mean_squared_error"),
            avg(F.abs(col("price") - col("guess"))).alias("class_mean_absolute_error"),
        )
    )


def train_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a price model on route, class, agency and date, and score every usable trip.

    Holds out 20% of each class. Writes the Spark ML pipeline to `price_model`, the reloaded
    pipeline's predictions to `prices`, and the holdout metrics to `held_out_error`.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    usable_trips = build_trip_facts(**read_bookings(spark, data_dir)).filter("usable")
    model_input = materialize_as_parquet(
        usable_trips.select(
            "travel_code", "price", *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS
        )
    )
    class_sizes = sampling.class_sizes(model_input, TARGET)
    trips = sampling.with_held_out(model_input, TARGET, "travel_code", class_sizes)
    fit_fare_model(trips.filter(~col("held_out"))).save(f"{output_dir}/price_model")

    predictions = (
        PipelineModel.load(f"{output_dir}/price_model")
        .transform(trips)
        .select(
            "travel_code",
            TARGET,
            "price",
            "held_out",
            "predicted_price",
            (col("price") - col("predicted_price")).alias("residual"),
        )
    )
    saved_predictions = write_table(predictions, output_dir, "prices")
    write_table(_compute_holdout_error(saved_predictions), output_dir, "held_out_error")
    return saved_predictions
