"""Jobs that evaluate stored holdout predictions across all runs and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_position, col, lit, min_by, struct

from cabinwise.domain import FAILED_PREDICTION, MODEL_NAMES
from cabinwise.operators import metrics
from cabinwise.sources.tables import read_table
from cabinwise.workspace import checkpoint

RUN_MODEL_KEYS = ("run_label", "model_name")


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for labelled samples, treating null predictions as failed."""
    predictions = (
        read_table(spark, data_dir, "holdout_predictions")
        .filter(col("actual_class").isNotNull())
        .distinct()
        .fillna(FAILED_PREDICTION, ["predicted_class"])
    )
    return checkpoint(metrics.compute_confusion_counts(predictions, RUN_MODEL_KEYS))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per model; flag the best per run."""
    scores = metrics.compute_weighted_scores(
        _load_confusion_counts(spark, data_dir), RUN_MODEL_KEYS
    )
    model_name = col("model_name")
    precedence = array_position(
        array_append(lit(list(MODEL_NAMES)), model_name), model_name
    )
    sort_key = struct(
        -F.round("f1_score", metrics.REPORTED_DECIMALS), precedence, model_name
    )
    best_models = scores.groupBy("run_label").agg(
        min_by(model_name, sort_key).alias("winner")
    )
    scores_with_best = scores.join(best_models, "run_label")
    return scores_with_best.withColumn("is_best", model_name == col("winner")).drop(
        "winner"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.build_classification_report(
        _load_confusion_counts(spark, data_dir), RUN_MODEL_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples for every pair of actual and predicted class, including zero counts."""
    return metrics.build_confusion_matrix(
        _load_confusion_counts(spark, data_dir), RUN_MODEL_KEYS
    )
