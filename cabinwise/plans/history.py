"""Reporting jobs for the training run history.

Run records are read from `models_dir` if it is given, otherwise from the `run_files` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cabinwise.learning import tracking
from cabinwise.learning.importance import ranked_importances
from cabinwise.learning.models import Model
from cabinwise.learning.registry import served_model
from cabinwise.operators.metrics import REPORTED_DECIMALS
from cabinwise.operators.ordering import with_row_number
from cabinwise.sources import runs
from cabinwise.sources.tables import (
    create_literal_table,
    read_table,
    write_csv,
    write_table,
    write_tables,
)
from cabinwise.workspace import checkpoint, resolve_output_dir


def _read_run_files(
    spark: SparkSession, data_dir: str, models_dir: str | None
) -> DataFrame:
    if models_dir is None:
        return read_table(spark, data_dir, "run_files")
    return runs.read_run_files(spark, models_dir)


def _compute_f1_trend(results: DataFrame) -> DataFrame:
    scored = results.dropna(subset=["run_stamp", "f1_score"])
    (has_multiple_runs,) = scored.agg(F.min("run_stamp") < F.max("run_stamp")).first()
    numbered = with_row_number(
        scored, ["model_name"], ["run_stamp", "file_name"], "run_no"
    )
    previous_scores = numbered.select(
        "model_name",
        (col("run_no") + 1).alias("run_no"),
        col("f1_score").alias("before"),
    )
    f1_change = F.round(col("f1_score") - col("before"), REPORTED_DECIMALS)
    return (
        numbered.filter(lit(bool(has_multiple_runs)))
        .join(previous_scores, ["model_name", "run_no"], "left")
        .select(
            "model_name",
            "file_name",
            "run_stamp",
            col("run_no").cast("int"),
            "f1_score",
            f1_change.alias("f1_change"),
        )
    )


def run_history_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Every model's scores in every run. Writes `run_history.csv` and `unreadable_files`."""
    output_dir = resolve_output_dir(spark, out_dir)
    run_files = _read_run_files(spark, data_dir, models_dir)
    write_table(runs.unreadable_records(run_files), output_dir, "unreadable_files")
    history = runs.model_results(run_files).fillna("unknown", ["run_stamp"])
    return write_csv(history, output_dir, "run_history")


def f1_trend(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Return each model's F1 and its run-over-run change; empty with fewer than two runs."""
    return _compute_f1_trend(
        checkpoint(runs.model_results(_read_run_files(spark, data_dir, models_dir)))
    )


def model_performance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Compare the models in the latest run and flag the best value of each metric.

    Writes `production_model`, its `feature_importance` if it is tree-based, and `f1_trend` if
    there is more than one run.
    """
    model = served_model(spark, data_dir, models_dir)
    results = checkpoint(
        runs.model_results(_read_run_files(spark, data_dir, models_dir))
    )
    outputs = {
        "production_model": create_literal_table(
            spark,
            [(model.name, model.classes, len(model.features))],
            "model_name string, classes array<string>, n_features int",
        )
    }
    if (
        isinstance(model, Model)
        and (importances := model.classifier.importances()) is not None
    ):
        outputs["feature_importance"] = ranked_importances(
            spark, model.features, importances
        )
    min_timestamp, max_timestamp = results.agg(
        F.min("run_stamp"), F.max("run_stamp")
    ).first()
    if min_timestamp != max_timestamp:
        outputs["f1_trend"] = _compute_f1_trend(results)
    write_tables(outputs, resolve_output_dir(spark, out_dir))

    latest_results = results.filter(col("run_stamp") == max_timestamp).drop("is_best")
    best_scores = latest_results.agg(
        *(F.max(metric).alias(metric) for metric in runs.SCORE_KEYS)
    ).first()
    best_flags = {
        f"best_{key}": coalesce(col(metric) == best_scores[metric], lit(False))
        for metric, key in runs.SCORE_KEYS.items()
    }
    return latest_results.withColumns(
        {**best_flags, "production_model": lit(model.name)}
    )


def experiment_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the experiment log to one row per run, ranked by F1 within each model type."""
    return tracking.rank_runs(read_table(spark, data_dir, "tracking_entries"))
