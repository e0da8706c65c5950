"""Experiment tracking in an append-only table of each run's parameters, metrics and tags."""

import threading
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, max_by, struct, when

from cabinwise.operators.ordering import with_row_number
from cabinwise.sources.tables import SCHEMAS, create_literal_table, table_path

SIZE_PARAMS = ("train_size", "test_size")
COMPARED_METRICS = (
    "accuracy",
    "f1_weighted",
    "precision_weighted",
    "recall_weighted",
    "cv_f1_mean",
    "cv_f1_std",
)

# Concurrent appends to a table share a staging directory, and the first to finish deletes it.
_append_lock = threading.Lock()


def new_id() -> int:
    """Generate a random positive 62-bit id, so writers don't need to coordinate."""
    return uuid.uuid4().int % 2**62


def log_run(
    spark: SparkSession,
    folder: str,
    run_id: int,
    params: Mapping[str, object],
    metrics: Mapping[str, float],
    tags: Mapping[str, str],
) -> None:
    """Append a run to the `tracking_entries` table in `folder` as a single file."""
    entries = [
        *(("param", key, str(value), None) for key, value in params.items()),
        *(("metric", key, None, value) for key, value in metrics.items()),
        *(("tag", key, value, None) for key, value in tags.items()),
    ]
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [(new_id(), run_id, *entry, now) for entry in entries]
    table = create_literal_table(spark, rows, SCHEMAS["tracking_entries"])
    with _append_lock:
        table.coalesce(1).write.mode("append").parquet(
            table_path(folder, "tracking_entries")
        )


def last_logged(kind: str, key: str) -> Column:
    """Return an aggregate for a run's latest value of `kind` and `key`, even if it is null."""
    matches = (col("entry_kind") == kind) & (col("entry_key") == key)
    value_col = "metric_value" if kind == "metric" else "text_value"
    return max_by(value_col, when(matches, struct("logged_at", "entry_id")))


def last_logged_count(key: str) -> Column:
    text = last_logged("param", key)
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def summarize_runs(entries: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per run with its model type, sizes, main metrics and `extra_aggregates`."""
    return entries.groupBy("run_id").agg(
        last_logged("tag", "model_type").alias("model_type"),
        *(last_logged_count(key).alias(key) for key in SIZE_PARAMS),
        *(last_logged("metric", key).alias(key) for key in COMPARED_METRICS),
        *extra_aggregates,
    )


def rank_runs(entries: DataFrame) -> DataFrame:
    """Summarize the runs and rank the scored ones by F1 within each model type."""
    order_by = [desc_nulls_last("f1_weighted"), "run_id"]
    ranked = with_row_number(
        summarize_runs(entries), ["model_type"], order_by, "f1_rank"
    )
    is_comparable = col("model_type").isNotNull() & col("f1_weighted").isNotNull()
    return ranked.withColumn("f1_rank", when(is_comparable, col("f1_rank")))
