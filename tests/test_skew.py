"""Tests that hot keys are spread across tasks, using the event log of an untuned Spark session."""

import json
import multiprocessing
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark.sql import SparkSession

from cabinwise.operators import joins
from cabinwise.plans import (
    drift,
    evaluation,
    exploration,
    history,
    preparation,
    quality,
    serving,
    views,
)
from cabinwise.streaming import bookings as booking_streams
from cabinwise.streaming import requests as request_streams
from tests import bookings
from tests.conftest import LOCAL_SETTINGS

N_ROWS = 90_000
JOBS = [
    views.unique_trips,
    views.trips_with_users,
    views.hotels_with_users,
    views.full_trip_view,
    views.user_profile,
    views.build_modeling_table,
    exploration.route_hotel_packages,
    quality.booking_integrity_report,
    quality.describe_numeric,
    drift.price_drift_year_pairs,
    preparation.stratified_split,
    evaluation.weighted_metrics,
    history.experiment_run_comparison,
    serving.validate_trip_requests,
    booking_streams.stream_trip_upserts,
    booking_streams.stream_user_spend,
    request_streams.stream_validate_requests,
]

# Scale size thresholds down to the test data and simulate tables too large to broadcast.
LOW_THRESHOLD_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


def make_skewed_tables():
    """Generate rows with a third on one trip/request/sample ID and another third on one user."""
    tables = defaultdict(list)
    for i in range(N_ROWS):
        skewed_id = i if i % 3 else 0
        user_code = 0 if i % 3 == 1 else i
        date = f"1/1/{2021 + i % 2}"
        tables["users"].append((i, "a", "b", "none", 30))
        tables["flights"].append(
            bookings.make_flight_leg(
                i, skewed_id, user_code=user_code, price=i, flight_date=date
            )
        )
        tables["hotels"].append((skewed_id, user_code, "Inn", "b", 1, i, i, date))
        tables["trip_requests"].append((skewed_id, bookings.NEW_YEAR, None))
        tables["holdout_predictions"].append(
            (skewed_id, "run", "model", "economic", "premium")
        )
        tables["tracking_entries"].append(
            (i, skewed_id, "tag", "model_type", "the same", None, bookings.NEW_YEAR)
        )
    return tables


def run_with_event_log(folder):
    joins.HOT_KEY_ROWS = 1500
    (folder / "events").mkdir()
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.config(
        map=LOCAL_SETTINGS | LOW_THRESHOLD_SETTINGS | settings
    )
    with builder.master("local[*]").getOrCreate() as spark:
        data_dir = bookings.write_input_tables(
            folder / "tables", **make_skewed_tables()
        )
        for job in JOBS:
            spark.sparkContext.setLocalProperty("tested.job", job.__name__)
            job(spark, data_dir).write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    """Return per-task shuffle read counts by job and stage. Event logging needs its own session."""
    folder = tmp_path_factory.mktemp("skewed")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_with_event_log, folder).result()

    job_by_stage = {}
    read_counts = defaultdict(lambda: defaultdict(list))
    (event_log,) = (folder / "events").glob("local-*")
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            job_by_stage |= dict.fromkeys(
                event["Stage IDs"], event["Properties"]["tested.job"]
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            stage = event["Stage ID"]
            metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            read_counts[job_by_stage[stage]][stage].append(
                metrics["Total Records Read"]
            )
    return read_counts


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_large_shuffles_are_balanced_across_tasks(rows_read, job):
    large_stages = [
        counts
        for counts in rows_read[job.__name__].values()
        if sum(counts) > N_ROWS / 10
    ]
    assert max(max(counts) / sum(counts) for counts in large_stages) < 0.15
