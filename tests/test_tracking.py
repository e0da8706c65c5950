"""Tests for experiment tracking with concurrent writers."""

from cabinwise.learning import tracking
from cabinwise.sources.tables import read_table
from cabinwise.workspace import map_concurrently


def test_concurrently_logged_runs_are_all_persisted(spark, tmp_path):
    def log_run(run_id):
        tracking.log_run(spark, str(tmp_path), run_id, {}, {"accuracy": 0.5}, {})

    map_concurrently(spark, log_run, range(24))
    entries = read_table(spark, str(tmp_path), "tracking_entries").collect()
    assert sorted(entry.run_id for entry in entries) == list(range(24))
