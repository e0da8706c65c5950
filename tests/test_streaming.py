"""Tests that streams match batch results across incremental input, restarts and batch replays."""

import random
from datetime import timedelta

import pytest
from cabinwise.session import STATE_STORE_SETTINGS
from cabinwise.sources import files
from cabinwise.sources.tables import create_literal_table, stream_table
from cabinwise.streaming import keyed, requests, sinks
from cabinwise.streaming.bookings import stream_booking_volume, stream_trip_upserts
from tests import bookings

STREAMED_TABLES = ("flights", "hotels", "export_lines", "trip_requests")


def test_model_bundle_is_reloaded_between_micro_batches(spark, tmp_path, monkeypatch):
    next_day = bookings.NEW_YEAR + timedelta(days=1)
    bookings.append_rows(
        tmp_path, "model_bundles", [bookings.make_bundle(1, bookings.NEW_YEAR)]
    )
    for request_id in (1, 2):
        bookings.append_rows(
            tmp_path, "trip_requests", [(request_id, next_day, bookings.make_payload())]
        )
    pending_bundles = [bookings.make_bundle(2, next_day)]

    def write_then_save_bundle(df, path, write_once=sinks.write_once):
        write_once(df, path)
        bookings.append_rows(tmp_path, "model_bundles", pending_bundles)
        pending_bundles.clear()

    monkeypatch.setattr("cabinwise.sources.tables.STREAMED_BYTES_PER_CORE", 1)
    monkeypatch.setattr(sinks, "write_once", write_then_save_bundle)
    responses = requests.stream_score_with_reload(spark, str(tmp_path)).collect()
    assert sorted(row.bundle_id for row in responses) == [1, 2]


def test_keyed_table_deletes_only_its_own_expired_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MIN_CHANGES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(keyed, "RETAINED_VERSIONS", 2)
    table_dir, expected = str(tmp_path), {}

    def upsert_batches(*batch_ids):
        schema = create_literal_table(spark, [], "key int, text string").schema
        table = keyed.KeyedTable(spark, table_dir, schema, keyed.MergeRule(["key"]))
        for batch_id in batch_ids:
            changes = {batch_id: "new", batch_id - 1: f"changed in {batch_id}"}
            snapshot_df = keyed.read_keyed_table(spark, table_dir)
            expected_snapshot = dict(expected)
            table.upsert(
                create_literal_table(spark, changes.items(), schema.toDDL()), batch_id
            )
            expected.update(changes)
            assert sorted(table.read().collect()) == sorted(expected.items())
            assert dict(snapshot_df.collect()) == expected_snapshot
        return {part.name for part in (tmp_path / "parts").iterdir()}

    first_run_parts = upsert_batches(0, 1)
    assert len(upsert_batches(*range(1, 9)) - first_run_parts) <= 4
    assert {
        path.rpartition("/")[2] for path in keyed.list_expired_parts(spark, table_dir)
    } == first_run_parts


def test_stream_uses_rocksdb_state_store_without_session_config(
    spark, awkward_dir, tmp_path
):
    def get_store_conf():
        return {spark.conf.get(name, None) for name in STATE_STORE_SETTINGS}

    assert get_store_conf() == {None}
    deduped_df = stream_table(spark, awkward_dir, "trip_requests").dropDuplicates(
        ["request_id"]
    )
    write_batch = sinks.AppendTable(str(tmp_path / "requests")).append
    with sinks.running_stream(
        deduped_df, write_batch, str(tmp_path), every=None
    ) as query:
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
    assert any(
        name.startswith("rocksdb") for name in state.customMetrics
    ) and get_store_conf() == {None}
