"""Streaming Parquet sinks that write each micro-batch exactly once.

After a restart, Spark replays the last batch with the same batch ID. Writes are idempotent: a
table skips any batch it has already committed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabinwise.session import STATE_STORE_SETTINGS, defaulting
from cabinwise.sources import files
from cabinwise.sources.tables import COMMIT_MARKER, is_committed, write_once

BatchWriter = Callable[[DataFrame, int], None]


def drain_replayed_batch(rows: DataFrame) -> None:
    """Write a replayed batch to the no-op sink so that the state store still advances."""
    rows.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class AppendTable:
    """Append-only table with one directory per batch, readable by any Parquet reader."""

    folder: str

    def append(self, rows: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/batch={batch_id:012d}"
        if is_committed(rows.sparkSession, path):
            drain_replayed_batch(rows)
        else:
            write_once(rows, path)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        markers = files.glob_paths(spark, f"{self.folder}/batch=*/{COMMIT_MARKER}")
        return spark.read.schema(schema).parquet(
            *(path.rpartition("/")[0] for path in markers)
        )


@contextmanager
def running_stream(
    rows: DataFrame, store: BatchWriter, folder: str, every: str | None
) -> Iterator[StreamingQuery]:
    """Run an update-mode query that passes each batch to `store` and checkpoints under `folder`.

    State is kept off-heap in RocksDB unless the session configures its own state store.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode("update").foreachBatch(store).trigger(**trigger)
    )
    with defaulting(rows.sparkSession, STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", f"{folder}/_progress").start()
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    rows: DataFrame, store: BatchWriter, folder: str, every: str | None
) -> None:
    """Run `running_stream` to termination. Without `every`, process the available data and stop."""
    with running_stream(rows, store, folder, every) as query:
        query.awaitTermination()


def append_to_tables(
    folder: str, **transforms: Callable[[DataFrame], DataFrame]
) -> BatchWriter:
    """Return a writer that caches a batch and appends each transform's output to its table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for name, transform in transforms.items():
                AppendTable(f"{folder}/{name}").append(transform(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    return write_batch
