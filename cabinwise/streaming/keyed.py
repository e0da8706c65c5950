"""Merge-on-read Parquet tables with one row per key, upserted by streaming micro-batches.

    parts/<name>/          a delta with one batch's changed keys, or a snapshot of all keys
    _versions/<n>.json     manifest, written last: schema, merge rule and parts after n batches

Readers merge the parts listed in the latest version. Compacting into snapshots keeps reads cheap,
and is infrequent enough that write volume stays proportional to input volume.
"""

import uuid
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, min_by, struct
from pyspark.sql.types import StructType

from cabinwise.operators.ordering import get_top_n_per_group
from cabinwise.sources import files
from cabinwise.streaming.sinks import drain_replayed_batch

# Compact once there are at least this many deltas and their total size reaches the last snapshot's.
MIN_CHANGES_PER_SNAPSHOT = 10

# A version stays readable until this many newer versions have been committed.
RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class MergeRule:
    """Rule for merging rows that share a key.

    If `lowest` is unset, keep the row from the latest batch; keys must be unique within a batch.
    Otherwise, keep the row with the minimum value in that column and sum the `summed` columns.
    """

    keys: Sequence[str]
    lowest: str | None = None
    summed: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        if self.lowest is None:
            return get_top_n_per_group(rows, self.keys, [desc("_batch")])
        min_row = min_by(
            struct(*rows.drop(*self.keys, *self.summed).columns), self.lowest
        )
        sum_exprs = (F.sum(name).alias(name) for name in self.summed)
        merged_df = rows.groupBy(*self.keys).agg(min_row.alias("_winner"), *sum_exprs)
        return merged_df.select(*self.keys, "_winner.*", *self.summed)


def _list_version_paths(spark: SparkSession, folder: str) -> list[str]:
    return files.glob_paths(spark, f"{folder}/_versions/*.json")


def _read_latest_version(spark: SparkSession, folder: str) -> dict:
    if not (paths := _list_version_paths(spark, folder)):
        raise FileNotFoundError(f"{folder} holds no keyed table.")
    return files.read_json(spark, paths[-1])


def _read_merged_version(spark: SparkSession, folder: str, version: dict) -> DataFrame:
    part_schema = StructType.fromJson(version["schema"]).add("_batch", "long")
    df = spark.read.schema(part_schema).parquet(
        *(f"{folder}/{part}" for part in version["parts"])
    )
    return MergeRule(**version["rule"]).apply(df) if len(version["parts"]) > 1 else df


def read_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed version, one row per key. Safe while the stream is running."""
    version = _read_latest_version(spark, folder)
    return _read_merged_version(spark, folder, version).select(
        StructType.fromJson(version["schema"]).names
    )


def list_expired_parts(spark: SparkSession, folder: str) -> list[str]:
    """List parts that no retained version references. Stop the stream before deleting them."""
    retained_paths = _list_version_paths(spark, folder)[-RETAINED_VERSIONS:]
    referenced_parts = tuple(
        {
            part
            for path in retained_paths
            for part in files.read_json(spark, path)["parts"]
        }
    )
    part_paths = files.glob_paths(spark, f"{folder}/parts/*")
    return [path for path in part_paths if not path.endswith(referenced_parts)]


class KeyedTable:
    """Writer for a keyed table. Only one writer per table is supported.

    Versions and parts written by this instance are deleted as they expire. Files from earlier runs
    are left in place; use `list_expired_parts` to find their expired parts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, rule: MergeRule
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._own_names: set[str] = set()
        self._retained: deque[set[str]] = deque(maxlen=RETAINED_VERSIONS)
        if not _list_version_paths(spark, folder):
            metadata = {"schema": schema.jsonValue(), "rule": asdict(rule)}
            self._commit(metadata | {"n_batches": 0, "parts": []})
        self._version = _read_latest_version(spark, folder)

    def read(self) -> DataFrame:
        return read_keyed_table(self._spark, self._folder)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id < self._version["n_batches"]:
            drain_replayed_batch(rows)
            return
        changes_df = self._rule.apply(rows) if self._rule.lowest else rows
        part = self._write_part(
            changes_df.withColumn("_batch", lit(batch_id).cast("long"))
        )
        parts = [*self._version["parts"], part]
        version = self._version | {"n_batches": batch_id + 1, "parts": parts}
        if self._needs_snapshot(parts):
            version["parts"] = [
                self._write_part(
                    _read_merged_version(self._spark, self._folder, version)
                )
            ]
        self._commit(version)

    def _needs_snapshot(self, parts: Sequence[str]) -> bool:
        if len(parts) <= MIN_CHANGES_PER_SNAPSHOT:
            return False
        sizes = [
            files.get_total_bytes(self._spark, [f"{self._folder}/{part}"])
            for part in parts
        ]
        return sum(sizes[1:]) >= sizes[0]

    def _write_part(self, rows: DataFrame) -> str:
        name = f"parts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder}/{name}")
        self._own_names.add(name)
        return name

    def _commit(self, version: dict) -> None:
        name = f"_versions/{version['n_batches']:012d}.json"
        files.write_json(self._spark, f"{self._folder}/{name}", version)
        self._version = version
        self._own_names.add(name)
        self._retained.append({name, *version["parts"]})
        for expired_name in self._own_names.difference(*self._retained):
            fs, hadoop_path = files.resolve_hadoop_path(
                self._spark, f"{self._folder}/{expired_name}"
            )
            fs.delete(hadoop_path, True)
            self._own_names.remove(expired_name)
