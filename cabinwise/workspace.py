"""Working storage shared by all executors, so that results survive executor loss."""

import gc
import io
import logging
import operator
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any, TypeVar

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabinwise.sources import files

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
RESULTS_DIR_KEY = "spark.cabinwise.results.dir"
MAX_CONCURRENT_ACTIONS = 8

# Parquet options for a few large rows: check page size from the first row, no dictionary encoding.
PACKED_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A single-machine session that names none gets a temporary one. A cluster must name it,
    because a folder on one of its machines is invisible to the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if configured_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cabinwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory for intermediate results that is deleted when the application exits."""
    scratch_dir = make_unique_path(spark, prefix)
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def _get_results_dir(spark: SparkSession) -> str:
    """Return the default results directory, which is never cleaned up."""
    return spark.conf.get(RESULTS_DIR_KEY, None) or f"{get_shared_dir(spark)}/results"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the results directory."""
    output_path = out_dir or f"{_get_results_dir(spark)}/output-{uuid.uuid4().hex}"
    log.info("Writing to %s", output_path)
    return output_path


def resolve_models_dir(spark: SparkSession, models_dir: str | None) -> str:
    """Return `models_dir` if given, otherwise a default that is stable across runs."""
    return models_dir or f"{_get_results_dir(spark)}/models"


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python tasks can import it."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc not in _contexts_with_package:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                _add_sources(archive, resources.files(__package__), __package__)
            path = f"{make_unique_path(spark, __package__)}.zip"
            sc.addPyFile(files.write_bytes(spark, path, buffer.getvalue()))
            _contexts_with_package.add(sc)


@cache
def settle_worker() -> None:
    """Exclude this worker's imported objects from garbage collection. Call from within a task.

    Spark runs a full collection after every task, which takes longer than a short task itself.
    """
    gc.collect()
    gc.freeze()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving partitioning."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later scans benefit from column pruning."""
    scratch_dir = create_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(scratch_dir, mode="append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


class RollingTable:
    """State of an iterative job, written to storage for fault tolerance and cached for speed.

    Each version gets a new directory, which is deleted once the next version is written. `prepare`
    is applied to each version on read, so static data doesn't have to be rewritten.
    """

    def __init__(
        self, spark: SparkSession, prepare: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._spark, self._prepare = spark, prepare
        self._current: tuple[RDD, str] | None = None
        self._cached: RDD | None = None

    def __enter__(self) -> "RollingTable":
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def replace(self, rows: DataFrame) -> RDD:
        state_dir = make_unique_path(self._spark, "state")
        rows.write.options(**PACKED_PARQUET_OPTIONS).parquet(state_dir)
        self._release()
        state_rdd = self._prepare(
            self._spark.read.schema(rows.schema).parquet(state_dir)
        ).rdd
        self._current = state_rdd, state_dir
        return state_rdd

    @contextmanager
    def cached(self, rdd: RDD) -> Iterator[None]:
        """Cache an intermediate RDD between versions, and unpersist the previous one on exit.

        The cache is not compressed, because it is read many times.
        """
        rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield
        finally:
            self._keep(rdd)

    def _keep(self, rdd: RDD | None) -> None:
        if self._cached is not None:
            self._cached.unpersist()
        self._cached = rdd

    def _release(self) -> None:
        self._keep(None)
        if self._current is not None:
            (state_rdd, state_dir), self._current = self._current, None
            state_rdd.cleanShuffleDependencies()
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, state_dir)
            fs.delete(hadoop_path, True)


def partition_count(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for small, compute-heavy materialized data."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if partition_count(df) >= num_cores else df.repartition(num_cores)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently so that stragglers don't idle the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument callables with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, operator.call, actions)
