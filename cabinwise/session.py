"""Spark session builders and the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# RocksDB keeps streaming state off-heap. Streaming jobs apply these to any session they are given.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Remove shuffle files when a query finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Adaptive query execution (AQE) splits partitions skewed by a hot join key, such as a shared
# booking account, and chooses broadcast joins from runtime size statistics.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Iterative jobs repeat the same plan over balanced partitions. AQE and detailed plan descriptions
# would often take longer than the iteration itself.
ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cabinwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def build_iteration_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a session from `spark`'s configuration, tuned for many short iterations.

    The overrides are local to the new session, so concurrent jobs are unaffected.
    """
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    partition_settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    for key, value in (
        spark.conf.getAll | ITERATION_SETTINGS | partition_settings
    ).items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
