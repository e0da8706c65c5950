"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted lexicographically."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    resolved_paths = (resolve_hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def get_file_stats(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of every file at or under `path`, keyed by URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    file_iterator = fs.listFiles(hadoop_path, True)
    stats = {}
    while file_iterator.hasNext():
        status = file_iterator.next()
        stats[status.getPath().toString()] = [
            status.getLen(),
            status.getModificationTime(),
        ]
    return stats


def publish(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename `source_path` to `path`, failing if the destination already exists."""
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    if not fs.rename(resolve_hadoop_path(spark, source_path)[1], target):
        raise OSError(f"Could not rename {source_path} to {path}.")


def make_temp_path(path: str, prefix: str = "draft") -> str:
    """Return a unique sibling of `path`, with a leading underscore so Spark's readers skip it."""
    parent_dir, _, _ = path.rpartition("/")
    return f"{parent_dir}/_{prefix}-{uuid.uuid4().hex}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new file atomically and return its fully qualified URI."""
    temp_path = make_temp_path(path)
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, temp_path, path)
    return fs.makeQualified(resolve_hadoop_path(spark, path)[1]).toString()


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    write_bytes(spark, path, json.dumps(content, indent=indent).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
