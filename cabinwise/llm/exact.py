"""Exact deduplication by three-stage aggregation, so no single task processes a whole group.

Texts are compared after collapsing each run of whitespace to one space, with null treated as empty.
Every stage groups by both content and digest, so hash collisions never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from cabinwise.llm.groups import (
    select_one_per_key,
    explode_salts,
    with_salt,
    salt_bitmask,
)
from cabinwise.llm.text import collapse_whitespace
from cabinwise.workspace import materialize_as_parquet

# Per text, the final stage reads at most this many rows, and each middle-stage group reads from
# 1 / MERGE_SALTS of the input partitions.
MERGE_SALTS = 1024

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def _hash_contents(docs: DataFrame, digest: Digest) -> DataFrame:
    contents = docs.select("doc_id", collapse_whitespace("text").alias("content"))
    return with_salt(contents.withColumn("digest", digest(col("content"))), "doc_id")


def _distinct_texts(contents: DataFrame) -> DataFrame:
    """Materialize one row per distinct text, retaining `content` only for digest collisions.

    All rows in a partition share a merge salt, so the first aggregation's partial phase emits one
    row per text and partition. Its final phase merges each salted group, and the second aggregation
    combines the results across salts.
    """
    salted_groups = (
        contents.withColumn("merge_salt", spark_partition_id() % MERGE_SALTS)
        .groupBy("digest", "merge_salt", "content")
        .agg(
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
            salt_bitmask(),
        )
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            bit_or("salts").alias("salts"),
        )
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return materialize_as_parquet(
        groups.withColumn("content", when(has_collision, col("content")))
    )


def find_exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Map each (`doc_id`, `text`) row to `doc_id`, `keep_id`, `group_size`, `kept` and `digest`.

    `keep_id` is the smallest id among equal texts, and is null only if all their ids are null.
    Duplicate rows are counted and reported individually. Every row whose id equals `keep_id` is
    marked as kept.
    """
    contents = _hash_contents(docs, digest)
    texts = explode_salts(_distinct_texts(contents))
    # A digest with no collisions identifies its text, so the content needn't be shuffled again.
    collision_free = texts.filter(col("content").isNull()).drop("content")
    collisions = texts.filter(col("content").isNotNull())
    members = contents.join(collision_free, ["digest", "salt"])
    if not collisions.isEmpty():
        members = members.unionByName(
            contents.join(collisions, ["digest", "salt", "content"])
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one unchanged row per text, choosing the smallest `doc_id` (nulls last)."""
    texts = _distinct_texts(_hash_contents(docs, sha256))
    keys_to_keep = texts.select(struct(col("keep_id").alias("doc_id"), "digest"))
    key = struct("doc_id", sha256(collapse_whitespace("text")).alias("digest"))
    return select_one_per_key(docs, key, keys_to_keep)
