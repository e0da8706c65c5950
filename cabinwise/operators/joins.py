"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

BROADCAST_ROWS = 50_000
BROADCAST_THRESHOLD_BYTES = 32 << 20
HOT_KEY_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate `rows` and add a broadcast hint if it is within the row and byte limits.

    Adaptive query execution would only choose a broadcast after starting to shuffle the large
    side. A DataFrame over either limit is returned unchanged for a shuffle join.
    """
    head = rows.limit(BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > BROADCAST_ROWS or head.nbytes > BROADCAST_THRESHOLD_BYTES:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def salt_hot_keys(
    lookup_df: DataFrame, skewed_df: DataFrame, key: str, row_id: Column, share: int
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides so each (key, salt) pair has about `share` rows of `skewed_df`.

    For a hot key, rows in `skewed_df` are salted by a hash of `row_id`, and rows in `lookup_df`
    are replicated once per salt. Salts start at 1 for hot keys; all other keys get 0.
    """
    n_salts = ceil(count(key) / share).alias("_ways")
    hot_keys = broadcast_if_small(
        skewed_df.groupBy(key).agg(n_salts).filter(col("_ways") > 1)
    )
    all_salts = explode(coalesce(sequence(lit(1), "_ways"), array(lit(0))))
    row_salt = coalesce(pmod(xxhash64(row_id), "_ways") + 1, lit(0))
    return (
        lookup_df.join(hot_keys, key, "left")
        .withColumn("_salt", all_salts)
        .drop("_ways"),
        skewed_df.join(hot_keys, key, "left")
        .withColumn("_salt", row_salt)
        .drop("_ways"),
    )


def left_join_one(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to a lookup table with at most one row per key, salting hot keys by row hash."""
    lookup_df, rows = salt_hot_keys(
        lookup_df, rows, key, struct(*rows.columns), HOT_KEY_ROWS
    )
    return rows.join(lookup_df, [key, "_salt"], "left").drop("_salt")


def left_join_many(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join, preserving duplicate child rows.

    Spark only splits skewed partitions on the left side of a left join, so the right is salted.
    Duplicates differ only by position, so `children` must be materialized with a deterministic
    read order.
    """
    row_id = monotonically_increasing_id()
    parents, children = salt_hot_keys(
        parents, children.withColumn("_child", row_id), key, col("_child"), HOT_KEY_ROWS
    )
    return (
        parents.join(children, [key, "_salt"], "left")
        .filter(col("_child").isNotNull() | (col("_salt") == 0))
        .drop("_salt", "_child")
    )


def fill_missing_groups(
    groups: DataFrame, aggregates: DataFrame, zero_cols: Sequence[str]
) -> DataFrame:
    """Return one row per expected group; missing groups get 0 in `zero_cols` and null elsewhere."""
    join_keys = [name for name in groups.columns if name in aggregates.columns]
    return groups.join(aggregates, join_keys, "left").fillna(0, list(zero_cols))
