"""Salted joins that attach group aggregates to rows when keys are heavily skewed.

Each row is assigned a salt. A group's aggregate records which salts occur in the group and is
replicated once for each, so joining back on key and salt spreads a hot key over many tasks, which
adaptive execution may split further. A single-row group needs one copy, and nothing is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cabinwise.operators.ordering import get_top_n_per_group

N_SALTS = 64


def with_salt(df: DataFrame, *hash_cols: Column | str) -> DataFrame:
    """Add a `salt` column by hashing `hash_cols`, so it is deterministic across task retries."""
    return df.withColumn("salt", pmod(xxhash64(*hash_cols), lit(N_SALTS)).cast("int"))


def salt_bitmask() -> Column:
    """Return the `salts` aggregate, a bitmask of the salts present in a group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per `salt` in its `salts` bitmask."""
    all_salts = sequence(lit(0), lit(N_SALTS - 1))
    present_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    return groups.withColumn("salt", explode(present_salts)).drop("salts")


def with_group_aggregates(
    salted_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compute `aggregates` for each non-null `key` and join them back to the salted rows."""
    groups = salted_df.groupBy(key).agg(salt_bitmask(), *aggregates)
    return salted_df.join(explode_salts(groups), [key, "salt"])


def select_one_per_key(
    df: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Select one row of `df` for each `key` value in the single-column `keys_to_keep`.

    A struct key may contain nulls. Ties within a key are broken by a hash of all columns.
    """
    keyed = df.select(struct("*").alias("row"), key.alias("key"))
    deduplicated = get_top_n_per_group(
        keyed, ["key"], [xxhash64(col("row").cast("string"))]
    )
    return deduplicated.join(keys_to_keep.toDF("key"), "key", "left_semi").select(
        "row.*"
    )
