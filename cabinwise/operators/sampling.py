"""Exact stratified splits and folds, without sorting or shuffling the full dataset.

Each row gets a pseudorandom key by hashing its id. Each class is split at the target ranks of
those keys, so only a few threshold keys need to be computed. The result depends only on the ids,
not on row order or partitioning, and is deterministic across task retries.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    posexplode,
    when,
    xxhash64,
)

from cabinwise.domain import SEED

N_FOLDS = 5
HOLDOUT_FRACTION = 0.2

# The k-th of n uniform keys lies within SEARCH_MARGIN * sqrt(n) ranks of its expected position,
# with failure probability at most 2 * exp(-2 * 5^2) (the Dvoretzky-Kiefer-Wolfowitz inequality).
SEARCH_MARGIN = 5

ClassSizes = Mapping[Hashable, int]


def random_key(salt: str, *id_cols: Column | str) -> Column:
    """Return a deterministic pseudorandom 64-bit key, collision-free for a single id column."""
    return xxhash64(lit(SEED), lit(salt), *id_cols)


def class_sizes(df: DataFrame, label_col: str) -> dict[Hashable, int]:
    return dict(df.groupBy(label_col).count().collect())


def held_out_count(class_size: int) -> int:
    return round(class_size * HOLDOUT_FRACTION)


def _expected_key(rank: float, size: int) -> Column:
    value = int(rank / size * 2**64) - 2**63
    return lit(min(max(value, -(2**63)), 2**63 - 1)).cast("bigint")


def _assign_split(
    df: DataFrame,
    label_col: str,
    key: Column,
    split_sizes: Mapping[Hashable, Sequence[int]],
) -> Column:
    """Return each row's split index, given the split sizes for each class.

    Only keys near a split boundary are shuffled and sorted; keys below that range are just counted.
    """
    boundaries = [
        (label, rank, sum(sizes))
        for label, sizes in split_sizes.items()
        for rank in accumulate(sizes)
        if rank < sum(sizes)
    ]
    if not boundaries:
        return lit(0)

    def candidate_key(label: Hashable, rank: int, size: int) -> Column:
        margin = SEARCH_MARGIN * math.sqrt(size) + 1
        low = _expected_key(rank - margin, size)
        high = _expected_key(rank + margin, size)
        return when(
            (col(label_col) == label) & (col("key") <= high), greatest("key", low)
        )

    candidates = posexplode(
        array(*(candidate_key(*boundary) for boundary in boundaries))
    )
    running_count = F.sum("count").over(Window.partitionBy("cut_no").orderBy("key"))
    thresholds = dict(
        df.select(label_col, key.alias("key"))
        .select(candidates.alias("cut_no", "key"))
        .dropna()
        .groupBy("cut_no", "key")
        .count()
        .withColumn("reached", running_count)
        .filter(
            col("reached") > get(lit([rank for _, rank, _ in boundaries]), "cut_no")
        )
        .groupBy("cut_no")
        .agg(F.min("key"))
        .collect()
    )
    return sum(
        ((col(label_col) == label) & (key >= thresholds[cut_no])).cast("int")
        for cut_no, (label, _, _) in enumerate(boundaries)
    )


def with_held_out(
    df: DataFrame, label_col: str, id_col: str, sizes: ClassSizes
) -> DataFrame:
    """Flag a random 20% of each class, rounded to the nearest row, as `held_out`."""
    split_sizes = {
        label: (held_out_count(n), n - held_out_count(n)) for label, n in sizes.items()
    }
    split_no = _assign_split(df, label_col, random_key("split", id_col), split_sizes)
    return df.withColumn("held_out", split_no == 0)


def stratified_sample(
    df: DataFrame, label_col: str, id_col: str, sizes: ClassSizes, n_samples: ClassSizes
) -> DataFrame:
    """Randomly sample exactly `n_samples[label]` rows from each class."""
    split_sizes = {
        label: (n_samples[label], n - n_samples[label]) for label, n in sizes.items()
    }
    return df.filter(
        _assign_split(df, label_col, random_key("sample", id_col), split_sizes) == 0
    )


def fold_sizes(sizes: ClassSizes) -> dict[Hashable, list[int]]:
    """Return each class's row count per fold, assigning remainders round-robin across classes."""
    split_sizes, offset = {}, 0
    for label, size in sorted(sizes.items()):
        base, remainder = divmod(size, N_FOLDS)
        split_sizes[label] = [
            base + ((i - offset) % N_FOLDS < remainder) for i in range(N_FOLDS)
        ]
        offset += remainder
    return split_sizes


def with_folds(
    df: DataFrame, label_col: str, id_col: str, sizes: ClassSizes
) -> DataFrame:
    """Add a random `fold_no`; folds differ by at most one row, within each class and overall."""
    fold_no = _assign_split(
        df, label_col, random_key("fold", id_col), fold_sizes(sizes)
    )
    return df.withColumn("fold_no", fold_no)
