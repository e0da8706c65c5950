"""Size-bounded sampling for fitting models and dictionaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cabinwise.operators.joins import broadcast_if_small

# Each step includes about 2% more rows than the previous one, regardless of table size.
STEPS_PER_DOUBLING = 32


def bounded_sample(
    df: DataFrame,
    sample_key: Column,
    size: Column,
    budget: int,
    stratum: Column | None = None,
) -> DataFrame:
    """Sample the rows with the lowest `sample_key` hashes, up to a total `size` of `budget`.

    The budget applies separately to each `stratum`. A table that fits the budget is returned in
    full, and any single row larger than the budget is excluded. Only a histogram of the hashes is
    shuffled.
    """
    sample_hash = shiftrightunsigned(xxhash64(sample_key), 1) + 1.0
    step = floor(log2(sample_hash) * STEPS_PER_DOUBLING)
    candidates = df.filter(size <= budget).select(
        struct("*").alias("row"),
        (lit(0) if stratum is None else stratum).alias("stratum"),
        step.alias("step"),
        size.alias("size"),
    )
    cutoffs = (
        candidates.groupBy("stratum", "step")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "so_far", F.sum("size").over(Window.partitionBy("stratum").orderBy("step"))
        )
        .filter(col("so_far") <= budget)
        .groupBy("stratum")
        .agg(F.max("step").alias("last_step"))
    )
    if stratum is None:
        cutoff = cutoffs.first()
        candidates = candidates.withColumn(
            "last_step", lit(cutoff.last_step if cutoff else -1)
        )
    else:
        candidates = candidates.join(broadcast_if_small(cutoffs), "stratum")
    return candidates.filter(col("step") <= col("last_step")).select("row.*")
