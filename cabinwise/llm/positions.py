"""Compute global positions from partition-local offsets without shuffling the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col


def with_positions(df: DataFrame, size: Column | str) -> DataFrame:
    """Add a `position` column: `local_offset` plus the total `size` of every preceding `part`.

    Only one total per partition is aggregated and broadcast. `df` is read twice, so it must be
    materialized.
    """
    totals = df.groupBy("part").agg(F.sum(size).alias("total"))
    prefix_sum = F.sum("total").over(Window.orderBy("part")) - col("total")
    partition_offsets = broadcast(totals.select("part", prefix_sum.alias("opening")))
    position = col("opening") + col("local_offset")
    positioned = df.join(partition_offsets, "part").withColumn("position", position)
    return positioned.drop("part", "opening", "local_offset")
