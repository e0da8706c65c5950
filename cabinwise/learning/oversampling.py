"""Synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, 2002)."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    zip_with,
)

from cabinwise.operators.neighbors import NeighborIndex
from cabinwise.operators.ordering import with_row_number
from cabinwise.operators.sampling import random_key
from cabinwise.workspace import checkpoint, run_concurrently

N_NEIGHBORS = 5

# Approximate search: halves the work, but a few percent of rows use a slightly farther neighbour.
SEARCH_REACH = 0.7


def _sample_base_points(
    points: DataFrame, class_sizes: Mapping[int, int], target: int
) -> DataFrame:
    """Sample point ids with replacement, one for each row a class needs to reach `target`."""
    class_samples = [
        points.sparkSession.range(target - size).select(
            lit(label).alias("label"),
            (pmod(random_key("base", lit(label), "id"), lit(size)) + 1).alias("place"),
            random_key("synthetic", lit(label), "id").alias("row_id"),
        )
        for label, size in class_sizes.items()
    ]
    numbered = with_row_number(points.select("id", "label"), ["label"], ["id"], "place")
    return (
        reduce(DataFrame.unionByName, class_samples)
        .join(numbered, ["label", "place"])
        .drop("place")
    )


def _synthesize(
    points: DataFrame, class_sizes: Mapping[int, int], target: int
) -> DataFrame:
    base_ids, index = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(_sample_base_points(points, class_sizes, target)),
        lambda: NeighborIndex.build(points, class_sizes, N_NEIGHBORS),
    )
    base_points = points.join(base_ids.select("id").hint("merge"), "id", "left_semi")
    neighbors = index.nearest(base_points, SEARCH_REACH)
    neighbor_idx = pmod(random_key("neighbor", "row_id"), array_size("neighbors")).cast(
        "int"
    )
    neighbor_features = points.select(
        col("id").alias("neighbor_code"), col("features").alias("far")
    )
    interpolated = zip_with(
        "features", "far", lambda base, neighbor: base + col("gap") * (neighbor - base)
    )
    return (
        base_ids.join(points.drop("label").hint("merge"), "id")
        .join(checkpoint(neighbors), "id", "left")
        .withColumn("neighbor_code", coalesce(get("neighbors", neighbor_idx), "id"))
        .withColumn(
            "gap", shiftrightunsigned(random_key("gap", "row_id"), 11) / 2.0**53
        )
        .join(neighbor_features, "neighbor_code")
        .select(
            "row_id",
            "label",
            interpolated.alias("features"),
            lit(True).alias("synthetic"),
            col("id").alias("base_code"),
            "neighbor_code",
            "gap",
        )
    )


def oversample(trips: DataFrame, class_sizes: Mapping[int, int]) -> DataFrame:
    """Return the trips plus synthetic rows that bring every class up to the majority class size.

    A synthetic row is interpolated a fraction `gap` of the way from a random trip (`base_code`) to
    one of its five nearest neighbours with the same label (`neighbor_code`). Every row has a unique
    `row_id`.
    """
    originals = trips.select(
        col("travel_code").alias("row_id"),
        "label",
        "features",
        lit(False).alias("synthetic"),
        col("travel_code").alias("base_code"),
        lit(None).cast("bigint").alias("neighbor_code"),
        lit(None).cast("double").alias("gap"),
    )
    target = max(class_sizes.values(), default=0)
    minority_sizes = {
        label: size for label, size in class_sizes.items() if size < target
    }
    if not minority_sizes:
        return originals
    minority = trips.filter(col("label").isin(*minority_sizes))
    points = minority.select(col("travel_code").alias("id"), "label", "features")
    return originals.unionByName(_synthesize(points, minority_sizes, target))
