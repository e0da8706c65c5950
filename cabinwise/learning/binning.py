"""Quantile binning, which defines the candidate splits for the tree learners."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, posexplode, when

from cabinwise.operators import arrays
from cabinwise.operators.quantiles import build_frequency_table

# Bin indices must fit in one byte.
MAX_BINS = 256

# Fractional position of an edge between adjacent values. The exact midpoint is often a valid value
# itself, such as a price in cents, whose bin would then depend on floating-point error.
EDGE_POSITION = 0.499999


@dataclass(frozen=True)
class Bins:
    """Bin edges for each feature."""

    edges: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, n_rows: int, max_bins: int) -> "Bins":
        """Fit bins to the exact quantiles of `features`, or one bin per value at low cardinality.

        Each value's weight is capped at one full bin, so a very frequent value cannot use up
        the other bins. Only each bin's minimum and maximum are collected to the driver.
        """
        if not 2 <= max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must be between 2 and {MAX_BINS}.")
        values_df = df.select(posexplode("features").alias("feature", "value"))
        weight = least("n", lit(n_rows // max_bins + 1))
        quantile = (col("running_weight") - weight / 2) / col("total_weight")
        per_value_bin = when(col("total_values") <= max_bins, col("running_values"))
        ranges_df = (
            build_frequency_table(values_df, ["feature"])
            .running_totals({"weight": weight, "values": lit(1)})
            .groupBy("feature", per_value_bin.otherwise(floor(quantile * max_bins)))
            .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        )
        return cls(
            [
                [
                    prev.high + EDGE_POSITION * (cur.low - prev.high)
                    for prev, cur in pairwise(bins)
                ]
                for _, bins in groupby(
                    sorted(ranges_df.collect()), attrgetter("feature")
                )
            ]
        )

    def columns(self, features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map a column of feature arrays to bin indices of shape (n_features, n_rows)."""
        values = arrays.to_numpy(features).T
        return np.array(list(map(np.searchsorted, self.edges, values)), np.uint8)

    def points(self, features: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Map a column of feature arrays to bin indices of shape (n_rows, n_features)."""
        return np.ascontiguousarray(self.columns(features).T)
