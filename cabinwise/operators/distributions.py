"""Histograms, density curves and trend lines for plotting data of any size.

Samples are in long format: group keys and a single `value` column.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
)

from cabinwise.functions.probability import zero_if_negligible
from cabinwise.operators.joins import broadcast_if_small, fill_missing_groups
from cabinwise.operators.ordering import SortedSlices
from cabinwise.operators.quantiles import summarize

# Beyond this many bandwidths a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39

# Binning at this resolution changes the density by well under 0.1% of its peak.
CELLS_PER_BANDWIDTH = 128


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def compute_histograms(
    samples: DataFrame, keys: Sequence[str], n_bins: int, weight: Column | int = 1
) -> DataFrame:
    """Return the count `n` per equal-width bin over each group's value range.

    The last bin includes the maximum. Each row contributes `weight` to its bin, so the input can
    be a frequency table.
    """
    samples = samples.filter(col("value").isNotNull())
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    low = F.min("value") - padding
    high = F.max("value") + padding
    ranges = broadcast_if_small(
        samples.groupBy(*keys).agg(
            low.alias("low"), ((high - low) / n_bins).alias("width")
        )
    )
    bin_no = least(
        floor(try_divide(col("value") - col("low"), "width")), lit(n_bins - 1)
    )
    counts = (
        samples.join(ranges, list(keys))
        .groupBy(*keys, bin_no.cast("int").alias("bin_no"))
        .agg(F.sum(lit(weight)).alias("n"))
    )
    bin_low = col("low") + col("bin_no") * col("width")
    all_bins = ranges.withColumn("bin_no", _explode_range(n_bins)).select(
        *keys,
        "bin_no",
        bin_low.alias("bin_low"),
        (bin_low + col("width")).alias("bin_high"),
    )
    return fill_missing_groups(all_bins, counts, ["n"])


def _compute_kde_params(
    summaries: DataFrame, n_points: int, margin: float
) -> DataFrame:
    """Compute the grid and Scott's bandwidth for each group with at least two distinct values."""
    value_range = col("max_value") - col("min_value")
    kde_params = {
        "start": col("min_value") - margin * value_range,
        "span": (1 + 2 * margin) * value_range,
        "bandwidth": col("std_dev") * F.pow("n_values", -0.2),
        "last_point": lit(n_points - 1),
    }
    return broadcast_if_small(summaries.filter(value_range > 0).withColumns(kde_params))


def _sum_kernels(
    counts: DataFrame, kde_params: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the density at each grid point from the kernels in range, weighted by `n`."""
    last_point = col("last_point")
    bandwidth = col("bandwidth")
    x = col("start") + col("point_no") * col("span") / last_point

    def get_grid_index(n_bandwidths: int) -> Column:
        offset = col("value") + n_bandwidths * bandwidth - col("start")
        position = rint(offset / col("span") * last_point)
        return least(greatest(position, lit(0.0)), last_point).cast("int")

    z = (x - col("value")) / bandwidth
    kernel_sums = (
        counts.select(*keys, "value", "n")
        .join(kde_params, list(keys))
        .withColumn(
            "point_no",
            explode(
                sequence(get_grid_index(-KERNEL_CUTOFF), get_grid_index(KERNEL_CUTOFF))
            ),
        )
        .groupBy(*keys, "point_no")
        .agg(F.sum(col("n") * exp(-z * z / 2)).alias("mass"))
    )
    grid = kde_params.withColumn("point_no", explode(sequence(lit(0), last_point)))
    density = col("mass") / (col("n_values") * bandwidth * math.sqrt(2 * math.pi))
    return (
        fill_missing_groups(grid, kernel_sums, ["mass"])
        .withColumns({"x": x, "density": density})
        .drop("start", "span", "bandwidth", "last_point", "mass")
    )


def compute_kde(frequencies: SortedSlices, n_points: int, margin: float) -> DataFrame:
    """Return each group's exact Gaussian kernel density estimate and summary statistics.

    The density is evaluated at `n_points` evenly spaced points over the group's value range,
    extended at both ends by `margin` times that range.
    """
    kde_params = _compute_kde_params(summarize(frequencies), n_points, margin)
    curves = _sum_kernels(frequencies.rows, kde_params, frequencies.keys)
    return curves.withColumn("density", zero_if_negligible(col("density")))


def compute_binned_kde(
    counts: DataFrame, keys: Sequence[str], n_points: int, margin: float
) -> DataFrame:
    """Approximate `compute_kde` for high-cardinality data, given each value's count `n`.

    Nearby values are first binned and replaced by their weighted mean, so the number of kernels
    depends on the bandwidth rather than the number of distinct values.
    """
    n, value = col("n"), col("value")
    mean = F.sum(n * value) / F.sum(n)
    means = broadcast_if_small(counts.groupBy(*keys).agg(mean.alias("mean")))
    variance = try_divide(F.sum(n * (value - col("mean")) ** 2), F.sum(n) - 1)
    summaries = (
        counts.join(means, list(keys))
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            sqrt(variance).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    kde_params = _compute_kde_params(summaries, n_points, margin)
    bin_no = floor((value - col("start")) / col("bandwidth") * CELLS_PER_BANDWIDTH)
    binned_counts = (
        counts.join(kde_params, list(keys))
        .groupBy(*keys, bin_no)
        .agg(mean.alias("value"), F.sum(n).alias("n"))
    )
    return _sum_kernels(binned_counts, kde_params, keys)


def fit_trend_line(df: DataFrame, x: str, y: str, n_points: int) -> DataFrame:
    """Fit a least-squares line of `y` on `x` and evaluate it over the range of `x`.

    The result is empty if `x` is constant.
    """
    regression = (
        df.dropna(subset=[x, y])
        .agg(
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            F.count("*").alias("n"),
            F.min(x).cast("double").alias("low"),
            F.max(x).cast("double").alias("high"),
        )
        .filter(col("low") < col("high"))
    )
    grid_x = col("low") + col("point_no") * (col("high") - col("low")) / (n_points - 1)
    fitted = col("intercept") + col("slope") * grid_x
    return regression.withColumn("point_no", _explode_range(n_points)).select(
        "point_no", grid_x.alias("x"), fitted.alias("fitted"), "slope", "intercept", "n"
    )


def count_by_grid_cell(
    df: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    cell_size: float,
    count_col: str,
) -> DataFrame:
    """Count rows per non-empty square grid cell (`<axis>_cell`) for a binned scatter plot."""
    cells = [floor(col(axis) / cell_size).alias(f"{axis}_cell") for axis in axes]
    for name in (*keys, *axes):
        df = df.filter(col(name).isNotNull())
    return df.groupBy(*keys, *cells).agg(F.count("*").alias(count_col))
