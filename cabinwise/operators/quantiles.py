"""Exact quartiles and related summary statistics for groups of any size.

Samples are in long format: group keys and a single `value` column. Spark's built-in `percentile`
collects a group's distinct values in one task; these operators keep them distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    first,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from cabinwise.operators.joins import broadcast_if_small
from cabinwise.operators.ordering import SortedSlices

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def unpivot_measures(
    df: DataFrame,
    measures: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "measure",
) -> DataFrame:
    """Unpivot numeric columns into `name` and `value` so they can be processed in one pass."""
    doubles_df = df.select(
        *id_cols, *(col(measure).cast("double") for measure in measures)
    )
    return doubles_df.unpivot(list(id_cols), list(measures), name, "value")


def build_frequency_table(samples: DataFrame, keys: Sequence[str]) -> SortedSlices:
    """Return each group's distinct non-null values and their count `n`, as sorted slices."""
    counts = (
        samples.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("n"))
    )
    return SortedSlices.of(counts, keys, ["value"])


def _quantile(fraction: float) -> Column:
    """Return the linearly interpolated value at zero-based position fraction * (n - 1)."""
    position = fraction * (col("total_n") - 1)
    lower = F.min(when(col("running_n") > floor(position), col("value")))
    upper = F.min(when(col("running_n") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def summarize(frequencies: SortedSlices) -> DataFrame:
    """Compute summary statistics per group from a frequency table.

    Includes count, sum, mean, sample standard deviation, min, max, quartiles and outlier fences.
    """
    mean = col("total_sum") / col("total_n")
    sum_of_squares = F.sum(col("n") * F.pow(col("value") - mean, 2))
    has_variance = (F.min("value") < F.max("value")).cast("double")
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return (
        frequencies.running_totals({"n": col("n"), "sum": col("n") * col("value")})
        .groupBy(*frequencies.keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.max("total_sum").alias("sum_value"),
            F.max(mean).alias("mean_value"),
            sqrt(try_divide(sum_of_squares * has_variance, F.sum("n") - 1)).alias(
                "std_dev"
            ),
            F.min("value").alias("min_value"),
            *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max("value").alias("max_value"),
        )
        .withColumns(
            {
                "lower_fence": col("q1") - fence_offset,
                "upper_fence": col("q3") + fence_offset,
            }
        )
    )


def describe(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the `summarize` statistics directly from raw samples."""
    return summarize(build_frequency_table(samples, keys))


def compute_box_plots(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the quartiles, fences, whiskers and outlier count of each group."""
    frequencies = build_frequency_table(samples, keys)
    stat_cols = ["n_values", *QUARTILES, "lower_fence", "upper_fence"]
    box_stats = broadcast_if_small(summarize(frequencies).select(*keys, *stat_cols))
    within_fences = col("value").between(col("lower_fence"), col("upper_fence"))
    return (
        frequencies.rows.join(box_stats, list(keys))
        .groupBy(*keys)
        .agg(
            *(first(stat).alias(stat) for stat in stat_cols),
            F.min(when(within_fences, col("value"))).alias("whisker_low"),
            F.max(when(within_fences, col("value"))).alias("whisker_high"),
            F.sum(when(within_fences, 0).otherwise(col("n"))).alias("n_outliers"),
        )
    )


def clip_outliers(df: DataFrame, name: str) -> Column:
    """Return the column clipped to its IQR fences, preserving nulls."""
    value = col(name)
    summary = describe(df.select(value.alias("value")))
    low, high = summary.select("lower_fence", "upper_fence").first()
    return when(value < low, low).when(value > high, high).otherwise(value)


def fill_with_median(df: DataFrame, value: Column) -> Column:
    """Cast `value` to double and impute nulls with the exact median of the non-null values."""
    value = value.cast("double")
    median = describe(df.select(value.alias("value"))).select("q2").first().q2
    return coalesce(value, lit(median))
