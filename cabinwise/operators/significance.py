"""Hypothesis tests: Student's t, one-way analysis of variance and Kolmogorov-Smirnov."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from cabinwise.functions.probability import (
    f_survival,
    kolmogorov_survival,
    t_survival,
    zero_if_negligible,
)
from cabinwise.operators.ordering import SortedSlices

SIGNIFICANCE_LEVEL = 0.05


def _compute_group_moments(
    df: DataFrame, value_col: str, groups: Mapping[str, Column]
) -> DataFrame:
    """Return one row with each group's count, mean and sum of squared deviations, in one pass."""
    agg_exprs = []
    for name, condition in groups.items():
        values = when(condition, col(value_col))
        # Merging partial variances can introduce floating-point error when all values are equal.
        variance = when(F.min(values) == F.max(values), 0.0).otherwise(var_pop(values))
        agg_exprs += [
            count(values).alias(f"n_{name}"),
            avg(values).alias(f"mean_{name}"),
            (variance * count(values)).alias(f"squares_{name}"),
        ]
    return df.agg(*agg_exprs)


def _with_significance(results: DataFrame, p_value: Column, flag_col: str) -> DataFrame:
    return (
        results.withColumn("p_value", p_value)
        .withColumn("p_value", zero_if_negligible(col("p_value")))
        .withColumn(flag_col, col("p_value") < SIGNIFICANCE_LEVEL)
    )


def t_test(
    df: DataFrame, value_col: str, in_a: Column, in_b: Column, welch: bool = False
) -> DataFrame:
    """Run a one-sided t-test of whether group a has a higher mean than group b.

    The variance is pooled unless `welch` is set. If the test is undefined because a group is too
    small or the variance is zero, only the counts and means are populated.
    """
    n_a, n_b = col("n_a"), col("n_b")
    if welch:
        var_mean_a = try_divide(try_divide("squares_a", n_a), n_a - 1)
        var_mean_b = try_divide(try_divide("squares_b", n_b), n_b - 1)
        variance = var_mean_a + var_mean_b
        dof = try_divide(
            variance**2,
            try_divide(var_mean_a**2, n_a - 1) + try_divide(var_mean_b**2, n_b - 1),
        )
    else:
        dof = n_a + n_b - 2
        pooled_var = try_divide(col("squares_a") + col("squares_b"), dof)
        variance = try_divide(pooled_var, n_a) + try_divide(pooled_var, n_b)
    result = _compute_group_moments(df, value_col, {"a": in_a, "b": in_b}).select(
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        try_divide(col("mean_a") - col("mean_b"), sqrt(variance)).alias("t_statistic"),
        when(variance > 0, dof).alias("dof"),
    )
    return _with_significance(
        result, t_survival(col("t_statistic"), col("dof")), "reject_null"
    )


def one_way_anova(
    df: DataFrame, value_col: str, groups: Mapping[str, Column]
) -> DataFrame:
    """Test whether the means of the named groups differ.

    If the test is undefined because a group is empty or the within-group variance is zero, only
    the count and means are populated.
    """
    n = sum(col(f"n_{name}") for name in groups)
    grand_mean = try_divide(
        sum(col(f"n_{name}") * col(f"mean_{name}") for name in groups), n
    )
    ss_between = sum(
        col(f"n_{name}") * (col(f"mean_{name}") - grand_mean) ** 2 for name in groups
    )
    ss_within = sum(col(f"squares_{name}") for name in groups)
    dof_between = len(groups) - 1
    dof_within = n - len(groups)
    result = _compute_group_moments(df, value_col, groups).select(
        n.alias("n_values"),
        *(f"mean_{name}" for name in groups),
        try_divide(ss_between / dof_between, try_divide(ss_within, dof_within)).alias(
            "f_statistic"
        ),
        when(ss_within > 0, dof_between).alias("dof_between"),
        when(ss_within > 0, dof_within).alias("dof_within"),
    )
    p_value = f_survival(col("f_statistic"), col("dof_between"), col("dof_within"))
    return _with_significance(result, p_value, "reject_null")


def ks_tests(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per group (exact statistic, asymptotic p-value).

    Each row of `counts` holds the frequency of `value` in the reference sample (`in_ref`) and the
    comparison sample (`in_cmp`); a value may appear in several rows. If either sample is empty,
    the statistic, p-value and `drift` flag are null.
    """
    value_counts = (
        counts.filter(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.sum("in_ref").alias("in_ref"), F.sum("in_cmp").alias("in_cmp"))
    )
    count_cols = {"ref": col("in_ref"), "cmp": col("in_cmp")}
    running_counts = SortedSlices.of(value_counts, keys, ["value"]).running_totals(
        count_cols
    )
    cdf_diff = try_divide("running_ref", "total_ref") - try_divide(
        "running_cmp", "total_cmp"
    )
    results = running_counts.groupBy(*keys).agg(
        F.max("total_ref").alias("n_ref"),
        F.max("total_cmp").alias("n_cmp"),
        F.max(F.abs(cdf_diff)).alias("ks_statistic"),
    )
    n_ref = col("n_ref").cast("double")
    n_cmp = col("n_cmp").cast("double")
    z = col("ks_statistic") * sqrt(try_divide(n_ref * n_cmp, n_ref + n_cmp))
    return _with_significance(results, kolmogorov_survival(z), "drift")
