"""Pearson correlations between DataFrame columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cabinwise.operators.joins import fill_missing_groups
from cabinwise.sources.tables import create_literal_table


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate each column pair over the `n` rows where both values are present, in a single pass.

    The coefficient is null if either column is constant. Symmetric pairs (a, b) and (b, a) are
    computed once, and only one row of moments per pair and task is shuffled.
    """
    distinct_pairs = sorted({tuple(sorted(pair)) for pair in pairs})
    pair_structs = [
        struct(
            lit(pair_no).alias("pair_no"),
            col(a).cast("double").alias("x"),
            col(b).cast("double").alias("y"),
        )
        for pair_no, (a, b) in enumerate(distinct_pairs)
    ]
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pair_stats = (
        df.select(inline(array(*pair_structs)))
        .dropna()
        .groupBy("pair_no")
        .agg(count("*").alias("n"), when(both_vary, pearson).alias("r"))
    )
    requested_pairs = create_literal_table(
        df.sparkSession,
        [(a, b, distinct_pairs.index(tuple(sorted((a, b))))) for a, b in pairs],
        "feature_a string, feature_b string, pair_no int",
    )
    is_perfectly_correlated = (col("feature_a") == col("feature_b")) | (F.abs("r") > 1)
    correlation = when(is_perfectly_correlated, signum("r")).otherwise(col("r"))
    return fill_missing_groups(requested_pairs, pair_stats, ["n"]).select(
        "feature_a", "feature_b", "n", correlation.alias("correlation")
    )
