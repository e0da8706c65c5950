"""Data-quality profiles of named tables. Every profile scans each table once."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabinwise.functions.measures import sum_or_zero
from cabinwise.operators.joins import broadcast_if_small, fill_missing_groups
from cabinwise.operators.quantiles import QUARTILES, describe
from cabinwise.sources.tables import create_literal_table
from cabinwise.workspace import checkpoint

Tables = Mapping[str, DataFrame]

# Maximum cardinality at which a column's distinct values are listed.
MAX_LISTED_VALUES = 15

# HyperLogLog sketches with 2^14 registers have a relative standard error of 0.8%.
SKETCH_PRECISION = 14


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _unpivot_tables(
    tables: Tables, build_fields: Callable[[Column, str], list[Column]]
) -> tuple[DataFrame, DataFrame]:
    """Return a column catalog and the unpivoted values of all tables, both keyed by `column_no`.

    `build_fields` maps a source column and its data type to the output fields.
    """
    catalog, dfs = [], []
    for table_name, df in tables.items():
        structs = []
        for name, data_type in df.dtypes:
            column_no = len(catalog)
            catalog.append((column_no, table_name, name, data_type))
            structs.append(
                struct(
                    lit(column_no).alias("column_no"),
                    *build_fields(col(name), data_type),
                )
            )
        dfs.append(df.select(inline(array(*structs))))
    schema = "column_no int, table_name string, column_name string, data_type string"
    return create_literal_table(dfs[0].sparkSession, catalog, schema), _union_all(dfs)


def _aggregate_per_column(
    tables: Tables, build_stats: Callable[[DataFrame, str], list[Column]]
) -> DataFrame:
    """Return one row of `build_stats` results per column, using a single aggregation per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(lit(name).alias("column_name"), *build_stats(df, name))
            for name in df.columns
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(table_name).alias("table_name"), inline("columns")
        )

    return _union_all(profile_table(name, df) for name, df in tables.items())


def column_profile(tables: Tables) -> DataFrame:
    """Return each column's position, data type and null counts, along with its table's shape."""

    def build_stats(df: DataFrame, name: str) -> list[Column]:
        n_rows = count("*")
        n_missing = n_rows - count(name)
        table_non_null = expr(" + ".join(f"count(`{column}`)" for column in df.columns))
        return [
            lit(df.columns.index(name) + 1).alias("column_position"),
            lit(dict(df.dtypes)[name]).alias("data_type"),
            n_rows.alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            count(name).alias("non_null"),
            n_missing.alias("missing"),
            try_divide(100 * n_missing, n_rows).alias("missing_pct"),
            (n_rows * len(df.columns) - table_non_null).alias("table_missing"),
        ]

    return _aggregate_per_column(tables, build_stats)


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Estimate each column's distinct count with a fixed-size HyperLogLog sketch."""

    def build_stats(_: DataFrame, name: str) -> list[Column]:
        # Hash the values first because the sketch rejects doubles and ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_PRECISION))
        n_values = count(name)
        return [
            n_values.alias("n_values"),
            least(estimate, n_values).alias("est_distinct"),
        ]

    return _aggregate_per_column(tables, build_stats)


def numeric_summary(tables: Tables) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    All columns must be numeric.
    """
    catalog, long_df = _unpivot_tables(
        tables, lambda column, _: [column.cast("double").alias("value")]
    )
    return fill_missing_groups(
        catalog, describe(long_df, ["column_no"]), ["n_values"]
    ).select(
        "table_name",
        "column_name",
        "n_values",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def text_summary(tables: Tables) -> DataFrame:
    """Return each column's count, distinct count and mode (the lowest value on ties).

    All columns must be strings.
    """
    catalog, long_df = _unpivot_tables(
        tables, lambda column, _: [column.alias("value")]
    )
    summaries = (
        long_df.dropna()
        .groupBy("column_no", "value")
        .agg(count("*").alias("n"))
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n_values"),
            count("*").alias("n_distinct"),
            F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    all_summaries = fill_missing_groups(catalog, summaries, ["n_values", "n_distinct"])
    return all_summaries.drop("column_no", "data_type")


def count_duplicates(tables: Tables) -> DataFrame:
    """Count the exact duplicate rows in each table, treating nulls as equal."""
    return _union_all(
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .agg(
            lit(name).alias("table_name"),
            sum_or_zero("_copies").alias("n_rows"),
            count("*").alias("distinct_rows"),
        )
        for name, df in tables.items()
    ).withColumn("duplicate_rows", col("n_rows") - col("distinct_rows"))


def profile_distinct_values(tables: Tables) -> DataFrame:
    """Return exact distinct counts, listing the values of low-cardinality non-double columns."""

    def build_fields(column: Column, data_type: str) -> list[Column]:
        target_type = data_type if data_type in ("string", "double") else "bigint"
        return [
            (column if field_type == target_type else lit(None))
            .cast(field_type)
            .alias(name)
            for name, field_type in {
                "text": "string",
                "whole": "bigint",
                "number": "double",
            }.items()
        ]

    catalog, long_df = _unpivot_tables(tables, build_fields)
    distinct_values = checkpoint(long_df.distinct())
    is_null = col("text").isNull() & col("whole").isNull() & col("number").isNull()
    counts = distinct_values.groupBy("column_no").agg(
        count_if(~is_null).alias("n_distinct"), count_if(is_null).alias("n_null")
    )
    column_stats = broadcast_if_small(
        fill_missing_groups(catalog, counts, ["n_distinct", "n_null"])
    )
    should_list = (col("n_distinct") <= MAX_LISTED_VALUES) & (
        col("data_type") != "double"
    )
    value_str = coalesce("text", col("whole").cast("string"))
    value_lists = (
        distinct_values.join(column_stats.filter(should_list), "column_no", "left_semi")
        .groupBy("column_no")
        .agg(sort_array(collect_list(value_str)).alias("values"))
    )
    return column_stats.join(value_lists, "column_no", "left").select(
        "table_name",
        "column_name",
        "n_distinct",
        (col("n_null") > 0).alias("has_null"),
        when(should_list, coalesce("values", array())).alias("value_list"),
    )
