"""Running totals and ranks that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, spark_partition_id

from cabinwise.workspace import checkpoint, partition_count

Order = Sequence[Column | str]


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return one row per slice and group with the sums of preceding slices and the group totals."""
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sliced_df.groupBy("_slice", *keys)
        .agg(*(F.sum(f"running_{name}").alias(f"_{name}") for name in names))
        .select(
            "_slice",
            *keys,
            lit(True).alias("_opening"),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"running_{name}")
                for name in names
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"total_{name}")
                for name in names
            ),
        )
    )


@dataclass(frozen=True)
class SortedSlices:
    """Rows range-partitioned by `keys` and `order` into balanced slices, identified by `_slice`.

    A window over `keys` would process each group in one task; here a large group spans many slices.
    `order` must have no ties within a group.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Order

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> "SortedSlices":
        """Range-partition `df` and checkpoint it to keep Spark's sampled boundaries stable."""
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(checkpoint(sliced_df), keys, order)

    def running_totals(self, measures: Mapping[str, Column]) -> DataFrame:
        """Add per-group `running_<name>` and `total_<name>` columns for each measure.

        Running totals include the current row. Each slice starts from an offset equal to the sum
        of the preceding slices.
        """
        running_cols = {
            f"running_{name}": measure for name, measure in measures.items()
        }
        sliced_df = self.rows.withColumns(running_cols | {"_opening": lit(False)})
        slice_window = Window.partitionBy("_slice", *self.keys)
        ordered_window = slice_window.orderBy(desc("_opening"), *self.order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        if (n_slices := partition_count(self.rows)) > 1:
            offsets = _compute_slice_offsets(sliced_df, self.keys, list(measures))
            with_offsets = sliced_df.unionByName(offsets, allowMissingColumns=True)
            partitioned_df = with_offsets.repartitionById(n_slices, "_slice")
            total_cols = {
                f"total_{name}": first(f"total_{name}").over(running_window)
                for name in measures
            }
        else:
            # Adaptive query execution coalesced the data into one slice, so no offsets are needed.
            partitioned_df = sliced_df.coalesce(1)
            total_cols = {
                f"total_{name}": F.sum(f"running_{name}").over(slice_window)
                for name in measures
            }
        totals_df = partitioned_df.withColumns(
            {name: F.sum(name).over(running_window) for name in running_cols}
            | total_cols
        )
        return totals_df.filter(~col("_opening")).drop("_slice", "_opening")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    numbered_df = SortedSlices.of(df, keys, order).running_totals({output_col: lit(1)})
    return numbered_df.select(
        *df.columns, col(f"running_{output_col}").alias(output_col)
    )


def get_top_n(df: DataFrame, order: Order, n: int, output_col: str) -> DataFrame:
    """Return the top `n` rows with a 1-based row number. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order)))


def get_top_n_per_group(
    df: DataFrame, keys: Order, order: Order, n: int = 1
) -> DataFrame:
    """Return the top `n` rows of each group.

    Spark applies the limit in each task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")
