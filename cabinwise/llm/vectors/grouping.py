"""Count each vector's neighbors by cosine similarity and group vectors into connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exists, forall, lit

from cabinwise.llm.components import connected_components
from cabinwise.llm.groups import (
    explode_salts,
    with_salt,
    salt_bitmask,
    with_group_aggregates,
)
from cabinwise.llm.vectors.geometry import principal_axes
from cabinwise.llm.vectors.grid_join import grid_join, sort_by_grid_order
from cabinwise.workspace import materialize_as_parquet, distribute_package

GRID_AXES = 8


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def _assign_groups(sorted_vectors: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return each distinct `embedding` with its `salts`, `n_links` and component (`group`)."""
    link_counts = neighbors.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(neighbors.select("node", "root"))
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    group = coalesce("root", "node")
    return (
        sorted_vectors.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select("embedding", "salts", n_links.alias("n_links"), group.alias("group"))
    )


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    n_axes: int = GRID_AXES,
    block_rows: int | None = None,
) -> DataFrame:
    """Group rows of `vec_id` and `embedding` into connected components by cosine similarity.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each row. Two rows are linked if
    their double-precision cosine similarity is at least `min_cosine`; the search is exact.
    `component_id` is the smallest ID in the component, and `kept` flags the rows with that ID.

    Identical vectors are deduplicated before the search. Pruning depends on how well the first
    `n_axes` principal axes separate the vectors; on isotropic data, most blocks are compared.
    If `block_rows` is omitted, blocks are as large as task memory and the core count allow.

    Vectors that are null, empty or zero, or have a null or non-finite component, have no links.
    Vectors of different dimensions are never linked to each other. Rows with a null or duplicate
    ID are treated like any other row.
    """
    distribute_package(vectors.sparkSession)
    df = vectors.select("vec_id", "embedding")
    valid = with_salt(df.filter(_is_finite_nonzero("embedding")), "vec_id")
    copies = count("*").alias("copies")
    distinct_vectors = materialize_as_parquet(
        valid.groupBy("embedding").agg(copies, salt_bitmask())
    )
    axes = principal_axes(distinct_vectors, n_axes)
    sorted_vectors = sort_by_grid_order(distinct_vectors, min_cosine, axes)
    neighbors = materialize_as_parquet(
        grid_join(sorted_vectors, min_cosine, axes, block_rows)
    )
    grouped = valid.join(
        explode_salts(_assign_groups(sorted_vectors, neighbors)), ["embedding", "salt"]
    )
    members = materialize_as_parquet(grouped.drop("embedding"))
    labeled = with_group_aggregates(
        members, "group", F.min("vec_id").alias("component_id")
    )
    invalid = df.filter(~_is_finite_nonzero("embedding")).select(
        "vec_id", lit(0), "vec_id"
    )
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return (
        labeled.select("vec_id", "n_links", "component_id")
        .union(invalid)
        .withColumn("kept", is_canonical)
    )
