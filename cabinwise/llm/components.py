"""Connected components of a graph stored as an edge table."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from cabinwise.llm.groups import explode_salts, with_salt, salt_bitmask
from cabinwise.operators.arrays import to_record_batch, iter_tables, to_numpy
from cabinwise.workspace import materialize_as_parquet, distribute_package

EDGES_SCHEMA = "node bigint, root bigint"
EDGES_PER_BATCH = 1 << 20


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. `roots` maps each index to the smallest in its component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into star graphs with the same connected components."""
    for edges in iter_tables(batches, EDGES_PER_BATCH):
        endpoints = np.stack([to_numpy(edges["node"]), to_numpy(edges["root"])])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_components(roots, *indices.reshape(2, -1))
        is_leaf = roots != np.arange(len(nodes))
        yield to_record_batch(node=nodes[is_leaf], root=nodes[roots[is_leaf]])


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each `vertex`, its `degree` and its `parent` (minimum of itself and neighbours)."""
    return (
        edges.select(explode(array("node", "root")).alias("vertex"), "root", "salt")
        .groupBy("vertex")
        .agg(F.min("root").alias("parent"), count("*").alias("degree"), salt_bitmask())
    )


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent, and other edges to their endpoints' parents."""
    salted_parents = explode_salts(parents).select("vertex", "salt", "parent")
    for endpoint in ("node", "root"):
        edges = edges.join(
            salted_parents.toDF(endpoint, "salt", f"{endpoint}_parent"),
            [endpoint, "salt"],
        )
    source = when(col("root") == col("node_parent"), col("node")).otherwise(
        col("node_parent")
    )
    return edges.select(
        greatest(source, "root_parent").alias("node"),
        least(source, "root_parent").alias("root"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must match `EDGES_SCHEMA` and contain no nulls; direction is ignored. Each iteration at
    least halves path lengths, until every component is a star. Joins are salted to handle skew at
    the star centres.
    """
    distribute_package(edges.sparkSession)
    while True:
        edges = with_salt(
            materialize_as_parquet(
                edges.distinct().mapInArrow(_contract_edges, EDGES_SCHEMA)
            ),
            "node",
            "root",
        )
        parents = materialize_as_parquet(_find_parents(edges))
        if parents.filter("parent < vertex AND degree > 1").isEmpty():
            return edges.drop("salt")
        edges = _shortcut_edges(edges, parents)
