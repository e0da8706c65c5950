"""Epsilon grid order similarity join (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001).

Vectors are sorted by their cell in a grid over the leading principal axes, with a cell width equal
to the search radius. The sorted sequence is self-joined by recursively splitting it into intervals
and pruning interval pairs whose bounding boxes are too far apart. Spark handles the recursion down
to blocks of bounded size; each task then continues it within a pair of blocks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    lit,
    size,
    transform,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cabinwise.llm.components import union_components
from cabinwise.llm.vectors.geometry import (
    VECTORS_PER_BATCH,
    cosine_to_radius,
    normalize_vectors,
)
from cabinwise.operators.arrays import iter_tables, to_arrow, to_numpy
from cabinwise.operators.ordering import SortedSlices
from cabinwise.workspace import materialize_as_parquet

# Child intervals per split in Spark. Within a task, intervals are bisected down to `LEAF_ROWS`.
FANOUT = 16
LEAF_ROWS = 512
# Bounds task memory regardless of vector dimension. A block exceeds it by at most one vector.
BLOCK_COMPONENTS = 6_000_000
# Offset per dimension, which places vectors of different dimensions beyond any search radius.
LENGTH_SPACING = 4.0

NEIGHBORS_SCHEMA = "node bigint, n_links bigint, root bigint"


def _project_vectors(vectors: pa.ChunkedArray, axes: np.ndarray) -> np.ndarray:
    lengths = to_numpy(pc.list_value_length(vectors))
    return np.column_stack(
        [lengths * LENGTH_SPACING, normalize_vectors(vectors, len(axes)) @ axes]
    )


def _project_partition(
    axes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in iter_tables(batches, VECTORS_PER_BATCH):
        points = to_arrow(_project_vectors(table["embedding"], axes))
        yield from table.append_column("point", points).to_batches()


def sort_by_grid_order(
    vectors: DataFrame, min_cosine: float, axes: np.ndarray
) -> DataFrame:
    """Number materialized, deduplicated vectors in grid order.

    Adds `point` (the projection onto `axes`), `node` (the 1-based row number) and
    `running_components` (the cumulative number of vector components).
    """
    schema = StructType(list(vectors.schema)).add("point", ArrayType(DoubleType()))
    projected = vectors.mapInArrow(partial(_project_partition, axes), schema)
    cell = transform(
        "point", lambda coordinate: floor(coordinate / cosine_to_radius(min_cosine))
    )
    with_cells = projected.withColumn("cell", cell)
    sorted_slices = SortedSlices.of(with_cells, [], ["cell", "point", "embedding"])
    numbered = sorted_slices.running_totals(
        {"node": lit(1), "components": size("embedding")}
    )
    node = col("running_node").alias("node")
    return materialize_as_parquet(
        numbered.select(*projected.columns, node, "running_components")
    )


def _bounding_boxes(boxes: DataFrame, n_coordinates: int) -> DataFrame:
    """Merge the boxes of each `interval` into one bounding box with corners `low` and `high`."""
    corners = (
        array(*(agg_func(col(name)[axis]) for axis in range(n_coordinates))).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    )
    return materialize_as_parquet(boxes.groupBy("interval").agg(*corners))


def find_close_intervals(
    boxes: DataFrame, n_intervals: int, n_coordinates: int, reach: float
) -> DataFrame:
    """Return interval pairs (`left` <= `right`) whose bounding boxes are at most `reach` apart.

    Two intervals are only compared if their parents are also within that distance.
    """
    children = boxes.select(
        expr(f"interval div {FANOUT}").alias("parent"), *boxes.columns
    )
    left, right = (
        children.toDF(f"{side}_parent", side, f"{side}_low", f"{side}_high")
        for side in ("left", "right")
    )
    if n_intervals <= FANOUT:
        pairs = left.join(right, col("left_parent") == col("right_parent"))
    else:
        parent_boxes = _bounding_boxes(
            children.withColumn("interval", col("parent")), n_coordinates
        )
        parent_pairs = find_close_intervals(
            parent_boxes, -(-n_intervals // FANOUT), n_coordinates, reach
        )
        pairs = parent_pairs.toDF("left_parent", "right_parent")
        pairs = pairs.join(left, "left_parent").join(right, "right_parent")
    gaps = (
        expr(
            f"greatest(left_low[{n}] - right_high[{n}], right_low[{n}] - left_high[{n}], 0)"
        )
        for n in range(n_coordinates)
    )
    is_close = sum(gap * gap for gap in gaps) <= reach * reach
    return pairs.filter((col("left") <= col("right")) & is_close).select(
        "left", "right"
    )


def _bisect_interval(interval: slice) -> tuple[slice, ...]:
    if interval.stop - interval.start <= LEAF_ROWS:
        return (interval,)
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def find_close_leaves(
    points: np.ndarray, left: slice, right: slice, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals whose bounding boxes are at most `reach` apart.

    `left` must either equal `right` or precede it.
    """
    lhs, rhs = points[left], points[right]
    gaps = np.maximum(
        lhs.min(axis=0) - rhs.max(axis=0), rhs.min(axis=0) - lhs.max(axis=0)
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > reach:
        return
    if max(len(lhs), len(rhs)) <= LEAF_ROWS:
        yield left, right
        return
    for left_child in _bisect_interval(left):
        for right_child in _bisect_interval(right):
            if left_child.start <= right_child.start:
                yield from find_close_leaves(points, left_child, right_child, reach)


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the index pairs of unit vectors with a cosine similarity of at least `min_cosine`.

    A float32 pass filters out most vectors, allowing for worst-case rounding error. The remaining
    candidates are verified in float64.
    """
    approx_cosines = left.astype(np.float32) @ right.astype(np.float32).T
    tolerance = (left.shape[1] + 2) * np.finfo(np.float32).eps
    candidates = np.flatnonzero(approx_cosines.max(axis=1) >= min_cosine - tolerance)
    candidate_idx, right_idx = np.nonzero(left[candidates] @ right.T >= min_cosine)
    return np.stack([candidates[candidate_idx], right_idx])


def _join_blocks(min_cosine: float, axes: np.ndarray, table: pa.Table) -> pa.Table:
    """Join a block to itself or another, returning each linked node's link count and local root."""
    table = table.sort_by("node")
    nodes, copies, block_ids = (
        to_numpy(table[name]) for name in ("node", "copies", "interval")
    )
    unit_vectors = normalize_vectors(table["embedding"], len(table["embedding"][0]))
    points = np.asfortranarray(_project_vectors(table["embedding"], axes))
    sides = [
        slice(*np.searchsorted(block_ids, [n, n + 1])) for n in table["pair"][0].as_py()
    ]
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    both_present = all(side.start < side.stop for side in sides)
    for left, right in (
        find_close_leaves(points, *sides, cosine_to_radius(min_cosine))
        if both_present
        else ()
    ):
        src, dst = find_similar_pairs(
            unit_vectors[left], unit_vectors[right], min_cosine
        )
        src, dst = src + left.start, dst + right.start
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_components(roots, src, dst)
    has_links = n_links > 0
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        has_links
    )


def _choose_block_size(n_nodes: int, n_cores: int) -> int:
    """Target about one block pair per core, since a block is shuffled once per nearby block."""
    return max(LEAF_ROWS, math.ceil(n_nodes / math.isqrt(2 * n_cores)))


def grid_join(
    sorted_vectors: DataFrame,
    min_cosine: float,
    axes: np.ndarray,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the linked nodes of each candidate block pair, with schema `NEIGHBORS_SCHEMA`.

    Each link is weighted by the neighbor's `copies`. Links are aggregated within each task and
    are never shuffled.
    """
    n_cores = sorted_vectors.sparkSession.sparkContext.defaultParallelism
    n_coordinates = axes.shape[1] + 1
    block_rows = block_rows or _choose_block_size(sorted_vectors.count(), n_cores)
    interval = expr(
        f"(node - 1) div {block_rows} + running_components div {BLOCK_COMPONENTS}"
    )
    members = sorted_vectors.withColumn("interval", interval)
    point_boxes = members.withColumns({"low": col("point"), "high": col("point")})
    boxes = _bounding_boxes(point_boxes, n_coordinates)
    n_intervals = (boxes.agg(F.max("interval")).first()[0] or 0) + 1
    pairs = find_close_intervals(
        boxes, n_intervals, n_coordinates, cosine_to_radius(min_cosine)
    )
    pair_intervals = pairs.select(array("left", "right").alias("pair"))
    pair_intervals = pair_intervals.withColumn(
        "interval", explode(array_distinct("pair"))
    )
    return (
        members.select("interval", "node", "copies", "embedding")
        .join(pair_intervals, "interval")
        .groupBy("pair", size("embedding"))
        .applyInArrow(
            lambda table: _join_blocks(min_cosine, axes, table), NEIGHBORS_SCHEMA
        )
    )
