"""Two-phase random forest training on Spark, following PLANET (Panda et al., 2009).

1. Roots and other large nodes are split level by level: tasks build partial histograms, Spark
   aggregates them per node, and the best splits extend the top levels of each tree.
2. Once a node is small enough for one task, its rows are shuffled there and its whole subtree is
   grown in memory. Subtrees are then attached to the top levels and written to a table.

Spark ML's forest instead collects every node on the driver and ships the partial trees with
every job, which is very slow for deep trees.

All randomness is hash-based, so the forest doesn't depend on the threshold between the two phases,
on partitioning, or on task retries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from cabinwise.learning.binning import MAX_BINS, Bins
from cabinwise.learning.forest.gini import GiniSplitter, splitmix64
from cabinwise.learning.forest.votes import TREES_SCHEMA, build_tree
from cabinwise.operators import arrays, trees
from cabinwise.operators.arrays import to_numpy
from cabinwise.workspace import (
    PACKED_PARQUET_OPTIONS,
    create_scratch_dir,
    distribute_package,
)

# Hard depth limit, which also applies when `max_depth` is 0 ("unlimited").
MAX_DEPTH = 30

SUBTREE_ROWS = 1_000_000
BLOCK_ROWS = 100_000

# Lookup table from 16 random bits to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
BOOTSTRAP_WEIGHTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

CELL_COUNTS_SCHEMA = "tree int, path bigint, cell bigint, n bigint"
NODE_ROWS_SCHEMA = "tree int, path bigint, depth tinyint, points binary"
SUBTREES_SCHEMA = "tree int, nodes binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A `max_depth` of 0 means unlimited; a node with fewer than `min_split` rows is a leaf. Each
    feature is discretized into at most `max_bins` bins.

    Deep trees grow with their training set, so training uses a stratified sample of at most
    `max_fit_rows` rows. With fewer than two nodes per row per tree, this keeps the forest small
    enough to broadcast for scoring.
    """

    max_depth: int = 20
    min_split: int = 2
    n_trees: int = 200
    max_bins: int = MAX_BINS
    max_fit_rows: int = 500_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be between 0 and {MAX_DEPTH}.")

    @property
    def levels(self) -> int:
        return self.max_depth or MAX_DEPTH


@dataclass(frozen=True)
class Grower:
    """Executor-side training. Trees n * k to n * (k + 1) - 1 form the forest that omits fold k."""

    settings: ForestSettings
    bins: Bins
    splitter: GiniSplitter
    subtree_rows: int = SUBTREE_ROWS

    def is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the impure leaves that the settings allow to be split."""
        counts = nodes["counts"].T
        allowed = (nodes["depth"] < self.settings.levels) & (
            sum(counts) >= self.settings.min_split
        )
        return allowed & (nodes["feature"] == trees.LEAF) & (sum(counts > 0) > 1)

    def is_large(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of nodes at `depth` that are too large for one task or uncounted roots."""
        size = nodes["counts"].sum(axis=1)
        large = self.is_open(nodes) & (size > self.subtree_rows)
        return (nodes["depth"] == depth) & (large | (size == 0))

    def is_small(self, nodes: np.ndarray) -> np.ndarray:
        return self.is_open(nodes) & (nodes["counts"].sum(axis=1) <= self.subtree_rows)

    def _arrivals(
        self,
        top_nodes_bc: Broadcast,
        predicate: Callable[[np.ndarray], np.ndarray],
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (matching nodes, points routed to them, node indices) for each block and tree."""
        tree_masks = (
            (top, predicate(top)) for top in trees.split_by_tree(top_nodes_bc.value)
        )
        active_trees = [
            (top[mask], mask, trees.Router.of(top))
            for top, mask in tree_masks
            if mask.any()
        ]
        for block in arrays.iter_tables(batches, BLOCK_ROWS):
            labels = to_numpy(block["label"]).astype(np.uint8)
            folds = to_numpy(block["fold_no"])
            points = np.vstack(
                [self.bins.columns(block["features"]), labels, labels]
            ).T.copy()
            row_hashes = splitmix64(to_numpy(block["row_id"]))
            for nodes, node_mask, router in active_trees:
                tree_id = int(nodes["tree"][0])
                weights = BOOTSTRAP_WEIGHTS.take(
                    (splitmix64(row_hashes + tree_id) >> 48).astype(np.intp)
                )
                points[:, -1] = weights
                (leaf_idx,) = router.leaves(points)
                in_sample = (weights > 0) & (folds != tree_id // self.settings.n_trees)
                row_idx = np.flatnonzero(in_sample & node_mask.take(leaf_idx))
                if len(row_idx):
                    node_idx = (np.cumsum(node_mask) - 1).take(leaf_idx.take(row_idx))
                    yield nodes, points.take(row_idx, axis=0), node_idx

    def count_cells(
        self, top_nodes_bc: Broadcast, depth: int, attempt: int, batches: Batches
    ) -> Batches:
        """Yield partial histograms for the large nodes at `depth`."""
        splitter = self.splitter
        for nodes, points, node_idx in self._arrivals(
            top_nodes_bc, partial(self.is_large, depth), batches
        ):
            row_idx = np.arange(len(points))
            cells, counts = splitter.tally(
                points, row_idx, node_idx, splitter.candidates(nodes, attempt)
            )
            cell_node_idx, cell = np.divmod(
                cells.astype(np.int64), splitter.cells_per_node
            )
            tree = nodes["tree"][cell_node_idx]
            path = nodes["path"][cell_node_idx]
            yield arrays.to_record_batch(
                tree=tree, path=path, cell=cell, n=counts.astype(np.int64)
            )

    def split_nodes(self, attempt: int, batches: Batches) -> Batches:
        """Split large nodes using their aggregated `cells`; yield the nodes and their children."""
        splitter = self.splitter
        for batch in batches:
            nodes = arrays.table_to_records(batch, splitter.node_type)
            cell, counts = map(to_numpy, batch["cells"].flatten().flatten())
            cell_node_idx = np.arange(len(nodes)).repeat(
                to_numpy(batch["cells"].value_lengths())
            )
            cells = cell_node_idx * splitter.cells_per_node + cell
            children = splitter.split(
                nodes, splitter.candidates(nodes, attempt), cells, counts
            )
            yield from arrays.records_to_table(
                np.concatenate([nodes, children])
            ).to_batches()

    def pack_rows(self, top_nodes_bc: Broadcast, batches: Batches) -> Batches:
        """Serialize each small node's rows, using one byte per feature."""
        for nodes, points, node_idx in self._arrivals(
            top_nodes_bc, self.is_small, batches
        ):
            sizes = np.bincount(node_idx)
            nonempty_idx = np.flatnonzero(sizes)
            order = node_idx.astype(np.min_scalar_type(len(nodes))).argsort(
                kind="stable"
            )
            chunks = np.split(
                points.take(order, axis=0), np.cumsum(sizes[nonempty_idx])[:-1]
            )
            node_keys = {
                name: nodes[name][nonempty_idx] for name in ("tree", "path", "depth")
            }
            key_batch = arrays.to_record_batch(**node_keys)
            yield key_batch.append_column(
                "points", pa.array([chunk.tobytes() for chunk in chunks])
            )

    def grow_subtree(self, packed_rows: pa.Table) -> pa.Table:
        """Grow the subtree rooted at one small node, level by level."""
        splitter = self.splitter
        values = np.frombuffer(b"".join(packed_rows["points"].to_pylist()), np.uint8)
        points = values.reshape(-1, splitter.n_features + 2)
        nodes = arrays.table_to_records(packed_rows.slice(0, 1), splitter.node_type)
        row_idx = np.arange(len(points))
        node_idx = np.zeros(len(points), np.intp)
        subtree = []
        while len(nodes):
            children = splitter.split_rows(nodes, points, row_idx, node_idx)
            is_open = self.is_open(children)
            subtree += [nodes, children.compress(~is_open)]

            next_node = np.full(2 * len(nodes), -1)
            next_node[(nodes["feature"] != trees.LEAF).repeat(2)] = (
                np.cumsum(is_open) * is_open - 1
            )
            offsets = row_idx * points.shape[1] + nodes["feature"].astype(np.intp).take(
                node_idx
            )
            node_idx = next_node.take(
                2 * node_idx + (values.take(offsets) > nodes["cut"].take(node_idx))
            )
            active = np.flatnonzero(node_idx >= 0)
            row_idx = row_idx.take(active)
            node_idx = node_idx.take(active)
            nodes = children.compress(is_open)
        tree_key = packed_rows.select(["tree"]).slice(0, 1)
        return tree_key.append_column(
            "nodes", pa.array([arrays.pack(trees.concat_nodes(subtree))])
        )


def _grow_top_levels(train_df: DataFrame, grower: Grower, n_trees: int) -> np.ndarray:
    node_type = grower.splitter.node_type
    top_nodes = trees.create_roots(range(n_trees), node_type)
    for depth, attempt in product(
        range(grower.settings.levels), range(grower.splitter.n_attempts)
    ):
        if not grower.is_large(depth, top_nodes).any():
            continue
        top_nodes_bc = train_df.sparkSession.sparkContext.broadcast(top_nodes)
        level_df = (
            train_df.mapInArrow(
                partial(grower.count_cells, top_nodes_bc, depth, attempt),
                CELL_COUNTS_SCHEMA,
            )
            .groupBy("tree", "path", "cell")
            .agg(F.sum("n").alias("n"))
            .groupBy("tree", "path", lit(depth).alias("depth"))
            .agg(sort_array(collect_list(struct("cell", "n"))).alias("cells"))
            .mapInArrow(
                partial(grower.split_nodes, attempt),
                arrays.dtype_to_spark_schema(node_type),
            )
        )
        top_nodes = trees.attach_subtrees(
            top_nodes, arrays.table_to_records(level_df.toArrow(), node_type)
        )
        top_nodes_bc.destroy()
    return top_nodes


def grow_trees(train_df: DataFrame, grower: Grower, n_trees: int) -> DataFrame:
    """Grow trees 0 to `n_trees` - 1 and return a DataFrame backed by shared scratch storage."""
    spark = train_df.sparkSession
    distribute_package(spark)
    top_nodes_bc = spark.sparkContext.broadcast(
        _grow_top_levels(train_df, grower, n_trees)
    )

    def assemble_tree(group: pa.Table) -> pa.Table:
        top_nodes = top_nodes_bc.value[
            top_nodes_bc.value["tree"] == group["tree"][0].as_py()
        ]
        subtrees = [
            arrays.unpack(nodes) for nodes in group["nodes"].drop_null().to_pylist()
        ]
        return build_tree(top_nodes, subtrees, grower.splitter.n_features)

    # Trees completed in the first phase have no subtrees, so add a row per tree to retain them.
    tree_ids_df = spark.range(n_trees, numPartitions=1).select(
        col("id").cast("int").alias("tree")
    )
    trees_df = (
        train_df.mapInArrow(partial(grower.pack_rows, top_nodes_bc), NODE_ROWS_SCHEMA)
        .groupBy("tree", "path")
        .applyInArrow(
            lambda packed_rows: grower.grow_subtree(packed_rows), SUBTREES_SCHEMA
        )
        .unionByName(tree_ids_df, allowMissingColumns=True)
        .groupBy("tree")
        .applyInArrow(assemble_tree, TREES_SCHEMA)
    )
    path = create_scratch_dir(spark, "forest")
    trees_df.write.options(**PACKED_PARQUET_OPTIONS).parquet(path, "append")
    return spark.read.schema(TREES_SCHEMA).parquet(path)
