"""Serialization of fitted trees as table rows, and prediction by soft voting."""

import pickle
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabinwise.operators import arrays, trees

# `gains` is each feature's decrease in Gini impurity, and `nodes` is a packed array.
TREES_SCHEMA = "tree int, n_nodes int, nodes binary, gains array<double>"

# Votes are fixed-point multiples of 2^-32, so their sum doesn't depend on the order of the trees.
VOTE_SCALE = 2**32

# Batch size for tree traversal, chosen so that the rows fit in the CPU cache.
ROUTED_ROWS = 16_384

# Number of trees between early-stopping checks, which drop rows whose predictions are final.
TREES_PER_MARGIN_CHECK = 8


def build_tree(
    top_nodes: np.ndarray, subtrees: Sequence[np.ndarray], n_features: int
) -> pa.Table:
    """Attach the subtrees to the top nodes and serialize the tree as one `TREES_SCHEMA` row."""
    nodes = trees.attach_subtrees(top_nodes, *subtrees)
    counts = nodes["counts"]
    fields = [("depth", "i1"), ("feature", "i1"), ("cut", "u1")]
    fields += [("counts", np.min_scalar_type(counts.max()), counts.shape[1:])]
    compact_nodes = nodes[[name for name, *_ in fields]].astype(fields)

    is_split = nodes["feature"] != trees.LEAF
    gains = np.bincount(nodes["feature"][is_split], nodes["gain"][is_split], n_features)
    row = arrays.to_single_row_batch(
        tree=int(top_nodes["tree"][0]),
        n_nodes=len(nodes),
        nodes=arrays.pack(compact_nodes),
    )
    return pa.table(row).append_column(
        "gains", arrays.to_arrow(gains[None].astype(float))
    )


class Voter(NamedTuple):
    """An in-memory tree for scoring. Counts take one byte, except in the few `large` nodes."""

    tree: int
    depth: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    small_counts: np.ndarray
    large: np.ndarray
    large_counts: np.ndarray

    @classmethod
    def of(cls, tree: int, nodes: np.ndarray) -> "Voter":
        counts = nodes["counts"]
        large_nodes = np.flatnonzero(sum(counts.T > np.iinfo(np.uint8).max))
        columns = (nodes[name].copy() for name in ("depth", "feature", "cut"))
        return cls(
            tree, *columns, counts.astype(np.uint8), large_nodes, counts[large_nodes]
        )

    def _leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point.

        Each node is packed into one integer: its left child, a byte for 255 minus its cut, and a
        byte for its feature. Adding a bin above the cut to the middle byte carries into the child
        index, which selects the right child.
        """
        split_nodes = np.flatnonzero(self.feature != trees.LEAF)
        transitions = np.arange(len(self.feature)) << 16
        cut_complement = 255 - self.cut[split_nodes].astype(np.intp)
        transitions[split_nodes] = (
            (2 * np.arange(len(split_nodes)) + 1) << 16
            | cut_complement << 8
            | self.feature[split_nodes]
        )
        leaves = np.zeros(len(points), np.intp)
        for start in range(0, len(points), ROUTED_ROWS):
            batch = points[start:][:ROUTED_ROWS]
            batch_leaves = leaves[start:][:ROUTED_ROWS]
            bins = batch.ravel().astype(np.uint16) << 8
            rows = np.arange(len(batch))
            nodes = batch_leaves
            while len(rows):
                row_offsets = rows * batch.shape[1]
                for _ in range(trees.LEVELS_PER_PASS):
                    nodes = transitions.take(nodes, mode="wrap")
                    nodes += bins.take(row_offsets + (nodes & 255), mode="wrap")
                    nodes >>= 16
                batch_leaves[rows] = nodes
                active = np.flatnonzero(self.feature.take(nodes) != trees.LEAF)
                rows = rows.take(active)
                nodes = nodes.take(active)
        return leaves

    def _stops(self, is_terminal: np.ndarray) -> np.ndarray:
        """Map each node to its highest terminal ancestor, or to itself if it has none.

        All descendants of a terminal node must also be marked as terminal.
        """
        parents = np.append(0, np.flatnonzero(self.feature != trees.LEAF).repeat(2))
        stop_nodes = np.where(
            is_terminal.take(parents), parents, np.arange(len(parents))
        )
        while not np.array_equal(ancestors := stop_nodes.take(stop_nodes), stop_nodes):
            stop_nodes = ancestors
        return stop_nodes

    def add_votes(
        self, points: np.ndarray, totals: dict[tuple[int, int], np.ndarray]
    ) -> None:
        """Add each point's class votes to `totals`, keyed by (max depth, min split size).

        Each point traverses the tree once, since its leaf determines where any limits would stop it.
        """
        counts = self.small_counts.astype(float)
        counts[self.large] = self.large_counts
        node_sizes = sum(counts.T)
        counts *= (VOTE_SCALE / np.maximum(node_sizes, 1))[:, None]
        votes = np.rint(counts, out=counts).astype(np.int64)
        leaves = self._leaves(points)
        for (max_depth, min_split), total in totals.items():
            stop_nodes = self._stops(
                (self.depth >= max_depth) | (node_sizes < min_split)
            )
            total += votes.take(stop_nodes.take(leaves), axis=0)


class PackedVoter(NamedTuple):
    """A compressed tree. Workers hold the whole forest but decompress one tree at a time."""

    tree: int
    parts: list[tuple[bytes, int]]

    @classmethod
    def of(cls, tree: int, nodes: np.ndarray) -> "PackedVoter":
        buffers = map(arrays.pack, Voter.of(tree, nodes)[1:])
        return cls(
            tree,
            [
                (pa.compress(buffer, "zstd", asbytes=True), len(buffer))
                for buffer in buffers
            ],
        )

    def add_votes(
        self, points: np.ndarray, totals: dict[tuple[int, int], np.ndarray]
    ) -> None:
        buffers = (pa.decompress(*part, "zstd", asbytes=True) for part in self.parts)
        Voter(self.tree, *map(arrays.unpack, buffers)).add_votes(points, totals)


def _vote_margin(total: np.ndarray) -> np.ndarray:
    """Return the vote margin between each point's top two classes."""
    best, runner_up = total[:, 0], 0
    for class_votes in total.T[1:]:
        best, runner_up = np.maximum(best, class_votes), np.maximum(
            runner_up, np.minimum(best, class_votes)
        )
    return best - runner_up


def predict_by_vote(
    voters: Sequence[PackedVoter],
    points: np.ndarray,
    configs: Sequence[tuple[int, tuple[int, int]]],
    n_classes: int,
) -> np.ndarray:
    """Predict each point's class for every `(n_trees, (max_depth, min_split))` configuration.

    A tree gives a class at most one full vote. A point can therefore stop early once its margin
    exceeds the number of remaining trees in every configuration.
    """
    predictions = np.empty((len(points), len(configs)), np.int32)
    rows = np.arange(len(points))
    totals = {
        limits: np.zeros((len(points), n_classes), np.int64) for _, limits in configs
    }
    pending = dict(enumerate(configs))
    for n_evaluated, voter in enumerate(
        sorted(voters, key=lambda voter: voter.tree), start=1
    ):
        voter.add_votes(points, totals)
        for config_idx in [
            idx for idx, (n_trees, _) in pending.items() if n_trees == n_evaluated
        ]:
            _, limits = pending.pop(config_idx)
            predictions[rows, config_idx] = totals[limits].argmax(axis=1)
        if n_evaluated % TREES_PER_MARGIN_CHECK or any(
            n_trees >= 2 * n_evaluated for n_trees, _ in pending.values()
        ):
            continue
        is_final = np.ones(len(rows), bool)
        for n_trees, limits in pending.values():
            is_final &= (
                _vote_margin(totals[limits]) > (n_trees - n_evaluated) * VOTE_SCALE
            )
        for config_idx, (_, limits) in pending.items():
            predictions[rows[is_final], config_idx] = (
                totals[limits].compress(is_final, axis=0).argmax(axis=1)
            )
        if is_final.all():
            break
        rows, points = rows[~is_final], points.compress(~is_final, axis=0)
        totals = {
            limits: total.compress(~is_final, axis=0)
            for limits, total in totals.items()
        }
    return predictions
