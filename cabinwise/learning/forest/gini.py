"""Gini split search for random forests, using histograms that can be summed across tasks.

A node's rows are counted by candidate feature, bin and class. The (node, feature, bin, class) key
is packed, in that order, into a `cell` index. Histograms are sparse: only non-empty cells are kept.
"""

import math
from dataclasses import dataclass

import numpy as np

from cabinwise.domain import SEED
from cabinwise.learning.binning import MAX_BINS
from cabinwise.operators import trees

# Point layout: the row's binned features, its label, then its bootstrap weight for the tree.
LABEL, TIMES = -2, -1
WEIGHT_BITS = 4


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to a deterministic pseudorandom 64-bit integer using SplitMix64."""
    bits = (values.astype(np.uint64) + SEED) * 0x9E3779B97F4A7C15
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def _run_ends(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(values[1:] != values[:-1], True))


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return sample count * (1 - Gini impurity) per column; `counts` has one row per class."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


@dataclass(frozen=True)
class GiniSplitter:
    n_features: int
    n_classes: int

    @property
    def node_type(self) -> np.dtype:
        return trees.node_type(
            "i2", ("gain", "f8"), ("counts", "i8", (self.n_classes,))
        )

    @property
    def n_candidates(self) -> int:
        return math.isqrt(self.n_features)

    @property
    def cells_per_node(self) -> int:
        return self.n_candidates * MAX_BINS * self.n_classes

    @property
    def n_attempts(self) -> int:
        return math.ceil(self.n_features / self.n_candidates)

    def candidates(self, nodes: np.ndarray, attempt: int = 0) -> np.ndarray:
        """Return each node's candidate features for the given attempt.

        Each attempt takes the next slice of a random permutation. The permutation is seeded by the
        node's tree and path, so it is the same whichever task splits the node.
        """
        seeds = splitmix64(nodes["tree"].astype(np.int64) << 32 | nodes["path"])
        sort_keys = splitmix64(
            seeds[:, None] + np.arange(self.n_features, dtype=np.uint64)
        )
        indices = attempt * self.n_candidates + np.arange(self.n_candidates)
        return sort_keys.argsort(axis=1).take(indices, axis=1, mode="wrap")

    def tally(
        self,
        points: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted non-empty histogram cells and their counts. Cells may repeat.

        `row_idx` selects rows of `points`; `node_idx` gives each selected row's node as an index
        into `candidates`.
        """
        n_cells = len(candidates) * self.cells_per_node
        dtype = np.int32 if n_cells << WEIGHT_BITS < 2**31 else np.int64
        values, width = points.ravel(), points.shape[1]
        row_starts = row_idx * width
        labels, weights = (
            values[width + offset :].take(row_starts) for offset in (LABEL, TIMES)
        )
        cells = np.empty((self.n_candidates, len(row_idx)), dtype)
        for slot, features in enumerate(candidates.T):
            cells[slot] = values.take(row_starts + features.take(node_idx))
            cells[slot] += slot * MAX_BINS
        cells *= self.n_classes
        cells += node_idx.astype(dtype) * self.cells_per_node + labels
        if n_cells < cells.size:
            counts = np.bincount(cells.ravel(), np.tile(weights, self.n_candidates))
            nonempty_cells = np.flatnonzero(counts > 0)
            return nonempty_cells, counts[nonempty_cells].astype(np.int64)
        packed = np.sort(cells << WEIGHT_BITS | weights, axis=None)
        return packed >> WEIGHT_BITS, packed & (1 << WEIGHT_BITS) - 1

    def split(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        cells: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Set each node's best split in place and return the child nodes.

        A node stays a leaf if all its candidate features are constant within it.
        """
        bins = cells // self.n_classes
        labels = cells - bins * self.n_classes
        bin_ends = _run_ends(bins)
        bins = bins.take(bin_ends)
        cum_counts = np.empty((self.n_classes, len(bins) + 1))
        cum_counts[:, 0] = 0
        for label in range(self.n_classes):
            class_counts = counts * (labels == label)
            cum_counts[label, 1:] = np.cumsum(
                class_counts, dtype=class_counts.dtype
            ).take(bin_ends)

        # A segment holds one (node, candidate feature) pair; a split can't follow its last bin.
        segment_ends = _run_ends(bins // MAX_BINS)
        segment_bounds = np.append(0, segment_ends + 1)
        lengths = np.diff(segment_bounds)
        totals = cum_counts.take(segment_bounds, axis=1)
        left = cum_counts[:, 1:] - totals[:, :-1].repeat(lengths, axis=1)
        right = totals[:, 1:].repeat(lengths, axis=1) - cum_counts[:, 1:]
        purity = _weighted_purity(left) + _weighted_purity(right)
        purity[segment_ends] = -1

        node_bounds = segment_bounds[:: self.n_candidates]
        max_purity = np.maximum.reduceat(purity, node_bounds[:-1])
        max_idx = np.flatnonzero(purity == max_purity.repeat(np.diff(node_bounds)))
        best = max_idx[np.searchsorted(max_idx, node_bounds[:-1])]
        parent = left[:, best] + right[:, best]
        nodes["counts"], nodes["gain"] = parent.T, np.maximum(
            max_purity - _weighted_purity(parent), 0
        )

        split_idx = np.flatnonzero(max_purity > 0)
        best = best[split_idx]
        nodes["feature"] = trees.LEAF
        nodes["feature"][split_idx] = candidates[
            split_idx, bins[best] // MAX_BINS % self.n_candidates
        ]
        nodes["cut"][split_idx] = (
            bins[best] % MAX_BINS + bins[best + 1] % MAX_BINS - 1
        ) // 2
        children = trees.create_children(nodes.take(split_idx))
        children["counts"][0::2], children["counts"][1::2] = (
            left[:, best].T,
            right[:, best].T,
        )
        return children

    def split_rows(
        self,
        nodes: np.ndarray,
        points: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray,
        attempt: int = 0,
    ) -> np.ndarray:
        """Split one tree level, retrying with new features where all candidates are constant."""
        candidates = self.candidates(nodes, attempt)
        children = self.split(
            nodes, candidates, *self.tally(points, row_idx, node_idx, candidates)
        )
        is_unsplit = nodes["feature"] == trees.LEAF
        if attempt + 1 == self.n_attempts or not is_unsplit.any():
            return children
        retry_nodes = nodes.compress(is_unsplit)
        retry_idx = np.flatnonzero(is_unsplit.take(node_idx))
        retry_node_idx = (np.cumsum(is_unsplit) - 1).take(node_idx.take(retry_idx))
        retry_children = self.split_rows(
            retry_nodes, points, row_idx.take(retry_idx), retry_node_idx, attempt + 1
        )
        nodes[is_unsplit] = retry_nodes
        return trees.concat_and_sort_nodes(children, retry_children)
