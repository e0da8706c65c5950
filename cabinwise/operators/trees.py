"""Binary trees represented as one row per node, so Spark can shuffle and store them.

A node is keyed by `tree` and `path`: the root has path 1, and the children of path p have 2p and
2p + 1. Tasks can therefore grow subtrees independently, and their rows only need concatenating.
A point goes to the right child when its value for the node's `feature` exceeds the `cut` threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

LEAF = -1

# The path of a deeper node would overflow a 64-bit integer.
MAX_DEPTH = 62

# In deep trees, points that have reached a leaf are filtered out after each pass of this many levels.
LEVELS_PER_PASS = 7


def node_type(cut_dtype: str, *extra_fields: tuple) -> np.dtype:
    position_fields = [("tree", "i4"), ("path", "i8"), ("depth", "i1")]
    return np.dtype(
        [*position_fields, ("feature", "i1"), ("cut", cut_dtype), *extra_fields]
    )


def create_roots(tree_ids: Sequence[int], dtype: np.dtype) -> np.ndarray:
    nodes = np.zeros(len(tree_ids), dtype)
    nodes["tree"], nodes["path"], nodes["feature"] = tree_ids, 1, LEAF
    return nodes


def create_children(parents: np.ndarray) -> np.ndarray:
    """Create a left and a right leaf for each parent."""
    nodes = create_roots(parents["tree"].repeat(2), parents.dtype)
    nodes["path"] = (2 * parents["path"][:, None] + (0, 1)).ravel()
    nodes["depth"] = parents["depth"].repeat(2) + 1
    return nodes


def concat_nodes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([nodes.view(np.uint8) for nodes in arrays]).view(
        arrays[0].dtype
    )


def concat_and_sort_nodes(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate node arrays and sort by tree, then path (level order)."""
    nodes = concat_nodes(arrays)
    return nodes.take(np.lexsort((nodes["path"], nodes["tree"])))


def attach_subtrees(nodes: np.ndarray, *subtrees: np.ndarray) -> np.ndarray:
    """Merge and sort `nodes` and `subtrees`; each subtree root replaces the leaf at its path."""
    merged = concat_and_sort_nodes(nodes, *subtrees)
    is_replaced = (merged["tree"][:-1] == merged["tree"][1:]) & (
        merged["path"][:-1] == merged["path"][1:]
    )
    return merged.compress(np.append(~is_replaced, True))


def split_by_tree(nodes: np.ndarray) -> list[np.ndarray]:
    """Split sorted nodes into one array per tree."""
    return np.split(nodes, np.flatnonzero(nodes["path"] == 1))[1:]


@dataclass(frozen=True)
class Router:
    """Vectorized tree traversal. Nodes are addressed by array index; a leaf points to itself."""

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: np.ndarray) -> "Router":
        """Build a router from entire trees whose nodes are sorted by tree and path."""
        depth = nodes["depth"].copy()
        feature = nodes["feature"].astype(np.intp)
        is_root, is_leaf = depth == 0, feature == LEAF
        router = cls(
            roots=np.flatnonzero(is_root),
            left=np.cumsum(is_root + 2 * ~is_leaf) - 2,
            feature=np.maximum(feature, 0),
            cut=nodes["cut"],
            depth=int(depth.max(initial=0)),
        )
        return router.stopping_at(is_leaf)

    def stopping_at(self, is_leaf: np.ndarray) -> "Router":
        """Return a copy that treats the nodes flagged in `is_leaf` as leaves."""
        leaf_idx = np.flatnonzero(is_leaf)
        left = self.left.copy()
        cut = self.cut.copy()
        left[leaf_idx] = leaf_idx
        cut[leaf_idx] = np.inf if cut.dtype.kind == "f" else np.iinfo(cut.dtype).max
        return replace(self, left=left, cut=cut)

    def descend(
        self, points: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each `points[row_idx[i]]`, starting from `node_idx[i]`."""
        values = points.ravel()
        offsets = row_idx * points.shape[1]
        for _ in range(min(self.depth, LEVELS_PER_PASS)):
            go_right = values.take(
                offsets + self.feature.take(node_idx)
            ) > self.cut.take(node_idx)
            node_idx = self.left.take(node_idx) + go_right
        if self.depth > LEVELS_PER_PASS:
            active = np.flatnonzero(self.left.take(node_idx) != node_idx)
            if len(active):
                node_idx[active] = self.descend(
                    points, row_idx[active], node_idx[active]
                )
        return node_idx

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of every point in every tree, with shape (n_trees, n_points)."""
        row_idx = np.tile(np.arange(len(points)), len(self.roots))
        leaf_idx = self.descend(points, row_idx, self.roots.repeat(len(points)))
        return leaf_idx.reshape(len(self.roots), len(points))
