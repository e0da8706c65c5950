"""Array representation of a boosting round's trees, and scoring of binned rows."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Leaf indices must fit in one byte.
MAX_DEPTH = 8

# Sentinel threshold for an unsplit node: no bin exceeds it, so every row goes left.
NO_SPLIT = 255

# A leaf's split and the values of its two children.
SPLIT_DTYPE = np.dtype(
    [("feature", "u1"), ("cut", "u1"), ("gain", "f4"), ("left", "f4"), ("right", "f4")]
)


class Round(NamedTuple):
    """One complete binary tree per class; the first axis of each array is the class.

    The 2^d nodes of level d start at index 2^d - 1. A row at node i moves to node i of the next
    level, or to node i + 2^d if its bin for the node's `feature` exceeds the `cut` threshold.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, n_classes: int) -> "Round":
        nodes = np.zeros((n_classes, 0), SPLIT_DTYPE)
        return cls(
            nodes["feature"],
            nodes["cut"],
            nodes["gain"],
            np.zeros((n_classes, 1), "f4"),
        )

    @property
    def depth(self) -> int:
        return self.cut.shape[1].bit_length()

    def reachable(self) -> np.ndarray:
        """Return a mask of reachable leaves: the first leaf, plus one for every split node."""
        return np.hstack([np.ones((len(self.cut), 1), bool), self.cut != NO_SPLIT])

    def of_class(self, label: int) -> "Round":
        return Round(*(arr[label : label + 1] for arr in self))

    def deepened(self, splits: np.ndarray) -> "Round":
        """Return the trees extended by one level, given a split for each leaf."""
        return Round(
            np.hstack([self.feature, splits["feature"]]),
            np.hstack([self.cut, splits["cut"]]),
            np.hstack([self.gain, splits["gain"]]),
            np.hstack([splits["left"], splits["right"]]),
        )

    def leaves(
        self,
        label: int,
        columns: np.ndarray,
        leaf_codes: Sequence[int] = range(2**MAX_DEPTH),
    ) -> np.ndarray:
        """Return each row's leaf index in one class's tree, mapped to a byte by `leaf_codes`.

        `columns` holds one array of bin indices per feature.
        """
        codes = _select_leaf_values(
            self.feature[label].tolist(), self.cut[label].tolist(), leaf_codes, columns
        )
        return (
            np.full(columns.shape[1], codes, np.uint8)
            if isinstance(codes, int)
            else codes
        )


def _select_leaf_values(
    features: list[int],
    thresholds: list[int],
    leaf_codes: Sequence[int],
    columns: np.ndarray,
    node: int = 0,
    width: int = 1,
) -> np.ndarray | int:
    """Return the code of the leaf that each row reaches from `node`, on a level of `width` nodes.

    Vectorized byte arithmetic over all rows at every node is faster than per-row node lookups.
    """
    if (node_idx := width - 1 + node) >= len(thresholds):
        return leaf_codes[node]
    left = _select_leaf_values(
        features, thresholds, leaf_codes, columns, node, 2 * width
    )
    if thresholds[node_idx] == NO_SPLIT:
        return left
    delta = _select_leaf_values(
        features, thresholds, leaf_codes, columns, node + width, 2 * width
    )
    delta -= left
    if isinstance(delta, int) and not (delta := delta % 256):
        return left
    codes = (columns[features[node_idx]] > thresholds[node_idx]).view(np.uint8)
    codes *= delta
    codes += left
    return codes


def add_scores(
    scores: np.ndarray, rounds: Iterable[Round], columns: np.ndarray
) -> np.ndarray:
    """Return a copy of `scores`, shaped (n_classes, n_rows), plus the leaf values of `rounds`."""
    scores = scores.copy()
    for trees in rounds:
        for label, leaf_values in enumerate(trees.value):
            scores[label] += leaf_values.take(trees.leaves(label, columns), mode="wrap")
    return scores


def class_probabilities(scores: np.ndarray) -> np.ndarray:
    """Compute the softmax over the class axis (axis 0) of `scores`, in double precision."""
    probabilities = np.subtract(scores, scores.max(axis=0), dtype=float)
    np.exp(probabilities, out=probabilities)
    probabilities /= probabilities.sum(axis=0)
    return probabilities
