"""Gradient histogram construction and split finding for the trees of a boosting round.

A histogram has one row per reachable leaf, ordered by class and leaf. Each row concatenates the
bins of all features, with feature f starting at `bin_offsets[f]`. A bin packs the log-loss Hessian
sum (real) and gradient sum (imaginary) into a complex number, so one addition accumulates both.

Only one leaf of each sibling pair is built from samples. The other is derived by subtracting that
histogram from the parent's.
"""

import numpy as np

from cabinwise.learning.boosting.rounds import (
    NO_SPLIT,
    SPLIT_DTYPE,
    Round,
    class_probabilities,
)

# L2 penalty on leaf values, minimum Hessian sum per leaf, and minimum split gain.
L2_REGULARIZATION = 1.0
MIN_LEAF_HESSIAN = 1.0
MIN_GAIN = 1e-6

# Gradients are quantized to multiples of 2^-32, so sums below 2^21 are exact and order-independent.
GRADIENT_SCALE = 2**32

# Doubles near this value are 1 / GRADIENT_SCALE apart, so adding then subtracting it quantizes.
_ROUNDING_OFFSET = 1.5 * 2**52 / GRADIENT_SCALE


def _take_columns(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the last axis. Indices are always in range; wrapping is faster than bounds checks."""
    return values.take(indices, axis=-1, mode="wrap")


def _compute_gradients(
    probability: np.ndarray, is_true_class: np.ndarray
) -> np.ndarray:
    hessian = 1 - probability
    gradient = probability - is_true_class
    hessian *= probability
    hessian *= 2
    packed = np.empty(len(probability), complex)
    for raw, quantized in ((hessian, packed.real), (gradient, packed.imag)):
        raw += _ROUNDING_OFFSET
        np.subtract(raw, _ROUNDING_OFFSET, out=quantized)
    return packed


def class_gradients(labels: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
    """Compute the packed Hessians and gradients of all samples, one array per class."""
    class_probs = enumerate(class_probabilities(scores))
    return [
        _compute_gradients(probability, labels == label)
        for label, probability in class_probs
    ]


def _new_split_mask(trees: Round) -> np.ndarray:
    """Return a mask of the nodes that were split at the last level."""
    return trees.cut[:, trees.cut.shape[1] // 2 :] != NO_SPLIT


def select_smaller_siblings(trees: Round, probe: np.ndarray) -> np.ndarray:
    """Return a leaf mask selecting the roots, or each new split's child with fewer `probe` samples.

    These leaves are aggregated directly. The choice affects performance, not the final histogram.
    """
    if not trees.depth:
        return trees.reachable()
    is_split = _new_split_mask(trees)
    leaf_ids = (trees.leaves(label, probe) for label in range(len(is_split)))
    leaf_sizes = np.array(
        [np.bincount(ids, minlength=2**trees.depth) for ids in leaf_ids]
    )
    left, right = np.hsplit(leaf_sizes, 2)
    return np.hstack([is_split & (left <= right), is_split & (left > right)])


def complete_histogram(
    trees: Round, summed: np.ndarray, partial_hist: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Build the histogram of all leaves by subtracting the `summed` leaves from their parents."""
    reachable = trees.reachable()
    is_split = _new_split_mask(trees)
    left_indices, right_indices = np.hsplit(
        (np.cumsum(reachable) - 1).reshape(reachable.shape), 2
    )
    width = is_split.shape[1]
    label, leaf = np.nonzero(summed)
    left = left_indices[label, leaf % width]
    right = right_indices[label, leaf % width]
    hist = np.empty((reachable.sum(), *parents.shape[1:]), parents.dtype)
    hist[left_indices[reachable[:, :width]]] = parents
    hist[np.where(leaf < width, right, left)] = hist[left] - partial_hist
    hist[np.where(leaf < width, left, right)] = partial_hist
    return hist


def to_fixed_point(hist: np.ndarray) -> np.ndarray:
    """Convert a histogram to fixed-point integer pairs, so merging across tasks stays exact."""
    return (hist.view(float) * GRADIENT_SCALE).astype(np.int64)


def from_fixed_point(fixed_hist: np.ndarray) -> np.ndarray:
    return (fixed_hist / GRADIENT_SCALE).view(complex)


def empty_histogram(
    trees: Round, bin_offsets: np.ndarray, summed: np.ndarray | None = None
) -> np.ndarray:
    summed = trees.reachable() if summed is None else summed
    return np.zeros((summed.sum(), bin_offsets[-1]), complex)


def add_to_histogram(
    hist: np.ndarray,
    trees: Round,
    rows: np.ndarray,
    scores: np.ndarray,
    bin_offsets: np.ndarray,
    summed: np.ndarray | None = None,
    row_mask: np.ndarray | None = None,
    class_grads: list[np.ndarray] | None = None,
) -> None:
    """Accumulate `rows` (one bin array per feature, then the labels) into `hist` in place.

    If the `summed` leaf mask is given, the histogram covers only those leaves. `row_mask` selects
    the samples to include. Pass cached `class_gradients` as `class_grads` to avoid recomputation.
    """
    summed = trees.reachable() if summed is None else summed
    if not trees.depth:
        class_grads = class_grads or class_gradients(rows[-1], scores)
        if row_mask is not None:
            row_ids = np.flatnonzero(row_mask)
            rows, class_grads = _take_columns(rows, row_ids), [
                _take_columns(g, row_ids) for g in class_grads
            ]
        for first_bin, column in zip(bin_offsets, rows[:-1]):
            indices = column.astype(np.intp)
            for root_hist, gradients in zip(hist, class_grads):
                np.add.at(root_hist[first_bin:], indices, gradients)
        return
    leaf_slots = np.cumsum(summed, axis=1) * summed
    for label in np.flatnonzero(summed.any(axis=1)).tolist():
        slots = trees.leaves(label, rows, leaf_slots[label].tolist())
        row_ids = np.flatnonzero(
            slots > 0 if row_mask is None else (slots > 0) & row_mask
        )
        if class_grads:
            gradients = _take_columns(class_grads[label], row_ids)
        else:
            probability = class_probabilities(_take_columns(scores, row_ids))[label]
            gradients = _compute_gradients(
                probability, _take_columns(rows[-1], row_ids) == label
            )
        class_hist = hist[summed[:label].sum() :].ravel()
        leaf_offsets = _take_columns(
            np.arange(-1, summed.shape[1]) * bin_offsets[-1],
            _take_columns(slots, row_ids),
        )
        for first_bin, column in zip(
            bin_offsets.tolist(), _take_columns(rows[:-1], row_ids)
        ):
            indices = column.astype(np.intp)
            indices += leaf_offsets
            np.add.at(class_hist[first_bin:], indices, gradients)


def best_splits(
    hist: np.ndarray, bin_offsets: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Find the highest-gain split for each leaf, with Newton-step values for both children."""

    def leaf_gain(total: np.ndarray) -> np.ndarray:
        return total.imag**2 / (total.real + L2_REGULARIZATION)

    def leaf_value(total: np.ndarray) -> np.ndarray:
        return -learning_rate * total.imag / (total.real + L2_REGULARIZATION)

    cumulative = hist.copy()
    leaf_totals = hist[:, : bin_offsets[1]].sum(axis=1)
    # Each feature's bins sum to the leaf total, so this resets the cumulative sum at every feature.
    cumulative[:, bin_offsets[1:-1]] -= leaf_totals[:, None]
    best_bin = np.empty(len(hist), np.intp)
    gain = np.empty(len(hist))
    for leaf, left in enumerate(np.cumsum(cumulative, axis=1, out=cumulative)):
        right = leaf_totals[leaf] - left
        is_valid = np.minimum(left.real, right.real) >= MIN_LEAF_HESSIAN
        children_gain = (leaf_gain(left) + leaf_gain(right)) * is_valid
        best_bin[leaf] = children_gain.argmax()
        gain[leaf] = children_gain[best_bin[leaf]] - leaf_gain(leaf_totals[leaf])

    left = cumulative[np.arange(len(hist)), best_bin]
    is_split = gain > MIN_GAIN
    splits = np.empty(len(hist), SPLIT_DTYPE)
    splits["feature"] = np.searchsorted(bin_offsets, best_bin, side="right") - 1
    splits["cut"] = np.where(
        is_split, best_bin - bin_offsets[splits["feature"]], NO_SPLIT
    )
    splits["gain"] = np.where(is_split, gain, 0)
    splits["left"] = leaf_value(np.where(is_split, left, leaf_totals))
    splits["right"] = np.where(is_split, leaf_value(leaf_totals - left), 0)
    return splits


def add_tree_level(trees: Round, splits: np.ndarray) -> Round:
    """Add a level to a round's trees, given one split per reachable leaf in histogram order."""
    reachable = trees.reachable()
    level = np.zeros(reachable.shape, SPLIT_DTYPE)
    level["cut"] = NO_SPLIT
    level[reachable] = splits
    return trees.deepened(level)
