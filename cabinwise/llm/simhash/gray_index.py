"""Find pairs of 64-bit codes within a Hamming distance without an all-pairs comparison.

Codes that are adjacent in Gray order share most of their leading bits. The index is a binary tree
in which each node stores the bits common to all its codes that no ancestor already stores. The
search traverses pairs of nodes, accumulates a lower bound on their distance, and prunes a pair of
subtrees once that bound exceeds the maximum distance (based on Tang et al., EDBT 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class IndexLevel:
    """One tree level: a mask of the bits first fixed at each node, and the values of those bits."""

    mask: np.ndarray
    pattern: np.ndarray


def build_index(codes: np.ndarray, depth: int) -> list[IndexLevel]:
    """Build the index levels, root first, for at most `2 ** depth` codes, ideally in Gray order.

    Node `n` has children `2n` and `2n + 1`. The leaves are the codes themselves.
    """
    common_mask = ~np.zeros_like(codes)
    sample_codes = codes
    levels = []
    for _ in range(depth):
        left = np.arange(0, len(common_mask), 2)
        right = np.minimum(left + 1, len(common_mask) - 1)
        parent_mask = (
            common_mask[left]
            & common_mask[right]
            & ~(sample_codes[left] ^ sample_codes[right])
        )
        node_mask = common_mask & ~parent_mask[np.arange(len(common_mask)) // 2]
        levels.append(IndexLevel(node_mask, sample_codes & node_mask))
        common_mask = parent_mask
        sample_codes = sample_codes[left]
    return [IndexLevel(common_mask, sample_codes & common_mask), *reversed(levels)]


def find_close_pairs(
    codes: np.ndarray,
    other_codes: np.ndarray | None,
    max_distance: int,
    match_mask: int = 0,
) -> Iterator[np.ndarray]:
    """Yield batches of close pairs as indices into `codes` and `other_codes`.

    Two codes are close if they agree on the bits in `match_mask` and differ in at most
    `max_distance` bits. If `other_codes` is None, each pair within `codes` is yielded once.
    """
    sides = [codes] if other_codes is None else [codes, other_codes]
    depth = (max(map(len, sides)) - 1).bit_length()
    indexes = [build_index(side, depth) for side in sides]
    # For both sides of each pair, track the node and the mask and pattern accumulated on its path.
    stack = [(0, np.zeros((2, 1), np.intp), *np.zeros((2, 2, 1), np.uint64))]
    while stack:
        level, nodes, masks, patterns = stack.pop()
        for side in (0, -1):
            masks[side] |= indexes[side][level].mask[nodes[side]]
            patterns[side] |= indexes[side][level].pattern[nodes[side]]
        diff_bits = (patterns[0] ^ patterns[1]) & masks[0] & masks[1]
        is_close = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & match_mask == 0
        )
        if level == depth:
            yield nodes[
                :, is_close & (nodes[0] < nodes[1]) if other_codes is None else is_close
            ]
            continue
        parents = np.repeat(np.flatnonzero(is_close), 4)
        children = 2 * nodes[:, parents] + np.tile(
            [[0, 0, 1, 1], [0, 1, 0, 1]], is_close.sum()
        )
        level_sizes = [[len(indexes[side][level + 1].mask)] for side in (0, -1)]
        is_valid = (children < level_sizes).all(axis=0)
        if other_codes is None:
            is_valid &= children[0] <= children[1]
        parents = parents[is_valid]
        children = children[:, is_valid]
        for start in range(0, len(parents), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            batch_parents = parents[batch]
            stack.append(
                (
                    level + 1,
                    children[:, batch],
                    masks[:, batch_parents],
                    patterns[:, batch_parents],
                )
            )
