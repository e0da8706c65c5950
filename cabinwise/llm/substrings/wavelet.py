"""A wavelet tree that compresses a sequence to roughly its entropy and supports rank queries."""

import numpy as np

from cabinwise.llm.text import lengths_to_offsets

LEAF = -1


class BitVector:
    """Packed bit vector that stores a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.uint32
        )

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """Wavelet tree over an alphabet of at least two symbols, numbered from 0.

    Each node splits its symbol range to balance frequencies, so frequent symbols are near the root.
    It stores one bit per occurrence to indicate the left or right child.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, n_nodes = [], 1
        while len(low):
            median = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) // 2
            )
            middle = np.clip(median, low + 1, high - 1)
            sizes = self.smaller[high] - self.smaller[low]
            node = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
            goes_right = sequence >= middle[node]
            low = np.column_stack([low, middle])
            high = np.column_stack([middle, high])
            is_internal = (high - low > 1).ravel()
            children = np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, LEAF)
            levels.append((goes_right, sizes, middle, children))
            child = 2 * node + goes_right
            active = is_internal[child]
            sequence = sequence[active][np.argsort(child[active], kind="stable")]
            low = low.ravel()[is_internal]
            high = high.ravel()[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        bits, sizes, self._middle, self._children = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self._start = lengths_to_offsets(sizes)
        self._ones_before = self.bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        counts = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.intp)
        while len(query_ids):
            goes_right = symbols >= self._middle[node]
            ones = (
                self.bits.rank(self._start[node] + positions) - self._ones_before[node]
            )
            counts[query_ids] = positions = np.where(goes_right, ones, positions - ones)
            node = self._children[2 * node + goes_right]
            active = np.flatnonzero(node != LEAF)
            query_ids = query_ids[active]
            node = node[active]
            symbols = symbols[active]
            positions = positions[active]
        return counts
