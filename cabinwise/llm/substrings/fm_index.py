"""Matching statistics via FM-index backward search (based on Ohlebusch et al., 2010).

The index stores neither the text nor the suffix array, only the Burrows-Wheeler transform (in a
wavelet tree) and the longest common prefix (LCP) array.
"""

import numpy as np

from cabinwise.llm.substrings.wavelet import WaveletTree

# Separates passages and represents out-of-vocabulary words. It never matches.
SEPARATOR = 0
# Long queries are split into lanes of this many symbols, which are searched in lockstep.
LANE = 192
BRANCHING_FACTOR = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text` by prefix doubling."""
    rank, prefix_length = text.astype(np.int64) + 1, 1
    while True:
        keys = rank << 32
        keys[:-prefix_length] |= rank[prefix_length:]
        suffix_array = np.argsort(keys)
        rank[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=0) != 0)
        if rank[suffix_array[-1]] == len(text):
            return suffix_array
        prefix_length *= 2


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Build the LCP array, capped at `max_length`, with a 0 sentinel at both ends."""
    padded = np.append(text, -1)
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(max_length))
    rows = np.arange(1, len(text))
    for offset in range(max_length):
        rows = rows[
            padded[suffix_array[rows - 1] + offset]
            == padded[suffix_array[rows] + offset]
        ]
        lcp[rows] += 1
    return lcp


class _RangeMinTree:
    """Range-minimum tree for finding the next value below a threshold. Values must end with 0."""

    def __init__(self, values: np.ndarray) -> None:
        self._blocks = np.pad(values, (0, -len(values) % BRANCHING_FACTOR)).reshape(
            -1, BRANCHING_FACTOR
        )
        self._above = (
            _RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._blocks.ravel()[indices]

    def first_below(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(starts, BRANCHING_FACTOR)
        is_below = (self._blocks[block] < thresholds[:, None]) & (
            np.arange(BRANCHING_FACTOR) >= offset[:, None]
        )
        if (not_found := ~is_below.any(axis=1)).any():
            block[not_found] = self._above.first_below(
                block[not_found] + 1, thresholds[not_found]
            )
            is_below[not_found] = (
                self._blocks[block[not_found]] < thresholds[not_found, None]
            )
        return block * BRANCHING_FACTOR + is_below.argmax(axis=1)


class FmIndex:
    """FM-index over symbols ending with `SEPARATOR`. Match lengths are capped at `max_length`."""

    def __init__(self, text: np.ndarray, max_length: int) -> None:
        suffix_array = build_suffix_array(text)
        lcp = _build_lcp_array(text, suffix_array, max_length)
        self._size, self._longest = len(text), max_length
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = _RangeMinTree(lcp)
        self._shared_reversed = _RangeMinTree(lcp[::-1])

    def _extend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Prepend a symbol to each match and return the new suffix array intervals."""
        ranks = self._transform.rank(np.tile(symbols, 2), intervals.ravel())
        return self._transform.smaller[symbols] + ranks.reshape(2, -1)

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and the length of its common prefix."""
        low, high = intervals
        lengths = np.maximum(self._shared[low], self._shared[high])
        thresholds = np.maximum(lengths, 1)
        low = self._size - self._shared_reversed.first_below(
            self._size - low, thresholds
        )
        high = self._shared.first_below(high, thresholds)
        return np.where(lengths > 0, [low, high], [[0], [self._size]]), lengths

    def matching_statistics(self, query: np.ndarray) -> np.ndarray:
        """Return the capped length of the longest match starting at each position of `query`."""
        match_lengths = np.zeros(len(query), np.int32)
        full_interval = np.array([[0], [self._size]])
        lane_start = np.arange(0, len(query), LANE)
        position = np.minimum(lane_start + LANE + self._longest - 1, len(query)) - 1
        intervals = np.repeat(full_interval, len(lane_start), axis=1)
        length = np.zeros_like(lane_start)
        while len(position):
            symbol = query[position]
            is_known = symbol != SEPARATOR
            extended = np.where(
                is_known, self._extend(symbol, intervals), full_interval
            )
            length = np.minimum(length + 1, self._longest) * is_known
            if (failed := extended[0] == extended[1]).any():
                extended[:, failed], length[failed] = self._shorten(
                    intervals[:, failed]
                )
            should_record = ~failed & (position < lane_start + LANE)
            match_lengths[position[should_record]] = length[should_record]
            position = position - ~failed
            active = position >= lane_start
            position = position[active]
            lane_start = lane_start[active]
            length = length[active]
            intervals = extended[:, active]
        return match_lengths
