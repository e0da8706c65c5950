"""Code lengths under a static prediction by partial matching model (PPM, Moffat's method C).

Each byte is encoded in the longest observed context. Within a context, each observed byte is
weighted by its count and the escape symbol by the number of distinct observed bytes. An escape
backs off to the next shorter context, excluding the bytes already ruled out. The final fallback is
a uniform distribution over the remaining bytes.

An n-gram is a byte and its context, packed into an integer with the most recent byte in the lowest
bits. The context tree is implicit: dropping an n-gram's highest symbol gives its parent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cabinwise.llm.text import to_bytes

SYMBOL_BITS = 9
# Pads the context of the first bytes in a text.
START_SYMBOL = 256
MAX_ORDER = 63 // SYMBOL_BITS - 1


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its `order` preceding symbols, and the per-text offsets."""
    data, offsets = to_bytes(texts)
    starts = offsets[offsets < len(data)]
    shifted = data.astype(np.int16)
    ngrams = shifted.astype(np.int64)
    for lag in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[starts] = START_SYMBOL
        ngrams |= np.left_shift(shifted, SYMBOL_BITS * lag, dtype=np.int64)
    return ngrams, offsets


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * (order + 1)) - 1


def _lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `keys` found in `sorted_keys`, and the indices of the matches."""
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    found = sorted_keys[indices] == keys
    return found, indices[found]


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of one length, with the cost in bits of each observed byte and each escape.

    Escape costs are net of the bits saved by exclusion in the shorter context.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model of one language, built from the counts of its distinct full-order n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._depths: list[ContextLevel] = []
        parent_ngrams = np.arange(256)
        parent_probs = np.full(256, 1 / 256)
        for length in range(order + 1):
            observed, inverse = np.unique(
                _truncate_ngrams(ngrams, length), return_inverse=True
            )
            observed_counts = np.bincount(inverse, counts)
            contexts, context_idx, n_distinct = np.unique(
                observed >> SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, observed_counts) + n_distinct
            probs = observed_counts / totals[context_idx]
            parent_idx = np.searchsorted(
                parent_ngrams, _truncate_ngrams(observed, max(length - 1, 0))
            )
            remaining_mass = 1 - np.bincount(context_idx, parent_probs[parent_idx])
            escape_bits = np.log2(totals / n_distinct * remaining_mass)
            self._depths.append(
                ContextLevel(observed, -np.log2(probs), contexts, escape_bits)
            )
            parent_ngrams, parent_probs = observed, probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._depths))):
            keys = _truncate_ngrams(ngrams[pending], length)
            found, indices = _lookup_sorted(level.grams, keys)
            bits[pending[found]] += level.gram_bits[indices]
            pending = pending[~found]
            escaped, indices = _lookup_sorted(
                level.contexts, keys[~found] >> SYMBOL_BITS
            )
            bits[pending[escaped]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits
