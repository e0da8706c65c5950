"""Compute 64-bit SimHash fingerprints from word shingles."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_digest

from cabinwise.llm.parts import word_overlap_pattern, sum_over_chunks
from cabinwise.llm.text import Words, segment_sums

SEED = 42


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle, including duplicates, and the per-text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    normalized, word_starts = words.spaced()
    rows, starts = words.rows(), np.arange(len(words))
    text_ends = words.offsets[rows + 1]
    is_shingle_start = (starts + shingle_words <= text_ends) | (
        starts == words.offsets[rows]
    )
    starts = starts[is_shingle_start]
    ends = np.minimum(starts + shingle_words, text_ends[is_shingle_start])
    data = normalized.tobytes()
    spans = zip(word_starts[starts].data, (word_starts[ends] - 1).data)
    digests = b"".join([xxh64_digest(data[start:end], SEED) for start, end in spans])
    return np.frombuffer(digests, ">u8").astype(np.uint64), np.searchsorted(
        starts, words.offsets
    )


def _count_bit_votes(shingle_words: int, texts: pa.Array) -> np.ndarray:
    """Count ones minus zeros at each bit position across each text's shingle hashes."""
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    set_bit_counts = [
        segment_sums(hashes >> bit & 1, offsets, np.uint64) for bit in range(64)
    ]
    return (
        2 * np.column_stack(set_bit_counts).astype(np.int64) - np.diff(offsets)[:, None]
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased first. A text shorter than a shingle is treated as one shingle.
    Null texts and texts without words hash to zero. Very long texts are processed in chunks, and
    every shingle is still counted.
    """
    votes = sum_over_chunks(
        partial(_count_bit_votes, shingle_words),
        texts,
        word_overlap_pattern(shingle_words),
    )
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8").ravel()
