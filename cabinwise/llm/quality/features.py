"""Hashed text features: word unigrams, word bigrams, and character n-grams within words."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabinwise.llm.parts import (
    character_overlap_pattern,
    word_overlap_pattern,
    sum_over_chunks,
)
from cabinwise.llm.text import Words, lengths_to_offsets, segment_sums, to_bytes

# Odd 32-bit multiplier derived from the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Features = tuple[np.ndarray, np.ndarray]


def _word_features(texts: pa.Array) -> Iterator[Features]:
    """Yield word unigram and bigram hashes.

    A bigram's hash is the difference of its word hashes, so all doubled words map to one feature.
    """
    words = Words.of(texts)
    hashes = words.hashes().astype(np.uint32)
    rows = words.rows()
    yield hashes, words.offsets
    bigram_starts = np.flatnonzero(rows[:-1] == rows[1:])
    yield np.diff(hashes)[bigram_starts], np.searchsorted(bigram_starts, words.offsets)


def _character_features(texts: pa.Array, lengths: range) -> Iterator[Features]:
    """Yield each word's character n-gram hashes, with adjacent whitespace as boundary markers."""
    padded = pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    data, _ = to_bytes(padded)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    in_word = (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    hashes = code_points[:-1] * HASH_MULTIPLIER + code_points[1:]
    is_valid = in_word[:-1] | in_word[1:]
    for length in range(2, lengths.stop):
        if length in lengths:
            starts = np.flatnonzero(is_valid)
            yield hashes[starts], np.searchsorted(starts, offsets)
        hashes = hashes[:-1] * HASH_MULTIPLIER + code_points[length:]
        is_valid = is_valid[:-1] & in_word[length - 1 : -1]


def _hash_to_buckets(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    return (hashes ^ hashes >> 15) * HASH_MULTIPLIER >> 32 - bucket_bits


def hashed_features(
    texts: pa.Array, bucket_bits: int, ngram_lengths: range
) -> Iterator[Features]:
    """For each feature type, yield the bucket of every occurrence and the per-text offsets."""
    for hashes, offsets in (
        *_word_features(texts),
        *_character_features(texts, ngram_lengths),
    ):
        yield _hash_to_buckets(hashes, bucket_bits), offsets


def mean_values(
    texts: pa.Array, values: np.ndarray, bucket_bits: int, ngram_lengths: range
) -> np.ndarray:
    """Return the mean of the bucket `values` per text and feature type, or 0 if there are none."""

    def compute_sums_and_counts(
        feature_fn: Callable[[pa.Array], Iterator[Features]], texts: pa.Array
    ) -> np.ndarray:
        stats_by_type = [
            (
                segment_sums(
                    values.take(_hash_to_buckets(hashes, bucket_bits)), offsets
                ),
                np.diff(offsets),
            )
            for hashes, offsets in feature_fn(texts)
        ]
        return np.transpose(stats_by_type)

    ngram_fn = partial(_character_features, lengths=ngram_lengths)
    extractors = [
        (_word_features, word_overlap_pattern(2)),
        (ngram_fn, character_overlap_pattern(ngram_lengths.stop)),
    ]
    stats = [
        sum_over_chunks(partial(compute_sums_and_counts, fn), texts, pattern)
        for fn, pattern in extractors
    ]
    sums, counts = np.concatenate(stats, axis=2).swapaxes(0, 1)
    return sums / np.maximum(counts, 1)
