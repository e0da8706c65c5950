"""Process very long texts in chunks, with the same results as processing them whole.

A task's arrays use tens of bytes per byte of text, so a single book-length row could exhaust
executor memory. Such texts are split into overlapping chunks, where each overlap is a regex match
on the text's UTF-8 bytes.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabinwise.llm.text import SLICE_BYTES, from_bytes, to_bytes

CHUNK_BYTES = SLICE_BYTES

OverlapPattern = re.Pattern[bytes]


def word_overlap_pattern(count: int) -> OverlapPattern:
    """Return a pattern matching `count` whole words and the whitespace between them."""
    return re.compile(rb"(?<=\s)\S++(?:\s++\S++){%d}" % (count - 1))


def character_overlap_pattern(count: int) -> OverlapPattern:
    return re.compile(rb"(?:[^\x80-\xBF][\x80-\xBF]*+){%d}" % count)


def needs_chunking(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() > CHUNK_BYTES


def split_into_chunks(
    text: pa.Array, overlap_pattern: OverlapPattern
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield each chunk of a single text with its trailing overlap; the last overlap is empty.

    A chunk ends with the first overlap after `CHUNK_BYTES`. All are zero-copy views of the text.
    """
    data, start = to_bytes(text)[0], 0

    def slice_text(begin: int, end: int) -> pa.Array:
        return from_bytes(data[begin:end], np.array([0, end - begin]))

    while match := overlap_pattern.search(data.data, start + CHUNK_BYTES):
        yield slice_text(start, match.end()), slice_text(*match.span())
        start = match.start()
    yield slice_text(start, len(data)), slice_text(0, 0)


def sum_over_chunks(
    sum_fn: Callable[[pa.Array], np.ndarray],
    texts: pa.Array,
    overlap_pattern: OverlapPattern,
) -> np.ndarray:
    """Compute `sum_fn(texts)`, one row of sums per text, processing long texts in chunks.

    No summed term may need more context than an overlap holds. A long text's result is the sum
    over its chunks minus the sum over its overlaps, which cancels both double counting and any
    edge effects at chunk boundaries.
    """
    is_long = needs_chunking(texts)
    sums = sum_fn(pc.if_else(is_long, "", texts) if is_long.any() else texts)
    for row in np.flatnonzero(is_long):
        chunks = split_into_chunks(texts.slice(row, 1), overlap_pattern)
        sums[row] = sum(
            sum_fn(chunk)[0] - sum_fn(overlap)[0] for chunk, overlap in chunks
        )
    return sums
