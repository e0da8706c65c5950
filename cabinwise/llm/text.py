"""Word and whitespace utilities, as column expressions and as array operations within tasks.

Whitespace means the six ASCII whitespace characters, and a word is a run of any other characters.
Null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_replace,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cabinwise.workspace import distribute_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any run of whitespace except a single space, which doesn't need replacing.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Limits the text a task processes at once, since its arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(coalesce(text, lit("")), IRREGULAR_WHITESPACE_PATTERN, " ")


def word_count(text: Column | str) -> Column:
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def row_identity() -> tuple[Column, Column]:
    """Return `doc_id` and `text_hash`, which identify documents even with null or duplicate ids."""
    return col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices of about `target_bytes` of `text`."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in zip(*find_run_bounds(cumulative_bytes // target_bytes)):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to size-limited batches of `df`, which must have a `text` column."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, slice_batches(batches)), schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-limited batches of texts.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice for a row.
    """
    distribute_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return arrow_udf(apply, result_type).asNondeterministic()


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets; the inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts.

    Each word is `data[start:end]`. `offsets` holds the index of each text's first word, followed by
    the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = to_bytes(texts)
        in_word = np.pad(_is_word_byte(data), 1)
        word_after = in_word[1:]
        word_before = in_word[:-1]
        is_boundary = word_after != word_before
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & word_after)
        ends = np.flatnonzero(is_boundary & word_before)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def strings(self) -> pa.Array:
        return from_bytes(
            self.data[_is_word_byte(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        encoded = self.strings().cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and their offsets."""
        return to_bytes(pc.binary_join_element_wise(self.strings(), "", " "))

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each word span, from `starts` (inclusive) to `ends` (exclusive)."""
        spans = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array(
            [self.data[start:end].tobytes() for start, end in spans], pa.string()
        )
