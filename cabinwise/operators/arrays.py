"""Convert between Spark's Arrow batches and NumPy arrays within tasks."""

import io
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a 1-D array, or to a 2-D array if it holds equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).ravel())
    if values.ndim == 1:
        return flat
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, flat)


def to_record_batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: to_arrow(values) for name, values in columns.items()})


def records_to_table(records: np.ndarray) -> pa.Table:
    return pa.table({name: to_arrow(records[name]) for name in records.dtype.names})


def table_to_records(table: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Convert a table to a structured array, zero-filling fields with no matching column."""
    records = np.zeros(table.num_rows, dtype)
    for name in table.column_names:
        if name in dtype.names and table.num_rows:
            records[name] = to_numpy(table[name])
    return records


def dtype_to_spark_schema(dtype: np.dtype) -> StructType:
    return from_arrow_schema(records_to_table(np.zeros(0, dtype)).schema)


def group_batches(batches: Iterable[Batch], chunk_size: int) -> Iterator[list[Batch]]:
    """Slice and regroup batches into chunks of `chunk_size` rows. The last chunk may be smaller."""
    chunk, remaining = [], chunk_size
    for batch in batches:
        while len(batch) >= remaining:
            yield [*chunk, batch[:remaining]]
            batch = batch[remaining:]
            chunk = []
            remaining = chunk_size
        chunk.append(batch)
        remaining -= len(batch)
    if remaining < chunk_size:
        yield chunk


def iter_tables(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Iterate over the batches as non-empty tables of at most `chunk_size` rows."""
    return map(pa.Table.from_batches, group_batches(batches, chunk_size))


def pack(values: np.ndarray) -> bytes:
    """Serialize an array to NumPy's `.npy` format, which Spark treats as an opaque binary value."""
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()


def unpack(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(content))


def iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows of serialized arrays, converting one at a time because they are large."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()


def to_single_row_batch(**values: int | bytes) -> pa.RecordBatch:
    """Build a single-row batch with binary columns for serialized arrays and int32 for the rest."""
    types = {
        name: pa.binary() if type(v) is bytes else pa.int32()
        for name, v in values.items()
    }
    return pa.RecordBatch.from_pylist([values], pa.schema(types))
