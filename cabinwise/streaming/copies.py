"""Deduplication for streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, regardless of how often or how late duplicates arrive.

    Streaming deduplication shuffles every duplicate to the task that holds its key's state. Each
    Arrow batch is deduplicated before the shuffle so that a burst of retries doesn't cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"place": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )
