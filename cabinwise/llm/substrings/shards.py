"""Index each shard's home passages and probe the index with passages from later documents."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cabinwise.llm.substrings.fm_index import SEPARATOR, FmIndex
from cabinwise.llm.text import Words, find_run_bounds, slice_batches

STREAMED_BYTES = 4 << 20

# One row per word span. `text` is null if the span matched in `home`; otherwise it is unresolved.
SEARCH_RESULT_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint, home bigint, text string"


class ShardIndex:
    """FM-index over a shard's passages, with one symbol per distinct word."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        words = Words.of(texts)
        self._window = window
        self._vocabulary = words.strings().unique()
        self._index = FmIndex(self._symbols(words), window)

    def _symbols(self, words: Words) -> np.ndarray:
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        return np.insert(symbols, words.offsets[1:], SEPARATOR)

    def search(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Split the passages into spans of matched and unmatched windows."""
        words = Words.of(passages["text"])
        match_lengths = self._index.matching_statistics(self._symbols(words))
        rows = words.rows()
        window_starts = np.flatnonzero(
            np.arange(len(words)) + self._window <= words.offsets[rows + 1]
        )
        rows = rows[window_starts]
        matched = match_lengths[window_starts + rows] >= self._window
        run_starts, run_ends = find_run_bounds(rows, matched)
        rows = rows[run_starts]
        start = window_starts[run_starts]
        end = window_starts[run_ends - 1] + self._window
        shift = passages["start"].to_numpy()[rows] - words.offsets[rows]
        return pa.record_batch(
            {
                "doc_id": passages["doc_id"].take(rows),
                "text_hash": passages["text_hash"].take(rows),
                "start": start + shift,
                "end": end + shift,
                "home": passages["home"].take(rows),
                "text": pc.if_else(
                    matched[run_starts], None, words.passages(start, end)
                ),
            }
        )


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        shard = batch["shard"].to_numpy()
        is_streamed = np.asarray(batch["streamed"])
        for start, end in zip(*find_run_bounds(shard, is_streamed)):
            yield (shard[start], is_streamed[start]), batch.slice(start, end - start)


def _search_partition(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, is_streamed), keyed_batches in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        passages = map(itemgetter(1), keyed_batches)
        if not is_streamed:
            index = ShardIndex(
                pa.concat_arrays([batch["text"] for batch in passages]), window
            )
        else:
            yield from map(index.search, slice_batches(passages, STREAMED_BYTES))


def search_shards(routed: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Match routed passages against their home documents, returning `SEARCH_RESULT_SCHEMA` rows.

    Home documents are hash-partitioned into shards. A heavily queried one is replicated across
    several shards, which split its queries. Only home documents are indexed, so index size does
    not grow with the number of duplicates.
    """
    n_replicas = least("copies", lit(n_shards))
    is_streamed = col("doc_id") != col("home")
    assigned_replica = array(pmod(xxhash64("doc_id"), n_replicas))
    replica_ids = when(is_streamed, assigned_replica).otherwise(
        sequence(lit(0), n_replicas - 1)
    )
    shard = (pmod(xxhash64("home"), lit(n_shards)) + col("copy")) % n_shards
    return (
        routed.withColumn("copy", explode(replica_ids))
        .withColumns({"shard": shard.cast("int"), "streamed": is_streamed})
        .drop("copy", "copies", "n_words")
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "streamed")
        .mapInArrow(partial(_search_partition, window), SEARCH_RESULT_SCHEMA)
    )
