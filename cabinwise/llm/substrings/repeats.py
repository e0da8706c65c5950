"""Find and remove words covered by a window that also occurs in an earlier document.

Searching every shard for every document would be quadratic in the corpus size, so each window is
first routed to the earliest document that may contain it. A window that doesn't match there may
still be duplicated among later documents, so it is rerouted by the hash of all its words. Each pass
resolves at least the earliest document for every anchor, so no duplicates are missed, even when
hashes collide.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from cabinwise.llm.substrings.routing import route_passages
from cabinwise.llm.substrings.shards import search_shards
from cabinwise.llm.text import (
    Words,
    from_bytes,
    map_texts,
    lengths_to_offsets,
    row_identity,
    find_run_bounds,
    segment_sums,
    to_bytes,
)
from cabinwise.session import SHUFFLE_CLEANUP_SETTINGS, defaulting
from cabinwise.workspace import materialize_as_parquet

SHARD_WORDS = 1 << 20
TRIMMED_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint,
    removed array<struct<start: bigint, end: bigint>>, text string"""


def find_repeats(
    docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Find the word spans [`start`, `end`) whose windows occur in the earlier document `home`.

    Spans are keyed by `doc_id` and `text_hash` and may overlap. `shard_words` is the target number
    of words per shard.
    """
    passages = docs.select(*row_identity(), lit(0).cast("long").alias("start"), "text")
    passages = passages.filter(col("doc_id").isNotNull())
    anchor_words, matches = math.ceil(window / 3), []
    while True:
        with defaulting(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            routed = materialize_as_parquet(
                route_passages(passages, window, anchor_words)
            )
        n_shards = math.ceil(
            (routed.agg(F.sum("n_words")).first()[0] or 1) / shard_words
        )
        search_results = materialize_as_parquet(search_shards(routed, window, n_shards))
        matches.append(search_results.filter(col("text").isNull()).drop("text"))
        passages = search_results.filter(col("text").isNotNull()).drop("end", "home")
        anchor_words = window
        if passages.isEmpty():
            return reduce(DataFrame.unionByName, matches)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _trim_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    repeats = batch["repeats"].flatten()
    base_offsets = np.repeat(
        words.offsets[:-1], batch["repeats"].value_lengths().fill_null(0)
    )
    starts, ends = (
        base_offsets + repeats.field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = _coverage_mask(starts, ends, len(words))
    rows = words.rows()

    run_starts, ends = find_run_bounds(rows, is_removed)
    run_starts, ends = run_starts[is_removed[run_starts]], ends[is_removed[run_starts]]
    rows = rows[run_starts]
    span_offsets = np.searchsorted(run_starts, words.offsets)
    spans = pa.StructArray.from_arrays(
        [run_starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
    )

    data, text_offsets = to_bytes(batch["text"])
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], text_offsets[rows + 1]
    )
    trimmed_offsets = (
        text_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts(),
            "n_removed": segment_sums(ends - run_starts, span_offsets, np.int64),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "text": from_bytes(
                data[~_coverage_mask(byte_starts, byte_ends, len(data))],
                trimmed_offsets,
            ),
        }
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from each `text` every window that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row with `TRIMMED_SCHEMA`: `removed` lists the removed word spans and
    `text` is the remaining text. Each word is removed together with its trailing whitespace.
    Windows are matched against the original input, and repeats within a single document are kept.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id have no ordering, so they keep all their words and don't affect other rows.
    """
    repeats = (
        find_repeats(docs, window, shard_words)
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(struct("start", "end")).alias("repeats"))
    )
    docs_with_repeats = docs.select(*row_identity(), "text").join(
        repeats.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    return map_texts(docs_with_repeats, _trim_batch, TRIMMED_SCHEMA)
