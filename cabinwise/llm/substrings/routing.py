"""Route each window of words to the one shard that may contain an earlier occurrence of it.

A window's *anchor* is its minimizer: the smallest hash of any `anchor_words` consecutive words in
it. Identical windows have the same anchor, and adjacent windows usually do. An anchor's *home* is
the document with the smallest id that contains it. Windows whose anchor appears in only one
document cannot be duplicates.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_set, count, floor, log, struct

from cabinwise.llm.groups import explode_salts, with_salt, salt_bitmask
from cabinwise.llm.text import Words, map_texts, find_run_bounds
from cabinwise.workspace import materialize_as_parquet

# Passages per anchor for each replica. Home documents of hot anchors are replicated across shards.
READERS_PER_REPLICA = 64
# The 64-bit golden ratio constant, an odd multiplier.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

ROUTED_SCHEMA = """
    doc_id bigint, text_hash bigint, start bigint, n_words bigint, text string,
    home bigint, copies bigint"""


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining subwindows that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * HASH_MULTIPLIER + second
    return mixed ^ mixed >> 29


def _anchor_runs(
    words: Words, window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Find the runs of consecutive windows in each text that share an anchor.

    Returns each run's row, the starting word indices of its first and last windows, and its anchor.
    """
    ngram_hashes = _rolling_reduce(words.hashes(), anchor_words, _combine_hashes)
    anchors = _rolling_reduce(ngram_hashes, window - anchor_words + 1, np.minimum)
    rows = words.rows()
    window_starts = np.flatnonzero(
        np.arange(len(words)) + window <= words.offsets[rows + 1]
    )
    run_starts, run_ends = find_run_bounds(rows[window_starts], anchors[window_starts])
    first = window_starts[run_starts]
    last = window_starts[run_ends - 1]
    return rows[first], first, last, anchors[first].view(np.int64)


def _list_anchors(
    window: int, anchor_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    rows, _, _, anchors = _anchor_runs(Words.of(batch["text"]), window, anchor_words)
    return (
        batch.drop_columns("text").take(rows).append_column("anchor", pa.array(anchors))
    )


def _split_passages(
    window: int, anchor_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Split passages into spans of consecutive windows routed to the same home document."""
    words = Words.of(batch["text"])
    rows, first, last, anchors = _anchor_runs(words, window, anchor_words)
    routes = batch["routes"].flatten()
    route_indices = pc.index_in(pa.array(anchors), routes.field("anchor"))
    home, n_replicas = (
        routes.field(name).take(route_indices).fill_null(0).to_numpy()
        for name in ("home", "copies")
    )
    run_starts, run_ends = find_run_bounds(rows, home, n_replicas)
    run_starts, run_ends = (
        run_starts[n_replicas[run_starts] > 0],
        run_ends[n_replicas[run_starts] > 0],
    )
    rows = rows[run_starts]
    first = first[run_starts]
    end = last[run_ends - 1] + window
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "start": batch["start"].to_numpy()[rows] + first - words.offsets[rows],
            "n_words": end - first,
            "text": words.passages(first, end),
            "home": home[run_starts],
            "copies": n_replicas[run_starts],
        }
    )


def _build_routes(passages: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Collect each passage's shared anchors, with their `home` and its replica count, `copies`."""
    passage_anchors = map_texts(
        passages.select("doc_id", "passage", "text"),
        partial(_list_anchors, window, anchor_words),
        "doc_id bigint, passage int, anchor bigint",
    )
    anchors = with_salt(materialize_as_parquet(passage_anchors), "doc_id")
    # Round down to a power of four so that adjacent anchors usually agree and passages stay long.
    n_replicas = F.pow(4, floor(log(4.0, ceil(count("*") / READERS_PER_REPLICA)))).cast(
        "long"
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("home"),
            F.max("doc_id").alias("last_holder"),
            n_replicas.alias("copies"),
            salt_bitmask(),
        )
        .filter("home < last_holder")
    )
    return (
        anchors.join(
            explode_salts(shared_anchors).hint("shuffle_hash"), ["anchor", "salt"]
        )
        .groupBy("doc_id", "passage")
        .agg(collect_set(struct("anchor", "home", "copies")).alias("routes"))
    )


def route_passages(passages: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return the spans of `passages` that may occur in another document, with `ROUTED_SCHEMA`.

    A passage is the `text` starting at word `start` of the document identified by `doc_id` and
    `text_hash`.
    """
    # Keeps route lists short when many texts share an id. Passages whose hashes collide share a list.
    passages = passages.withColumn("passage", F.hash("text_hash", "start"))
    routes = _build_routes(passages, window, anchor_words).hint("shuffle_hash")
    candidates = passages.join(routes, ["doc_id", "passage"])
    return map_texts(
        candidates, partial(_split_passages, window, anchor_words), ROUTED_SCHEMA
    )
