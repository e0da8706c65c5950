"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Each source is repeated in full as many times as fits in its target. The remainder is filled with
documents whose hash is below a per-source threshold. Thresholds are found from histograms of word
counts by hash bucket, so documents are never sorted. Samples are nested: a larger target yields a
superset of a smaller one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cabinwise.llm.positions import with_positions
from cabinwise.llm.text import word_count
from cabinwise.operators.joins import BROADCAST_THRESHOLD_BYTES
from cabinwise.workspace import materialize_as_parquet

SAMPLING_HASH_BITS = 60
BUCKET_BITS = 12
# Estimated broadcast size of one source's row, excluding its name.
SOURCE_ROW_BYTES = 128
# `monotonically_increasing_id` starts each partition at a multiple of this value.
IDS_PER_PARTITION = 1 << 33


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using `default` for unlisted and null sources."""
    weight_map = create_map(*(lit(item) for pair in weights.items() for item in pair))
    return coalesce(weight_map[col("source")], lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    return lit(list(weights))[col("position") % len(weights)]


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`."""
    return struct("source").alias("key")


def _draw(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - SAMPLING_HASH_BITS).alias("draw")


def _summarize_sources(
    doc_sizes: DataFrame, weight: Column, max_repeats: int
) -> DataFrame:
    """Materialize one row per `source` with its `source_size`, `weight` and target `cap`."""
    sort_key = asc_nulls_last("source")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sorted_sources = materialize_as_parquet(
        source_sizes.repartitionByRange(sort_key)
        .sortWithinPartitions(sort_key)
        .withColumn("part", spark_partition_id())
        .withColumn("local_offset", monotonically_increasing_id() % IDS_PER_PARTITION)
    )
    limits = {"weight": weight.cast("double"), "cap": col("source_size") * max_repeats}
    return materialize_as_parquet(
        with_positions(sorted_sources, lit(1)).withColumns(limits)
    )


def _words_per_weight(sources: DataFrame, fraction: float) -> float:
    """Find the words per unit weight at which the capped targets sum to `fraction` of all words.

    Each iteration redistributes the excess from capped sources, so the scale never decreases.
    """
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = col("cap") < col("weight") * scale
        remaining = F.sum("source_size") * fraction - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        next_scale = try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        n_capped, next_scale = sources.agg(count_if(is_capped), next_scale).first()
        if n_capped == prev_n_capped or next_scale is None:
            return scale
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def _compute_targets(sources: DataFrame, fraction: float) -> DataFrame:
    """Compute each source's target as full `passes` plus a remaining word `budget`."""
    uncapped_target = coalesce(
        col("weight") * _words_per_weight(sources, fraction), lit(0.0)
    )
    return (
        sources.withColumn("target", least(uncapped_target, col("cap").cast("double")))
        .withColumn("words", F.round("target").cast("long"))
        .select(
            _source_join_key(),
            "source_size",
            "target",
            expr("words div greatest(source_size, 1)").alias("passes"),
            expr("words % greatest(source_size, 1)").alias("budget"),
        )
    )


def _join_hint(sources: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a broadcast hint for per-source tables if they are small enough, else a no-op."""
    row_bytes = coalesce(octet_length("key.source"), lit(0)) + SOURCE_ROW_BYTES
    total_bytes = sources.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast if total_bytes <= BROADCAST_THRESHOLD_BYTES else lambda df: df


def _boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Find the sub-bucket of each source's `bucket` in which its `budget` is exhausted."""
    histogram = (
        doc_sizes.filter(col("size") > 0)
        .select(_source_join_key(), "size", "draw")
        .join(pending, "key")
        .filter(shiftright("draw", shift + BUCKET_BITS) == col("bucket"))
        .groupBy("key", "budget", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    prefix_sum = F.sum("size").over(Window.partitionBy("key").orderBy("bucket")) - col(
        "size"
    )
    remaining = histogram.withColumn("budget", col("budget") - prefix_sum)
    return remaining.filter(col("budget").between(0, col("size") - 1))


def _find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find each source's hash threshold by narrowing its boundary bucket to one document."""
    pending = targets.filter(col("budget") > 0).select(
        "key", "budget", lit(0).alias("bucket")
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize_as_parquet(
            _boundary_buckets(doc_sizes, hint(pending), shift)
        )
        resolved.append(boundaries.filter("low = high"))
        pending = boundaries.filter("low < high").select("key", "budget", "bucket")
        if pending.isEmpty():
            break
    round_up = (col("budget") * 2 >= col("size")).cast("long")
    threshold = (col("low") + round_up).alias("threshold")
    return reduce(DataFrame.unionByName, resolved).select("key", threshold)


@dataclass(frozen=True)
class MixPlan:
    """A plan to emit each document `passes` times, plus once if its hash is below `threshold`."""

    sized: DataFrame
    sources: DataFrame
    seed: int

    def _with_copies(self, hashed_docs: DataFrame) -> DataFrame:
        copies = col("passes") + (col("draw") < col("threshold")).cast("long")
        return hashed_docs.join(self.sources, "key").withColumn("copies", copies)

    def report(self) -> DataFrame:
        """Return per-row `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies`."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self.sized.select("*", _source_join_key())).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` unchanged, each repeated as many times as planned."""
        hashed_docs = docs.select(
            struct("*").alias("row"), _source_join_key(), _draw(self.seed)
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(hashed_docs).select("row", repeats).select("row.*")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) sized to `fraction` of their total words.

    `weight` is a non-negative expression over `source`, `source_size` and `position` (the source's
    index in name order). Each target is capped at `max_repeats` times the source's size, and the
    excess is redistributed by weight. Documents are never split, so a source misses its target by
    at most half a document. No single task processes all sources, so `source` may have high
    cardinality, such as one value per host.

    A null source is treated as its own source. Null or blank texts have size 0, and sources with
    only such texts are excluded. Rows with the same id (including null) and text are counted
    separately but sampled together.
    """
    size = word_count("text").alias("size")
    doc_sizes = materialize_as_parquet(
        docs.select("doc_id", "source", size, _draw(seed))
    )
    targets = _compute_targets(
        _summarize_sources(doc_sizes, weight, max_repeats), fraction
    )
    hint = _join_hint(targets)
    sources = targets.join(
        _find_thresholds(doc_sizes, targets, hint), "key", "left"
    ).fillna(0, "threshold")
    return MixPlan(doc_sizes, hint(sources), seed)
