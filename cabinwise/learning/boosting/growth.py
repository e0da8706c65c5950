"""Distributed training of boosted trees, sharing data passes across hyperparameters and folds.

In each pass, tasks build gradient histograms from their rows, the histograms are merged per tree,
and the trees of each fit's current round grow by one level. Rounds run sequentially. Only
histograms are shuffled, and the hyperparameters bound their size. Only the splits are collected.

The passes use RDDs because each one reuses the shuffle output of earlier passes in its round, and
because query planning would often take longer than the pass itself.

Spark ML's boosting is binary only and runs one job per level, round, class, fold and setting. Here
a full grid search takes as many passes as its deepest model has levels across all rounds.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, spark_partition_id

from cabinwise.domain import SEED
from cabinwise.learning.binning import MAX_BINS, Bins
from cabinwise.learning.boosting import gradients
from cabinwise.learning.boosting.rounds import MAX_DEPTH, Round, add_scores
from cabinwise.learning.dataset import Samples, shard_count
from cabinwise.operators import arrays
from cabinwise.session import build_iteration_session
from cabinwise.workspace import (
    RollingTable,
    checkpoint,
    settle_worker,
    distribute_package,
)

log = logging.getLogger(__name__)

# Binned rows are stored once, in columnar blocks: features, then labels, then folds. Fits are
# assigned round-robin to groups ("teams"), and each team stores its fits' scores for every block.
BINNED_ROWS_SCHEMA = "shard int, block int, rows binary"
SCORES_SCHEMA = "shard int, block int, team int, scores binary"
BLOCK_ROWS = 1 << 16

# Scores are cached after every round and checkpointed after roughly this many passes.
PASSES_PER_WRITE = 100

# Maximum number of histograms that one task merges per fit and level.
MERGE_FAN_IN = 32

# Per-row work is cheap, so a shard needs this many rows to justify its histogram overhead.
MIN_SHARD_ROWS = 125_000

# Approximate sample size for estimating a split's smaller child. Does not affect results.
PROBE_ROWS = 2048

Batches = Iterator[pa.RecordBatch]
# Fixed-point histograms keyed by (fit, class, depth, shard).
Histograms = dict[tuple[int, int, int, int], np.ndarray]
Shares = Iterable[tuple[int, "Share"]]
Splits = Iterable[tuple[tuple[int, int], np.ndarray]]
Rounds = Iterator[dict[int, Round]]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Each round adds one tree per class, with up to `max_bins` per feature."""

    learning_rate: float = 0.1
    max_depth: int = 5
    n_rounds: int = 200
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be between 1 and {MAX_DEPTH}.")


@dataclass(frozen=True)
class Fit:
    """One model to train, optionally with a held-out fold."""

    settings: BoostingSettings
    without_fold: int | None = None


class Block(NamedTuple):
    """A block of binned rows with their scores for each fit in one team."""

    shard: int
    block: int
    team: int
    rows: np.ndarray
    scores: np.ndarray

    @classmethod
    def read(cls, stored: Row) -> "Block":
        rows, scores = map(arrays.unpack, (stored.rows, stored.scores))
        return cls(stored.shard, stored.block, stored.team, rows, scores)

    def stored_scores(self) -> tuple:
        return self.shard, self.block, self.team, arrays.pack(self.scores)


class Share(NamedTuple):
    """A sparse partial histogram (bitmap and nonzero values) for a shard or group of shards."""

    key: tuple[int, int, int, int]
    places: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, key: tuple[int, int, int, int], fixed_hist: np.ndarray) -> "Share":
        is_nonzero = fixed_hist.ravel() != 0
        return cls(
            key, np.packbits(is_nonzero), fixed_hist.ravel().compress(is_nonzero)
        )

    def add_to(self, total: np.ndarray) -> None:
        np.add.at(
            total.ravel(),
            np.flatnonzero(np.unpackbits(self.places).view(bool)),
            self.units,
        )


@dataclass(frozen=True)
class TaskLayout:
    """The assignment of fits and rows to tasks, plus each feature's bin offset."""

    fits: Sequence[Fit]
    n_classes: int
    n_teams: int
    n_shards: int
    fan_in: int
    bounds: np.ndarray

    @property
    def n_rounds(self) -> int:
        return max(fit.settings.n_rounds for fit in self.fits)

    @property
    def n_lanes(self) -> int:
        """Number of reduce tasks that the trees are distributed across for histogram merging."""
        return min(len(self.fits) * self.n_classes, self.n_teams * self.n_shards)

    def lane(self, fit_idx: int, label: int) -> int:
        return (fit_idx * self.n_classes + label) % self.n_lanes

    def members(self, team: int) -> range:
        return range(team, len(self.fits), self.n_teams)

    def unsplit(self, fit_indices: Iterable[int], round_idx: int) -> dict[int, Round]:
        """Initialize root-only trees for the fits that are still training in this round."""
        active_fits = (
            i for i in fit_indices if round_idx < self.fits[i].settings.n_rounds
        )
        return dict.fromkeys(active_fits, Round.unsplit(self.n_classes))

    def zero_scores(self, batches: Batches) -> Batches:
        for block in arrays.iter_packed_rows(batches):
            n_rows = arrays.unpack(block.pop("rows")).shape[1]
            for team in range(self.n_teams):
                scores = np.zeros(
                    (len(self.members(team)), self.n_classes, n_rows), np.float32
                )
                yield arrays.to_single_row_batch(
                    **block, team=team, scores=arrays.pack(scores)
                )

    def add_round(self, trees_by_fit: dict[int, Round], block: Block) -> Block:
        scores = block.scores.copy()
        for i, fit_idx in enumerate(self.members(block.team)):
            if fit_idx in trees_by_fit:
                scores[i] = add_scores(scores[i], [trees_by_fit[fit_idx]], block.rows)
        return block._replace(scores=scores)


@dataclass(frozen=True)
class Pass:
    """The state sent to the tasks of one training pass.

    For each active fit, `levels` holds the current round's trees at every depth so far,
    with a mask of the leaves that are aggregated directly at that depth.
    """

    teams: TaskLayout
    levels: dict[int, list[tuple[Round, np.ndarray]]] = field(default_factory=dict)

    def next(self, active_trees: dict[int, Round], probe: np.ndarray) -> "Pass":
        levels = {
            i: [
                *self.levels.get(i, []),
                (trees, gradients.select_smaller_siblings(trees, probe)),
            ]
            for i, trees in active_trees.items()
        }
        return Pass(self.teams, levels)

    def _add_block(self, block: Block, fit_idx: int, hists: dict) -> None:
        (trees, leaf_mask), bin_offsets = self.levels[fit_idx][-1], self.teams.bounds
        if (key := (fit_idx, trees.depth, block.shard)) not in hists:
            hists[key] = gradients.empty_histogram(trees, bin_offsets, leaf_mask)
        scores = block.scores[fit_idx // self.teams.n_teams]
        holdout_fold = self.teams.fits[fit_idx].without_fold
        train_mask = None if holdout_fold is None else block.rows[-1] != holdout_fold
        gradients.add_to_histogram(
            hists[key],
            trees,
            block.rows[:-1],
            scores,
            bin_offsets,
            leaf_mask,
            train_mask,
        )

    def sum_gradients(self, blocks: Iterable[Block]) -> Histograms:
        settle_worker()
        fit_hists, tree_hists = {}, {}
        for block in blocks:
            for fit_idx in self.levels.keys() & self.teams.members(block.team):
                self._add_block(block, fit_idx, fit_hists)
        while fit_hists:
            (fit_idx, depth, shard), hist = fit_hists.popitem()
            _, leaf_mask = self.levels[fit_idx][depth]
            class_hists = np.split(
                gradients.to_fixed_point(hist), np.cumsum(leaf_mask.sum(axis=1))[:-1]
            )
            tree_hists |= {
                (fit_idx, label, depth, shard): h for label, h in enumerate(class_hists)
            }
        return tree_hists

    def add_up(self, partial_hists: Shares) -> Histograms:
        """Merge partial histograms by active tree, depth and shard group."""
        merged = {}
        for _, partial_hist in partial_hists:
            fit_idx, label, depth, shard = partial_hist.key
            if fit_idx not in self.levels:
                continue
            if (
                key := (fit_idx, label, depth, shard // self.teams.fan_in)
            ) not in merged:
                _, leaf_mask = self.levels[fit_idx][depth]
                merged[key] = np.zeros(
                    (leaf_mask[label].sum(), 2 * self.teams.bounds[-1]), np.int64
                )
            partial_hist.add_to(merged[key])
        return merged

    def send(
        self, aggregate: Callable[..., Histograms], n_groups: int, inputs: Iterable
    ) -> Shares:
        """Key histograms by target partition, one per reduce task (`lane`) and shard group."""
        for key, fixed_hist in aggregate(inputs).items():
            fit_idx, label, _, shard = key
            partition_id = (
                self.teams.lane(fit_idx, label) * n_groups + shard // self.teams.fan_in
            )
            yield partition_id, Share.of(key, fixed_hist)

    def choose(self, merged_hists: Histograms) -> Splits:
        """Yield each tree's best splits from its fully merged histograms at every depth so far."""
        for fit_idx, label in {key[:2] for key in merged_hists}:
            fixed_hist = merged_hists[fit_idx, label, 0, 0]
            for trees, leaf_mask in self.levels[fit_idx][1:]:
                partial_hist = merged_hists[fit_idx, label, trees.depth, 0]
                fixed_hist = gradients.complete_histogram(
                    trees.of_class(label), leaf_mask[[label]], partial_hist, fixed_hist
                )
            hist = gradients.from_fixed_point(fixed_hist)
            lr = self.teams.fits[fit_idx].settings.learning_rate
            yield (fit_idx, label), gradients.best_splits(hist, self.teams.bounds, lr)

    def receive(self, partial_hists: Shares) -> Splits:
        settle_worker()
        return self.choose(self.add_up(partial_hists))


def _run_pass(blocks: RDD, sent: list[RDD], work: Pass) -> Splits:
    """Merge histograms by tree aggregation and collect the best splits for every active fit.

    `sent` holds the final shuffled RDD of each earlier pass in the round; this pass appends its
    own. The RDDs are co-partitioned, so their union puts all of a tree's levels in one task.
    """
    layout, aggregate = work.teams, work.sum_gradients
    rdd, n_groups = blocks, layout.n_shards
    while n_groups > 1:
        n_groups = math.ceil(n_groups / layout.fan_in)
        partial_hists = rdd.mapPartitions(partial(work.send, aggregate, n_groups))
        rdd = partial_hists.partitionBy(layout.n_lanes * n_groups)
        aggregate = work.add_up
    sent.append(rdd)
    return blocks.context.union(sent).mapPartitions(work.receive).collect()


def _grow_round(
    teams: TaskLayout,
    active_trees: dict[int, Round],
    probe: np.ndarray,
    run_pass: Callable[[Pass], Splits],
) -> dict[int, Round]:
    """Grow each fit's trees to their maximum depth, one level per pass."""
    trees = dict(active_trees)
    current_pass = Pass(teams)
    max_depths = [fit.settings.max_depth for fit in teams.fits]
    while active_trees := {i: t for i, t in trees.items() if t.depth < max_depths[i]}:
        current_pass = current_pass.next(active_trees, probe)
        splits = dict(run_pass(current_pass))
        for fit_idx in active_trees:
            class_splits = [splits[fit_idx, label] for label in range(teams.n_classes)]
            trees[fit_idx] = gradients.add_tree_level(
                trees[fit_idx], np.concatenate(class_splits)
            )
    return trees


def _grow_in_one_shard(
    teams: TaskLayout, probe: np.ndarray, stored: Iterable[tuple[Fit, Row]]
) -> Iterator[list[Round]]:
    """Run all passes of one fit in a single task, without shuffling histograms.

    Filters out the held-out fold once, and reuses each round's gradients across all levels.
    """
    blocks, rounds, bin_offsets = [], [], teams.bounds
    for fit, block in stored:
        rows = arrays.unpack(block.rows)
        blocks.append(rows[:-1].compress(rows[-1] != fit.without_fold, axis=1))
    scores = [np.zeros((teams.n_classes, rows.shape[1]), np.float32) for rows in blocks]
    for _ in range(fit.settings.n_rounds):
        cached_grads = [
            gradients.class_gradients(rows[-1], s) for rows, s in zip(blocks, scores)
        ]
        trees, fixed_hist, lr = (
            Round.unsplit(teams.n_classes),
            None,
            fit.settings.learning_rate,
        )
        for depth in range(fit.settings.max_depth):
            leaf_mask = gradients.select_smaller_siblings(trees, probe)
            hist = gradients.empty_histogram(trees, bin_offsets, leaf_mask)
            for rows, block_scores, class_grads in zip(blocks, scores, cached_grads):
                gradients.add_to_histogram(
                    hist,
                    trees,
                    rows,
                    block_scores,
                    bin_offsets,
                    leaf_mask,
                    None,
                    class_grads,
                )
            partial_hist = gradients.to_fixed_point(hist)
            fixed_hist = (
                gradients.complete_histogram(trees, leaf_mask, partial_hist, fixed_hist)
                if depth
                else partial_hist
            )
            splits = gradients.best_splits(
                gradients.from_fixed_point(fixed_hist), bin_offsets, lr
            )
            trees = gradients.add_tree_level(trees, splits)
        cached_grads.clear()
        scores = [add_scores(s, [trees], rows) for rows, s in zip(blocks, scores)]
        rounds.append(trees)
    yield rounds


def _grow_in_shards(
    teams: TaskLayout, probe: np.ndarray, state: RollingTable, scores: DataFrame
) -> Rounds:
    spark = scores.sparkSession
    rounds_per_write = math.ceil(
        PASSES_PER_WRITE / max(fit.settings.max_depth for fit in teams.fits)
    )
    for round_indices in batched(range(teams.n_rounds), rounds_per_write):
        log.info("Boosting round %d of %d", round_indices[0], teams.n_rounds)
        blocks = state.replace(scores).map(Block.read)
        for round_idx in round_indices:
            initial_trees = teams.unsplit(range(len(teams.fits)), round_idx)
            shuffled_rdds = []
            with state.cached(blocks):
                trees_by_fit = _grow_round(
                    teams,
                    initial_trees,
                    probe,
                    partial(_run_pass, blocks, shuffled_rdds),
                )
            for rdd in shuffled_rdds:
                rdd.cleanShuffleDependencies()
            blocks = blocks.map(partial(teams.add_round, trees_by_fit))
            yield trees_by_fit
        scores = spark.createDataFrame(blocks.map(Block.stored_scores), SCORES_SCHEMA)


def _bin_and_shard_rows(samples: Samples, bins: Bins, n_shards: int) -> DataFrame:
    def pack_blocks(batches: Batches) -> Batches:
        for block_idx, block in enumerate(arrays.iter_tables(batches, BLOCK_ROWS)):
            labels_and_folds = [
                arrays.to_numpy(block[name]).astype(np.uint8)
                for name in ("label", "fold_no")
            ]
            columns = np.vstack([bins.columns(block["features"]), *labels_and_folds])
            # Rows of one class have similar scores, and softmax is faster when they are contiguous.
            rows = arrays.pack(columns.take(np.lexsort(labels_and_folds), axis=1))
            yield arrays.to_single_row_batch(
                shard=block["shard"][0].as_py(), block=block_idx, rows=rows
            )

    sharded_df = samples.rows.coalesce(n_shards).withColumn(
        "shard", spark_partition_id()
    )
    return checkpoint(sharded_df.mapInArrow(pack_blocks, BINNED_ROWS_SCHEMA))


def _sample_probe_rows(samples: Samples, bins: Bins) -> np.ndarray:
    sampled_df = samples.rows.sample(min(PROBE_ROWS / samples.size, 1.0), SEED)
    return bins.columns(sampled_df.select("features").toArrow()["features"])


def _count_shards(n_rows: int, n_fits: int, cores: int) -> int:
    if n_fits > 1 and shard_count(n_rows, cores=1, fewest=1) == 1:
        return 1
    return shard_count(n_rows, min(cores, n_rows // MIN_SHARD_ROWS))


def grow_rounds(samples: Samples, bins: Bins, fits: Sequence[Fit]) -> list[list[Round]]:
    """Train each fit and return its rounds in order. Their size depends on settings, not row count.

    When the samples fit in one shard, shuffling histograms costs more than building them, so a grid
    search runs one task per fit. Otherwise cores are allocated to data parallelism first.
    """
    spark = samples.rows.sparkSession
    distribute_package(spark)
    cores = spark.sparkContext.defaultParallelism
    n_shards = _count_shards(samples.size, len(fits), cores)
    n_teams = min(len(fits), math.ceil(cores / n_shards))
    binned_df = _bin_and_shard_rows(samples, bins, n_shards if n_shards > 1 else cores)

    def join_binned_rows(scores: DataFrame) -> DataFrame:
        partition_id = col("team") * n_shards + col("shard")
        blocks = scores.join(binned_df.hint("merge"), ["shard", "block"])
        return blocks.repartitionById(n_teams * n_shards, partition_id)

    bin_offsets = np.cumsum([0, *(len(edges) + 1 for edges in bins.edges)])
    layout = TaskLayout(
        fits, samples.n_classes, n_teams, n_shards, MERGE_FAN_IN, bin_offsets
    )
    probe = _sample_probe_rows(samples, bins)
    if n_shards == 1:
        fit_blocks = spark.sparkContext.parallelize(fits, len(fits)).cartesian(
            binned_df.coalesce(1).rdd
        )
        return fit_blocks.mapPartitions(
            partial(_grow_in_one_shard, layout, probe)
        ).collect()
    scores = binned_df.mapInArrow(layout.zero_scores, SCORES_SCHEMA)
    with RollingTable(
        build_iteration_session(spark, n_teams * n_shards), join_binned_rows
    ) as state:
        rounds = list(_grow_in_shards(layout, probe, state, scores))
    return [[trees[i] for trees in rounds if i in trees] for i in range(len(fits))]
