"""Build training and test datasets from the modelling table."""

import logging
import threading
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabinwise.domain import FEATURES, TARGET
from cabinwise.learning.binning import Bins
from cabinwise.learning.features import FeatureSpace
from cabinwise.learning.oversampling import oversample
from cabinwise.operators import sampling
from cabinwise.operators.trips import build_trip_facts, with_model_inputs
from cabinwise.sources.tables import read_bookings
from cabinwise.workspace import Result, checkpoint, materialize_as_parquet

log = logging.getLogger(__name__)

# Sentinel `fold_no` for rows that are never held out for validation.
NO_FOLD = -1

# Out-of-fold predictions for a sample, one per hyperparameter setting.
OUT_OF_FOLD_SCHEMA = "fold_no int, label int, predictions array<int>"

# Bounds on rows per partition. An iterative fit runs hundreds of short jobs, so partitions below
# the minimum aren't worth the task scheduling overhead.
MIN_SHARD_ROWS = 16_000
MAX_SHARD_ROWS = 2_000_000


def materialize_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the modelling table's training columns for reuse across multiple passes."""
    facts = build_trip_facts(**read_bookings(spark, data_dir))
    input_cols = [name for name in FEATURES if name in facts.columns]
    stored_df = materialize_as_parquet(
        facts.select("travel_code", TARGET, *input_cols, "usable")
    )
    return with_model_inputs(stored_df, hotel_totals=stored_df)


def shard_count(n_rows: int, cores: int, fewest: int = 2) -> int:
    """Return the number of partitions to use for a training set of `n_rows` rows."""
    return max(
        fewest, min(n_rows // MIN_SHARD_ROWS, cores), n_rows // MAX_SHARD_ROWS + 1
    )


@dataclass(frozen=True)
class Samples:
    """Checkpointed training rows with a unique `row_id`, a `label`, `features` and a `fold_no`."""

    rows: DataFrame
    class_sizes: dict[int, int]
    n_features: int
    _derived: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def store(
        cls, rows: DataFrame, class_sizes: dict[int, int], n_features: int
    ) -> "Samples":
        """Repartition evenly, sort and checkpoint, so row order is independent of the source."""
        n_rows = sum(class_sizes.values())
        if not n_rows:
            raise ValueError("There are no usable trips to learn from.")
        n_partitions = shard_count(
            n_rows, rows.sparkSession.sparkContext.defaultParallelism
        )
        rows = rows.select("row_id", "label", "features", lit(NO_FOLD).alias("fold_no"))
        partitioned_df = rows.repartition(n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
        return cls(checkpoint(partitioned_df), class_sizes, n_features)

    @property
    def size(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def n_classes(self) -> int:
        return len(self.class_sizes)

    @property
    def fold_sizes(self) -> list[int]:
        return [
            sum(fold) for fold in zip(*sampling.fold_sizes(self.class_sizes).values())
        ]

    def once(self, func: Callable[..., Result], *args: Hashable) -> Result:
        """Memoize `func(self, *args)`, computing it only once even across concurrent fits."""
        lock, cached = self._derived.setdefault((func, *args), (threading.Lock(), []))
        with lock:
            if not cached:
                cached.append(func(self, *args))
        return cached[0]

    def in_folds(self) -> "Samples":
        return replace(
            self,
            rows=sampling.with_folds(self.rows, "label", "row_id", self.class_sizes),
        )

    def at_most(self, n_rows: int) -> "Samples":
        """Return all samples, or a stratified random sample if there are more than `n_rows`."""
        return self if self.size <= n_rows else self.once(Samples._draw, n_rows)

    def _draw(self, n_rows: int) -> "Samples":
        sizes = {
            label: size * n_rows // self.size
            for label, size in self.class_sizes.items()
        }
        df = sampling.stratified_sample(
            self.rows, "label", "row_id", self.class_sizes, sizes
        )
        n_partitions = shard_count(
            n_rows, df.sparkSession.sparkContext.defaultParallelism
        )
        return Samples(
            checkpoint(df.repartition(n_partitions, "row_id")), sizes, self.n_features
        )

    def bins(self, max_bins: int) -> Bins:
        return self.once(Samples._fit_bins, max_bins)

    def _fit_bins(self, max_bins: int) -> Bins:
        return Bins.fit(self.rows, self.size, max_bins)


@dataclass(frozen=True)
class SplitTrips:
    """Train/test split of usable trips: `travel_code`, `label`, `features` and `held_out` flag."""

    space: FeatureSpace
    trips: DataFrame

    @classmethod
    def of(
        cls, modeling_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "SplitTrips":
        """Encode and scale the usable rows of a modelling table, then hold out 20% for testing."""
        usable_df = modeling_df.filter("usable")
        space = FeatureSpace.fit(usable_df, features)
        log.info("Usable trips by class: %s", space.class_sizes)
        split_df = sampling.with_held_out(
            usable_df, "flight_type", "travel_code", space.class_sizes
        )
        trips = space.with_features(split_df).withColumn("label", space.label())
        return cls(
            space,
            checkpoint(trips.select("travel_code", "label", "features", "held_out")),
        )

    @property
    def held_out(self) -> DataFrame:
        return self.trips.filter("held_out")

    @property
    def n_test(self) -> int:
        return sum(map(sampling.held_out_count, self.space.class_sizes.values()))

    @property
    def training_sizes(self) -> dict[int, int]:
        sizes = (self.space.class_sizes[name] for name in self.space.classes)
        return {
            label: size - sampling.held_out_count(size)
            for label, size in enumerate(sizes)
        }

    def oversampled(self) -> DataFrame:
        return oversample(self.trips.filter(~col("held_out")), self.training_sizes)

    def balanced_samples(self) -> Samples:
        """Return the training set oversampled to equal class sizes. The result is cached."""
        return self._balanced

    @cached_property
    def _balanced(self) -> Samples:
        sizes = self.training_sizes
        balanced_sizes = dict.fromkeys(sizes, max(sizes.values(), default=0))
        return Samples.store(
            self.oversampled(), balanced_sizes, len(self.space.features)
        )


def all_samples(usable_df: DataFrame, space: FeatureSpace) -> Samples:
    """Return all usable trips, with no holdout or oversampling, for fitting descriptive models."""
    rows = space.with_features(usable_df).select(
        col("travel_code").alias("row_id"), space.label(), "features"
    )
    sizes = dict(enumerate(space.class_sizes[name] for name in space.classes))
    return Samples.store(rows, sizes, len(space.features))
