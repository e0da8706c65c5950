"""Random forest model: training, cross-validation, scoring and persistence."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit

from cabinwise.learning.binning import Bins
from cabinwise.learning.dataset import NO_FOLD, OUT_OF_FOLD_SCHEMA, Samples
from cabinwise.learning.forest.gini import GiniSplitter
from cabinwise.learning.forest.growth import ForestSettings, Grower, grow_trees
from cabinwise.learning.forest.votes import TREES_SCHEMA, PackedVoter, predict_by_vote
from cabinwise.operators import arrays
from cabinwise.operators.sampling import N_FOLDS
from cabinwise.sources import files
from cabinwise.sources.tables import table_path
from cabinwise.workspace import PACKED_PARQUET_OPTIONS, distribute_package

SCORING_BATCH_ROWS = 100_000

# Class-only prediction buffers compact binned rows, so larger batches can amortize per-tree setup.
VOTING_BATCH_ROWS = 250_000


def _sum_votes(
    forest: Broadcast, bins: Bins, views: Sequence[ForestSettings], n_classes: int
) -> Column:
    """Return an array column of votes summed over the trees, ordered by view and then class."""

    @arrow_udf("array<bigint>")
    def forest_votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(
            pa.chunked_array, arrays.group_batches(batches, SCORING_BATCH_ROWS)
        ):
            points = bins.points(features)
            limits = [(view.levels, view.min_split) for view in views]
            totals = {
                limit: np.zeros((len(points), n_classes), np.int64) for limit in limits
            }
            votes = np.empty((len(points), len(views), n_classes), np.int64)
            first_tree = 0
            for n_trees in sorted({view.n_trees for view in views}):
                for voter in forest.value:
                    if first_tree <= voter.tree < n_trees:
                        voter.add_votes(points, totals)
                for view_idx, view in enumerate(views):
                    if view.n_trees == n_trees:
                        votes[:, view_idx] = totals[limits[view_idx]]
                first_tree = n_trees
            yield arrays.to_arrow(votes.reshape(len(points), -1))

    return forest_votes("features")


def _predict_views(
    forest: Broadcast,
    bins: Bins,
    views: Sequence[ForestSettings],
    n_classes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row's `fold_no`, `label` and predicted class for each view."""
    view_specs = [(view.n_trees, (view.levels, view.min_split)) for view in views]
    binned_batches = (
        batch.set_column(2, "points", arrays.to_arrow(bins.points(batch["features"])))
        for batch in filter(len, batches)
    )
    for block in arrays.iter_tables(binned_batches, VOTING_BATCH_ROWS):
        folds, labels, points = map(arrays.to_numpy, block.columns)
        predictions = predict_by_vote(forest.value, points, view_specs, n_classes)
        yield arrays.to_record_batch(
            fold_no=folds, label=labels, predictions=predictions
        )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest that can also be scored as any smaller or shallower forest.

    Such a "view" is defined by its settings, and uses fewer trees or stops traversal earlier. This
    works because every node stores its class counts.
    """

    trees: DataFrame
    settings: ForestSettings
    bins: Bins
    n_classes: int

    @classmethod
    def _grow(
        cls, samples: Samples, settings: ForestSettings, n_forests: int
    ) -> "Forest":
        subset = samples.at_most(settings.max_fit_rows)
        bins = subset.bins(settings.max_bins)
        grower = Grower(
            settings, bins, GiniSplitter(samples.n_features, samples.n_classes)
        )
        train_df = (
            subset.rows
            if n_forests > 1
            else subset.rows.withColumn("fold_no", lit(NO_FOLD))
        )
        trees = grow_trees(train_df, grower, n_forests * settings.n_trees)
        return cls(trees, settings, bins, samples.n_classes)

    @classmethod
    def fit(cls, samples: Samples, settings: ForestSettings) -> "Forest":
        return cls._grow(samples, settings, n_forests=1)

    @classmethod
    def out_of_fold(cls, samples: Samples, grid: Sequence[ForestSettings]) -> DataFrame:
        """Return out-of-fold predictions for the whole grid using one forest per fold.

        All the forests are trained in the same passes over the data.
        """
        largest = replace(
            grid[0],
            max_depth=max(settings.levels for settings in grid),
            min_split=min(settings.min_split for settings in grid),
            n_trees=max(settings.n_trees for settings in grid),
        )
        forests = cls._grow(samples, largest, N_FOLDS)
        n_classes = samples.n_classes

        def predict_fold(fold: int) -> DataFrame:
            offset = fold * largest.n_trees
            fold_trees = forests.trees.filter(
                col("tree").between(offset, offset + largest.n_trees - 1)
            )
            forest = replace(
                forests, trees=fold_trees.withColumn("tree", col("tree") - offset)
            )
            fold_df = samples.rows.filter(col("fold_no") == fold)
            predict = partial(
                _predict_views, forest._shared, forest.bins, grid, n_classes
            )
            return fold_df.select("fold_no", "label", "features").mapInArrow(
                predict, OUT_OF_FOLD_SCHEMA
            )

        return reduce(DataFrame.unionByName, map(predict_fold, range(N_FOLDS)))

    @cached_property
    def _shared(self) -> Broadcast:
        """The trees, broadcast to the executors once; `max_fit_rows` bounds their size."""
        spark = self.trees.sparkSession
        distribute_package(spark)
        tree_rows = arrays.iter_packed_rows(
            self.trees.drop("gains").toArrow().to_batches()
        )
        voters = [
            PackedVoter.of(row["tree"], arrays.unpack(row["nodes"]))
            for row in tree_rows
        ]
        return spark.sparkContext.broadcast(voters)

    def with_votes(self, rows: DataFrame, views: Sequence[ForestSettings]) -> DataFrame:
        """Add a `votes` array column in a single pass, ordered by view and then class."""
        return rows.withColumn(
            "votes", _sum_votes(self._shared, self.bins, views, self.n_classes)
        )

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        votes = [col("votes")[label] for label in range(self.n_classes)]
        probabilities = array(*(vote / sum(votes) for vote in votes))
        scored_df = self.with_votes(rows, [self.settings])
        return scored_df.withColumn("probabilities", probabilities).drop("votes")

    def importances(self) -> np.ndarray:
        """Return each feature's Gini impurity decrease, normalized per tree and then summed."""
        gains = arrays.to_numpy(
            self.trees.drop("nodes").toArrow().sort_by("tree")["gains"]
        )
        nonzero_gains = gains[gains.any(axis=1)]
        return (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(axis=0)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.trees.write.options(**PACKED_PARQUET_OPTIONS).parquet(
            table_path(folder, "trees")
        )
        metadata = {
            "settings": asdict(self.settings),
            "n_classes": self.n_classes,
            "edges": self.bins.edges,
        }
        files.write_json(spark, f"{folder}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        metadata = files.read_json(spark, f"{folder}/forest.json")
        trees = spark.read.schema(TREES_SCHEMA).parquet(table_path(folder, "trees"))
        settings = ForestSettings(**metadata["settings"])
        return cls(trees, settings, Bins(metadata["edges"]), metadata["n_classes"])
