"""Gradient-boosted tree model: training, cross-validation, scoring and persistence."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from cabinwise.learning.binning import MAX_BINS, Bins
from cabinwise.learning.boosting.growth import BoostingSettings, Fit, grow_rounds
from cabinwise.learning.boosting.rounds import Round, add_scores, class_probabilities
from cabinwise.learning.dataset import OUT_OF_FOLD_SCHEMA, Samples
from cabinwise.operators import arrays
from cabinwise.operators.sampling import N_FOLDS
from cabinwise.sources import files
from cabinwise.workspace import distribute_package

SCORING_BATCH_ROWS = 40_000

# NumPy dtype of each field in a serialized round.
ROUND_DTYPES = {"feature": "u1", "cut": "u1", "gain": "f4", "value": "f4"}


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of at most rounds * classes * 2^(depth + 1) nodes, small enough to broadcast."""

    rounds: Sequence[Round]
    bins: Bins
    n_classes: int

    @classmethod
    def fit(cls, samples: Samples, settings: BoostingSettings) -> "BoostedTrees":
        bins = samples.bins(settings.max_bins)
        (rounds,) = grow_rounds(samples, bins, [Fit(settings)])
        return cls(rounds, bins, samples.n_classes)

    @classmethod
    def out_of_fold(
        cls, samples: Samples, grid: Sequence[BoostingSettings]
    ) -> DataFrame:
        """Return out-of-fold predictions, training all settings and folds together.

        Settings with fewer rounds reuse a prefix of a longer fit.
        """
        (max_bins,) = {settings.max_bins for settings in grid}
        bins = samples.bins(max_bins)
        n_classes = samples.n_classes
        max_rounds = max(settings.n_rounds for settings in grid)
        eval_points = {}
        for setting_idx, settings in enumerate(grid):
            fit_settings = replace(settings, n_rounds=max_rounds)
            eval_points.setdefault(fit_settings, []).append(
                (settings.n_rounds, setting_idx)
            )
        deepest_first = sorted(eval_points, key=lambda settings: -settings.max_depth)
        fits = [
            Fit(settings, fold) for settings in deepest_first for fold in range(N_FOLDS)
        ]
        broadcast_rounds = samples.rows.sparkSession.sparkContext.broadcast(
            grow_rounds(samples, bins, fits)
        )

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in arrays.iter_tables(batches, N_FOLDS * SCORING_BATCH_ROWS):
                columns = bins.columns(block["features"])
                folds = arrays.to_numpy(block["fold_no"])
                predictions = np.empty((len(folds), len(grid)), np.int32)
                for fit, rounds in zip(fits, broadcast_rounds.value):
                    in_fold = folds == fit.without_fold
                    holdout = columns.compress(in_fold, axis=1)
                    scores = np.zeros((n_classes, holdout.shape[1]), np.float32)
                    start = 0
                    for stop, setting_idx in sorted(eval_points[fit.settings]):
                        scores = add_scores(scores, rounds[start:stop], holdout)
                        start = stop
                        predictions[in_fold, setting_idx] = scores.argmax(axis=0)
                labels = arrays.to_numpy(block["label"])
                yield arrays.to_record_batch(
                    fold_no=folds, label=labels, predictions=predictions
                )

        return samples.rows.mapInArrow(predict, OUT_OF_FOLD_SCHEMA)

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        distribute_package(rows.sparkSession)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("array<double>")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            for features in map(
                pa.chunked_array, arrays.group_batches(batches, SCORING_BATCH_ROWS)
            ):
                initial_scores = np.zeros((model.n_classes, len(features)), np.float32)
                scores = add_scores(
                    initial_scores, model.rounds, model.bins.columns(features)
                )
                yield arrays.to_arrow(class_probabilities(scores.astype(float)).T)

        return rows.withColumn("probabilities", predict_proba("features"))

    def predict_variants(
        self, features: pa.ChunkedArray, values: np.ndarray
    ) -> np.ndarray:
        """Predict the class of each row i with feature f replaced by `values[f, k, i]`.

        Predictions depend only on bins, so each row's variants are deduplicated by bin first.
        """
        columns = self.bins.columns(features)
        bins = np.array(list(map(np.searchsorted, self.bins.edges, values)))
        key_offsets = np.arange(columns.size).reshape(len(columns), 1, -1) * MAX_BINS
        keys = np.where(
            bins == columns[:, None], key_offsets[0] + columns[0], key_offsets + bins
        )
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        predictions = []
        for batch in np.array_split(
            unique_keys, len(unique_keys) // SCORING_BATCH_ROWS + 1
        ):
            feature, row = np.divmod(batch // MAX_BINS, columns.shape[1])
            perturbed = columns.take(row, axis=1)
            perturbed[feature, np.arange(len(batch))] = batch % MAX_BINS
            initial_scores = np.zeros((self.n_classes, len(batch)), np.float32)
            scores = add_scores(initial_scores, self.rounds, perturbed)
            predictions.append(class_probabilities(scores).argmax(axis=0))
        return np.concatenate(predictions).take(inverse_indices).reshape(values.shape)

    def importances(self) -> np.ndarray:
        """Return the total split gain of each feature."""
        return sum(
            np.bincount(trees.feature.ravel(), trees.gain.ravel(), len(self.bins.edges))
            for trees in self.rounds
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        rounds = [
            {name: arr.tolist() for name, arr in trees._asdict().items()}
            for trees in self.rounds
        ]
        payload = {
            "n_classes": self.n_classes,
            "edges": self.bins.edges,
            "rounds": rounds,
        }
        files.write_json(spark, f"{folder}/boosted_trees.json", payload, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BoostedTrees":
        payload = files.read_json(spark, f"{folder}/boosted_trees.json")
        rounds = [
            Round(
                **{
                    name: np.array(fields[name], dtype)
                    for name, dtype in ROUND_DTYPES.items()
                }
            )
            for fields in payload["rounds"]
        ]
        return cls(rounds, Bins(payload["edges"]), payload["n_classes"])
