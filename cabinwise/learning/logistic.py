"""Multinomial logistic regression: fitted by Spark ML, applied as column expressions."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, lit

from cabinwise.functions.probability import softmax
from cabinwise.learning.dataset import OUT_OF_FOLD_SCHEMA, Samples, shard_count
from cabinwise.operators import arrays
from cabinwise.operators.sampling import N_FOLDS
from cabinwise.sources import files
from cabinwise.workspace import (
    MAX_CONCURRENT_ACTIONS,
    checkpoint,
    map_concurrently,
    distribute_package,
)

# An axis that explains less than this fraction of the variance is treated as rounding noise.
VARIANCE_TOLERANCE = 1e-12

# Replaces the infinite intercept that results when all training rows belong to one class.
SATURATED_LOGIT = 100.0

MOMENTS_SCHEMA = "size bigint, mean array<double>, scatter array<double>"


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the row count, feature means and scatter matrix of a partition."""
    size, origin, sums, products = 0, None, 0, 0
    for batch in filter(len, batches):
        points = arrays.to_numpy(batch["features"])
        origin = points.mean(axis=0) if origin is None else origin
        points = points - origin
        size = size + len(points)
        sums = sums + points.sum(axis=0)
        products = products + points.T @ points
    if size:
        mean = origin + sums / size
        scatter = products - np.outer(sums, sums) / size
        yield arrays.to_record_batch(
            size=np.array([size]), mean=mean[None], scatter=scatter.ravel()[None]
        )


def _principal_axes(samples: Samples) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes as columns, and a mask of those with non-negligible variance."""
    distribute_package(samples.rows.sparkSession)
    moments = (
        samples.rows.select("features")
        .mapInArrow(_compute_moments, MOMENTS_SCHEMA)
        .toArrow()
    )
    sizes, means, scatters = map(arrays.to_numpy, moments.columns)
    offsets = means - np.average(means, axis=0, weights=sizes)
    between_scatter = (sizes * offsets.T) @ offsets
    axes, variances, _ = np.linalg.svd(
        scatters.sum(axis=0).reshape(between_scatter.shape) + between_scatter
    )
    return axes, variances > VARIANCE_TOLERANCE * variances.sum()


def _rotate_to_principal_axes(samples: Samples) -> tuple[DataFrame, np.ndarray]:
    """Decorrelate the features, returning the samples in Spark ML format and the rotation matrix.

    Rotation changes neither the penalty nor the model, but the solver needs about a quarter of the
    iterations without nearly collinear features such as distance and duration.
    """
    axes, has_variance = _principal_axes(samples)

    @arrow_udf("array<double>")
    def rotate(features: pa.Array) -> pa.Array:
        return arrays.to_arrow(arrays.to_numpy(features) @ (axes * has_variance))

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": samples.n_classes}}
    rotated = samples.rows.select(
        "fold_no",
        col("label").cast("double").alias("label", metadata=label_metadata),
        array_to_vector(rotate("features")).alias("features"),
    )
    return checkpoint(rotated), axes


def _predict_folds(
    intercepts: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Predict each row's class per setting. Coefficients are indexed by setting, fold and class."""
    for batch in filter(len, batches):
        folds, labels, points = map(arrays.to_numpy, batch.columns)
        predictions = np.empty((len(batch), len(weights)), np.int32)
        for fold in range(N_FOLDS):
            terms = zip(
                np.moveaxis(weights[:, fold], -1, 0), points[folds == fold].T.copy()
            )
            scores = sum(weight[..., None] * values for weight, values in terms)
            predictions[folds == fold] = (
                (scores + intercepts[:, fold, :, None]).argmax(axis=1).T
            )
        yield arrays.to_record_batch(
            fold_no=folds, label=labels, predictions=predictions
        )


@dataclass(frozen=True)
class LogisticSettings:
    """The fit minimizes `c_value` times the summed log loss, plus half the squared weights."""

    c_value: float = 1.0
    max_iter: int = 1000


@dataclass(frozen=True)
class LogisticModel:
    """Per-class intercepts and weights. The intercepts sum to 0."""

    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]

    @classmethod
    def _fit(
        cls, rotated: DataFrame, axes: np.ndarray, size: int, settings: LogisticSettings
    ) -> "LogisticModel":
        # Spark averages the loss over the rows, so divide the penalty by the row count.
        spark_model = LogisticRegression(
            family="multinomial",
            regParam=1 / (settings.c_value * size),
            standardization=False,
            maxIter=settings.max_iter,
        ).fit(rotated)
        intercepts = spark_model.interceptVector.toArray().clip(max=SATURATED_LOGIT)
        weights = spark_model.coefficientMatrix.toArray() @ axes.T
        return cls((intercepts - intercepts.mean()).tolist(), weights.tolist())

    @classmethod
    def fit(cls, samples: Samples, settings: LogisticSettings) -> "LogisticModel":
        if samples.n_classes == 1:
            return cls([0.0], [[0.0] * samples.n_features])
        return cls._fit(
            *samples.once(_rotate_to_principal_axes), samples.size, settings
        )

    @classmethod
    def out_of_fold(
        cls, samples: Samples, grid: Sequence[LogisticSettings]
    ) -> DataFrame:
        if samples.n_classes == 1:
            return samples.rows.withColumn("predictions", lit([0] * len(grid)))
        rotated, axes = samples.once(_rotate_to_principal_axes)
        cores = rotated.sparkSession.sparkContext.defaultParallelism
        n_shards = shard_count(samples.size, cores // MAX_CONCURRENT_ACTIONS)
        rotated = rotated.coalesce(n_shards)
        # Each fit caches its own copy of the rows, so run only enough to keep the cores busy.
        concurrency = min(MAX_CONCURRENT_ACTIONS, math.ceil(2 * cores / n_shards))

        def fit_excluding_fold(settings: LogisticSettings, fold: int) -> LogisticModel:
            train_df = rotated.filter(col("fold_no") != fold)
            return cls._fit(
                train_df, axes, samples.size - samples.fold_sizes[fold], settings
            )

        fit_args = list(product(grid, range(N_FOLDS)))
        models = map_concurrently(
            rotated.sparkSession,
            lambda args: fit_excluding_fold(*args),
            fit_args,
            concurrency,
        )
        shape = len(grid), N_FOLDS, samples.n_classes
        intercepts = np.reshape([model.intercepts for model in models], shape)
        weights = np.reshape([model.weights for model in models], (*shape, -1))
        rows = samples.rows.select("fold_no", "label", "features")
        return rows.mapInArrow(
            partial(_predict_folds, intercepts, weights), OUT_OF_FOLD_SCHEMA
        )

    def scores(self) -> Column:
        def score(intercept: float, weights: Sequence[float]) -> Column:
            terms = (
                f"{weight!r}D * features[{idx}]" for idx, weight in enumerate(weights)
            )
            return expr(" + ".join(terms)) + intercept

        return array(*map(score, self.intercepts, self.weights))

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        scored = rows.withColumn("scores", self.scores())
        return scored.withColumn("probabilities", softmax("scores"))

    def importances(self) -> None:
        """Return None, as a linear model has no split-based feature importances."""

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/weights.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        return cls(**files.read_json(spark, f"{folder}/weights.json"))
