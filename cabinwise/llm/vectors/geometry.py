"""Vector normalization and principal component analysis (PCA).

For unit vectors, a cosine similarity of at least `t` means a Euclidean distance of at most
`sqrt(2 - 2t)`. Projecting onto orthonormal axes never increases a distance, so the projected
distance is a lower bound on the true one.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import mode, size

from cabinwise.llm.text import lengths_to_offsets
from cabinwise.operators.arrays import to_record_batch, iter_tables, to_numpy

VECTORS_PER_BATCH = 2048
# Allows for rounding error in projections, so a pair exactly at the threshold is never skipped.
RADIUS_TOLERANCE = 1e-7


def cosine_to_radius(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine) + RADIUS_TOLERANCE


def normalize_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to `width`."""
    values = to_numpy(pc.list_flatten(vectors)).astype(np.float64)
    lengths = to_numpy(pc.list_value_length(vectors))
    starts = lengths_to_offsets(lengths)[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width))
    in_bounds = np.arange(len(values)) - np.repeat(starts, lengths) < width
    matrix[np.arange(width) < lengths[:, None]] = values[in_bounds]
    return matrix


def _compute_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix. An appended column of ones gives its sums and count."""
    gram_matrix = np.zeros((width + 1, width + 1))
    for table in iter_tables(batches, VECTORS_PER_BATCH):
        augmented = np.pad(
            normalize_vectors(table["embedding"], width),
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        gram_matrix += augmented.T @ augmented
    cells = np.flatnonzero(np.tril(gram_matrix))
    yield to_record_batch(cell=cells, total=gram_matrix.ravel()[cells])


def principal_axes(vectors: DataFrame, n_components: int) -> np.ndarray:
    """Return the top `n_components` principal axes of `embedding` as the columns of a matrix.

    Their dimension is the most common embedding length. Only a matrix of that width is collected
    to the driver.
    """
    width = vectors.agg(mode(size("embedding"), deterministic=True)).first()[0] or 1
    moments = (
        vectors.select("embedding")
        .mapInArrow(partial(_compute_moments, width), "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    gram_matrix = np.zeros((width + 1, width + 1))
    gram_matrix.flat[to_numpy(moments["cell"])] = to_numpy(moments["total"])
    sums = gram_matrix[-1, :-1]
    n_vectors = max(gram_matrix[-1, -1], 1)
    _, axes = np.linalg.eigh(
        gram_matrix[:-1, :-1] - np.outer(sums, sums) / n_vectors, UPLO="L"
    )
    return axes[:, ::-1][:, :n_components]
