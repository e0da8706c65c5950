"""Tests for nearest-neighbor search within a cell and for principal axis computation."""

import numpy as np
import pyarrow as pa

from cabinwise.learning import logistic
from cabinwise.operators import arrays, neighbors
from tests.test_learners import LABELS, POINTS, store


def test_neighbor_search_stops_at_first_match_beyond_radius():
    candidates = arrays.to_record_batch(
        resident=np.arange(9), at=np.arange(9.0)[:, None]
    )
    queries = arrays.to_record_batch(
        id=np.array([0, 20]),
        point=np.array([[0.0], [20.0]]),
        radius=np.array([5.0, 5.0]),
    )
    (result,) = neighbors._find_nearest_in_cell(
        pa.table(queries), pa.table(candidates), 5
    ).to_pylist()
    assert result["neighbors"][:3] == [1, 2, 3]
    assert result["distances"] == [1, 4, 9, np.inf, np.inf]


def test_principal_axes_from_partition_moments_decorrelate_features(spark):
    axes, has_variance = logistic._principal_axes(store(spark, POINTS + 1e4, LABELS))
    variances = np.linalg.eigvalsh(np.cov(POINTS.T))[::-1]
    np.testing.assert_allclose(np.cov((POINTS @ axes).T), np.diag(variances), atol=1e-9)
    assert has_variance.tolist() == [True, True, True, False, False]
