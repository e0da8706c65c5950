"""Test the epsilon grid order join against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from cabinwise.llm.vectors import group_similar_vectors
from cabinwise.llm.vectors.grid_join import (
    LEAF_ROWS,
    find_close_intervals,
    find_close_leaves,
    find_similar_pairs,
)
from cabinwise.sources.tables import create_literal_table
from tests.llm.corpus import to_multiset, find_connected_components, create_test_df

SCHEMA = "vec_id bigint, embedding array<float>"


def on_an_arc(draw):
    """Generate vectors along a circle so similar pairs form chains and distant blocks can be pruned."""
    angles = draw.choice([0, 2.1, 4.2], 500) + draw.uniform(0, 1.2, 500)
    return np.column_stack(
        [np.cos(angles), np.sin(angles), draw.normal(0, 0.12, (500, 10))]
    )


def in_all_directions(draw):
    vectors = draw.normal(size=(500, 16))
    vectors[100:300] = vectors[draw.integers(0, 30, 200)] + draw.normal(
        0, 0.35, (200, 16)
    )
    vectors[300:] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    ("make", "block_rows"), [(on_an_arc, 12), (in_all_directions, 64)]
)
def test_groups_match_brute_force_cosine_similarity(spark, make, block_rows):
    vectors = make(np.random.default_rng(0)).astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = find_connected_components(len(vectors), lambda a, b: adjacency[a, b])
    vectors_df = create_test_df(spark, enumerate(vectors.tolist()), SCHEMA)
    assert to_multiset(
        group_similar_vectors(vectors_df, block_rows=block_rows)
    ) == to_multiset(
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    )


def test_splitting_blocks_by_vector_component_limit_preserves_groups(
    spark, monkeypatch
):
    vectors = [
        *on_an_arc(np.random.default_rng(1)).tolist(),
        [1.0] * 3000,
        [2.0] * 3000,
    ]
    vectors_df = create_test_df(spark, enumerate(vectors), SCHEMA)
    single_block_groups = to_multiset(group_similar_vectors(vectors_df))
    monkeypatch.setattr("cabinwise.llm.vectors.grid_join.BLOCK_COMPONENTS", 250)
    groups = group_similar_vectors(vectors_df).collect()
    assert to_multiset(groups) == single_block_groups and (501, 1, 500, False) in groups


def test_uses_double_precision_near_similarity_threshold():
    left, orthogonal = np.split(
        np.linalg.qr(np.random.default_rng(2).normal(size=(400, 400)))[0], 2
    )
    cosines = 0.9 + np.resize([1e-12, -1e-12], (200, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * orthogonal
    assert find_similar_pairs(left, right, 0.9).tolist() == [list(range(0, 200, 2))] * 2


def test_prunes_distant_intervals_in_spark(spark):
    bounding_boxes = [(i, [i, 0.0], [i + 0.5, 0.0]) for i in range(300)]
    schema = "interval bigint, low array<double>, high array<double>"
    pairs = find_close_intervals(
        create_literal_table(spark, bounding_boxes, schema), 300, 2, reach=0.5
    )
    assert to_multiset(pairs) == to_multiset(
        (a, b) for a in range(300) for b in (a, a + 1) if b < 300
    )


def test_prunes_distant_intervals_within_task():
    points = np.arange(16.0 * LEAF_ROWS)[:, None]
    full_slice = slice(0, len(points))
    assert (
        len(list(find_close_leaves(points, full_slice, full_slice, reach=1.0)))
        == 16 + 15
    )


def test_grouping_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    unmatched_vectors = [
        None,
        None,
        [],
        [0, 0],
        [-0.0, 0],
        [1, None],
        [1, nan],
        [1, nan],
        [inf, 1],
        [-1, -2],
    ]
    rows = [
        *enumerate(unmatched_vectors),
        (20, [1, 2]),
        (20, [1, 2]),
        (21, [1e30, 2e30]),
        (None, [1e-30, 2e-30]),
        (30, [1, 2, 0]),
        (31, [1, 2, 0.1]),
        (40, [5]),
        (None, [2, -1]),
    ]
    assert to_multiset(
        group_similar_vectors(create_test_df(spark, rows, SCHEMA), block_rows=3)
    ) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(unmatched_vectors))),
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
            (30, 1, 30, True),
            (31, 1, 30, False),
            (40, 0, 40, True),
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(create_test_df(spark, [], SCHEMA)).isEmpty()
