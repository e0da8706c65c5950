"""Tests for the in-memory representation and scoring of random forest trees."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from cabinwise.learning.forest import votes
from cabinwise.learning.forest.gini import GiniSplitter
from cabinwise.learning.forest.growth import ForestSettings, Grower
from cabinwise.operators import arrays, trees

POINTS = np.random.default_rng(0).integers(0, 256, (500, 4), np.uint8)


@pytest.fixture(scope="module")
def nodes():
    """Return a deep tree fitted on random labels, with root counts that need four bytes each."""
    rows = np.random.default_rng(1).integers(
        [0] * 5 + [1], [256] * 4 + [3, 12], (40_000, 6)
    )
    root = {
        "tree": [0],
        "path": [1],
        "depth": [0],
        "points": [rows.astype(np.uint8).tobytes()],
    }
    result = Grower(ForestSettings(0), None, GiniSplitter(4, 3)).grow_subtree(
        pa.table(root)
    )
    subtree = arrays.unpack(result["nodes"][0].as_py())
    return arrays.unpack(
        votes.build_tree(subtree[:1], [subtree], 4)["nodes"][0].as_py()
    )


def reference_votes(nodes, max_depth, min_split):
    n_samples = nodes["counts"].sum(axis=1)
    is_split = nodes["feature"] != trees.LEAF
    left_child = 2 * np.cumsum(is_split) - 1
    can_descend = is_split & (nodes["depth"] < max_depth)
    for point in POINTS:
        node = 0
        while can_descend[node] and n_samples[node] >= min_split:
            node = left_child[node] + (
                point[nodes["feature"][node]] > nodes["cut"][node]
            )
        yield np.rint(nodes["counts"][node] * (votes.VOTE_SCALE / n_samples[node]))


def assert_votes_match_reference(nodes, pruning_limits):
    totals = {limits: np.zeros((len(POINTS), 3), np.int64) for limits in pruning_limits}
    votes.Voter.of(0, nodes).add_votes(POINTS, totals)
    for limits, total in totals.items():
        np.testing.assert_array_equal(total, list(reference_votes(nodes, *limits)))


def test_batched_traversal_matches_reference_votes(nodes, monkeypatch):
    monkeypatch.setattr(votes, "ROUTED_ROWS", 64)
    assert_votes_match_reference(nodes, [(30, 2)])


def test_pickled_voter_is_under_half_of_stored_tree_size(nodes):
    assert len(pickle.dumps(votes.Voter.of(0, nodes))) < nodes.nbytes / 2


def test_all_pruning_limits_share_one_traversal(nodes, monkeypatch):
    def spy_leaves(voter, points, find_leaves=votes.Voter._leaves):
        batch_sizes.append(len(points))
        return find_leaves(voter, points)

    batch_sizes = []
    monkeypatch.setattr(votes.Voter, "_leaves", spy_leaves)
    assert_votes_match_reference(
        nodes, [(30, 2), (10, 2), (20, 40), (1, 5), (30, 10**6)]
    )
    assert batch_sizes == [len(POINTS)]


def test_packed_voter_matches_reference_at_under_a_fifth_of_stored_size(nodes):
    packed = votes.PackedVoter.of(0, nodes)
    totals = {(30, 2): np.zeros((len(POINTS), 3), np.int64)}
    packed.add_votes(POINTS, totals)
    np.testing.assert_array_equal(totals[30, 2], list(reference_votes(nodes, 30, 2)))
    assert len(pickle.dumps(packed)) < nodes.nbytes / 5


def test_early_exit_skips_trees_without_changing_predictions(monkeypatch):
    def spy_leaves(voter, points, find_leaves=votes.Voter._leaves):
        batch_sizes.append(len(points))
        return find_leaves(voter, points)

    rng = np.random.default_rng(2)
    voters = []
    batch_sizes = []
    dtype = [("depth", "i1"), ("feature", "i1"), ("cut", "u1"), ("counts", "u1", 3)]
    for tree_id, threshold in enumerate(rng.integers(100, 156, 61)):
        leaves = [(1, trees.LEAF, 0, counts) for counts in ([9, 1, 0], [0, 0, 12])]
        voters.append(
            votes.PackedVoter.of(
                tree_id, np.array([(0, 0, threshold, [9, 1, 12]), *leaves], dtype)
            )
        )
    configs = [(20, (30, 2)), (50, (30, 99)), (61, (30, 2))]
    expected = []
    for n_trees, limits in configs:
        totals = {limits: np.zeros((len(POINTS), 3), np.int64)}
        for voter in voters[:n_trees]:
            voter.add_votes(POINTS, totals)
        expected.append(totals[limits].argmax(axis=1))
    monkeypatch.setattr(votes.Voter, "_leaves", spy_leaves)
    np.testing.assert_array_equal(
        votes.predict_by_vote(voters[::-1], POINTS, configs, 3).T, expected
    )
    # The second config stops at the roots, whose 3/22 vote margin is decisive from the 45th tree on.
    assert (
        batch_sizes[:45] == [len(POINTS)] * 45
        and 0 < max(batch_sizes[48:]) < len(POINTS) / 10
    )
