"""Compare boosted tree ensemble scores with a reference row-by-row tree traversal."""

import numpy as np
import pytest

from vulncast.models.binning import Bins
from vulncast.models.leaf_search import LeafMasks
from vulncast.models.tree_ensemble import TreeEnsemble
from vulncast.models.tree_growth import ROOT, Tree

LABELS, WIDTH = 3, 5
EDGES = [-2.0, -0.5, 0.0, 1.0, 2.5, np.inf]
BINS = Bins(np.tile(EDGES, WIDTH), np.arange(WIDTH + 1) * len(EDGES))


def random_tree(rng, num_leaves):
    splits, leaves = {}, [ROOT]
    while len(leaves) < num_leaves:
        node = leaves.pop(rng.integers(len(leaves)))
        splits[node] = rng.integers(len(BINS.edges))
        leaves += [2 * node, 2 * node + 1]
    return Tree(
        splits, dict.fromkeys(splits, 1.0), {leaf: rng.normal() for leaf in leaves}
    )


def leaf_value(tree, row):
    node = ROOT
    while (bin_idx := tree.splits.get(node)) is not None:
        node = 2 * node + int(row[BINS.features[bin_idx]] > BINS.edges[bin_idx])
    return tree.leaves[node]


@pytest.mark.parametrize(
    ("size", "by_masks"), [(1, True), (2, True), (31, True), (32, True), (33, False)]
)
def test_small_trees_use_leaf_masks_and_all_scores_match_traversal(size, by_masks):
    rng = np.random.default_rng(size)
    iterations = [
        [random_tree(rng, num_leaves) for _ in range(LABELS)]
        for num_leaves in (size, 1, size // 2, size) * 10
    ]
    ensemble = TreeEnsemble.of(iterations, BINS, np.zeros(LABELS))
    assert (
        LeafMasks.of(ensemble.nodes, np.flatnonzero(ensemble.nodes["depth"] == 0))
        is not None
    ) == by_masks

    values = rng.choice(
        [*EDGES, 0.0, 0.0, -3.0, -1.0, 0.5, 7.0, -np.inf, np.nan], (300, WIDTH)
    )
    expected = [
        np.sum(
            [[leaf_value(tree, row) for tree in trees] for trees in iterations], axis=0
        )
        for row in values
    ]
    assert np.array_equal(ensemble.scores(values), expected)
