"""Test the booster against an exhaustive split search, and compare row-parallel with label-parallel training."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows
from vulncast.models.binning import Bins
from vulncast.models.boosting import Booster, best_iteration
from vulncast.models.tree_ensemble import TreeEnsemble, as_arrays, softmax

LABELS, WIDTH = 3, 6
NO_SAMPLING_BOOSTER = Booster(
    max_iterations=4,
    max_depth=4,
    max_leaves=7,
    min_rows_per_leaf=3,
    row_sampling=1.0,
    feature_sampling=1.0,
)


def generate_training_data(num_rows, seed=0):
    """Generate sparse features, some negative, and labels that depend on the first three features plus noise."""
    rng = np.random.default_rng(seed)
    features = (
        rng.integers(-3, 6, (num_rows, WIDTH))
        * (rng.random((num_rows, WIDTH)) < 0.6)
        / 2
    )
    logits = np.column_stack(
        [features[:, 0], features[:, 1] * features[:, 2], np.zeros(num_rows)]
    )
    return features, (3 * logits + rng.gumbel(size=logits.shape)).argmax(axis=1)


def make_feature_df(spark, features, labels):
    columns = {
        "key": np.arange(len(labels)),
        "label": labels.astype(np.int32),
        "values": as_arrays(features),
    }
    return spark.createDataFrame(pa.table(columns))


def reference_leafwise_updates(features, gradients, hessians, booster):
    """Return per-row score updates from a tree grown leaf-wise by exhaustive search for the highest-gain split."""

    def compute_leaf_value(row_mask):
        return -gradients[row_mask].sum() / (
            hessians[row_mask].sum() + booster.smoothing
        )

    def generate_splits(row_mask, depth):
        for column in features.T if depth < booster.max_depth else ():
            for threshold in np.unique(column[row_mask]):
                child_masks = row_mask & (column <= threshold), row_mask & (
                    column > threshold
                )
                if min(map(np.sum, child_masks)) >= booster.min_rows_per_leaf:
                    parent_score, left_score, right_score = (
                        -compute_leaf_value(mask) * gradients[mask].sum()
                        for mask in (row_mask, *child_masks)
                    )
                    yield round(left_score + right_score - parent_score, 7), child_masks

    leaves = [(np.ones(len(features), bool), 0)]
    while len(leaves) < booster.max_leaves:
        candidates = [
            (gain, leaf_index, child_masks)
            for leaf_index, leaf in enumerate(leaves)
            for gain, child_masks in generate_splits(*leaf)
        ]
        _, leaf_index, child_masks = max(candidates, key=lambda candidate: candidate[0])
        leaves[leaf_index : leaf_index + 1] = [
            (mask, leaves[leaf_index][1] + 1) for mask in child_masks
        ]
    return sum(
        booster.learning_rate * compute_leaf_value(row_mask) * row_mask
        for row_mask, _ in leaves
    )


def test_trees_match_exhaustive_leafwise_search(spark):
    features, labels = generate_training_data(700)
    one_hot = np.eye(LABELS)[labels]
    scores = np.tile(np.log(one_hot.mean(axis=0)), (len(labels), 1))
    expected_losses = []
    for _ in range(NO_SAMPLING_BOOSTER.max_iterations):
        probs = softmax(scores)
        grad_hess_pairs = zip(
            (probs - one_hot).T, (LABELS / (LABELS - 1) * probs * (1 - probs)).T
        )
        scores += np.column_stack(
            [
                reference_leafwise_updates(features, *pair, NO_SAMPLING_BOOSTER)
                for pair in grad_hess_pairs
            ]
        )
        expected_losses.append(-np.log((softmax(scores) * one_hot).sum(axis=1)).mean())

    ensemble, losses = NO_SAMPLING_BOOSTER.fit(
        make_feature_df(spark, features, labels), LABELS, WIDTH
    )
    assert ensemble.scores(features) == pytest.approx(scores, abs=1e-7)
    assert losses == pytest.approx(expected_losses)
    assert set(np.argsort(ensemble.importances(WIDTH))[-3:]) == {0, 1, 2}


def test_row_parallel_and_label_parallel_trees_match_across_partitionings(spark):
    feature_df = make_feature_df(spark, *generate_training_data(900))
    booster = replace(
        NO_SAMPLING_BOOSTER, max_iterations=3, row_sampling=0.8, feature_sampling=0.8
    )
    label_parallel, label_parallel_losses = booster.fit(
        feature_df.coalesce(1), LABELS, WIDTH
    )
    row_parallel, row_parallel_losses = replace(booster, max_broadcast_bytes=0).fit(
        feature_df.repartition(5), LABELS, WIDTH
    )
    assert label_parallel_losses == row_parallel_losses
    assert all(
        np.array_equal(label_parallel.nodes[name], column)
        for name, column in row_parallel.nodes.items()
    )


def test_loaded_ensemble_reproduces_probabilities_without_shuffle(spark, tmp_path):
    ensemble, _ = NO_SAMPLING_BOOSTER.fit(
        make_feature_df(spark, *generate_training_data(300)), LABELS, WIDTH
    )
    ensemble.save(spark, str(tmp_path))
    features, labels = generate_training_data(200, seed=1)
    loaded = TreeEnsemble.load(spark, str(tmp_path))
    scored_df = loaded.with_probabilities(
        make_feature_df(spark, features * 1.01, labels), F.col("values"), WIDTH
    )
    assert collect_sorted_rows(scored_df, "key", "probabilities") == list(
        enumerate(softmax(ensemble.scores(features * 1.01)).tolist())
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_bins_are_roughly_equal_frequency_with_separate_zero_bin(spark):
    features = np.column_stack(
        [
            np.random.default_rng(0).lognormal(size=4000) * (np.arange(4000) % 2),
            np.zeros(4000),
        ]
    )
    feature_df = make_feature_df(spark, features, np.zeros(4000))
    bins = Bins.fit(feature_df, width=2, max_bins=8, min_rows=1)
    codes = np.array(
        [
            list(codes)
            for (codes,) in collect_sorted_rows(bins.encode(feature_df), "codes")
        ]
    )
    assert (
        np.bincount(codes[:, 0]) == pytest.approx([2000, *[250] * 8], abs=8)
        and not codes[:, 1].any()
    )


def test_rows_and_features_are_resampled_at_configured_rates():
    first, second = (
        set(Booster().sampled_rows(np.arange(20_000), iteration))
        for iteration in (0, 1)
    )
    assert (len(first), len(first & second)) == pytest.approx((16_000, 12_800), abs=300)
    masks = {
        tuple(Booster().sampled_features(50, iteration, label))
        for iteration in (0, 1)
        for label in (0, 1)
    }
    assert list(map(sum, masks)) == [40] * 4


def test_early_stopping_selects_best_iteration():
    assert best_iteration([5, 4, 3, 2], patience=2) == 4
    assert best_iteration([5, 4, 4, 3], patience=2) == 4
    assert best_iteration([5, 4, 4, 6, 1], patience=2) == 2
