"""Bitmask-based leaf lookup for ensembles of small trees, avoiding tree traversal."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_MASK_BITS = 32
_MAX_MASK_BYTES = 128 << 20


@dataclass(frozen=True)
class LeafMasks:
    """Small trees encoded as bitmasks with one bit per leaf, left to right (QuickScorer; Lucchese et al., 2015).

    A value above a node's threshold eliminates the leaves of its left subtree, and a row's exit leaf is the first one
    remaining. For each distinct threshold of a feature, ``masks`` stores the leaves remaining in every tree when that
    threshold is exceeded. A row costs one AND per feature exceeding any threshold, which is cheap as most values are 0.
    """

    thresholds: dict[int, np.ndarray]
    masks: np.ndarray
    leaf_values: np.ndarray

    @classmethod
    def of(cls, nodes: Mapping[str, np.ndarray], roots: np.ndarray) -> LeafMasks | None:
        """Build masks from the nodes of a `TreeEnsemble`. Return None if the trees are too large and need traversal."""
        left = nodes["left"]
        tree_ids, first_leaf, leaf_counts = _compute_leaf_ranges(left, roots)
        is_internal = leaf_counts > 1
        splits = np.column_stack([nodes["feature"], nodes["threshold"]])[is_internal]
        unique_splits, split_ids = np.unique(splits, axis=0, return_inverse=True)
        if (
            leaf_counts.max() > _MASK_BITS
            or len(unique_splits) * len(roots) * _MASK_BITS > 8 * _MAX_MASK_BYTES
        ):
            return None

        # Mask 0 is all ones, so it eliminates no leaves.
        masks = np.full((1 + len(unique_splits), len(roots)), ~np.uint32(0))
        left_leaf_bits = ((1 << leaf_counts[left[is_internal]]) - 1) << first_leaf[
            is_internal
        ]
        np.bitwise_and.at(
            masks,
            (1 + split_ids.ravel(), tree_ids[is_internal]),
            ~left_leaf_bits.astype(np.uint32),
        )
        features, starts = np.unique(
            unique_splits[:, 0].astype(np.int64), return_index=True
        )
        for feature_masks in np.split(masks[1:], starts[1:]):
            np.bitwise_and.accumulate(feature_masks, out=feature_masks)

        leaf_values = np.zeros((len(roots), _MASK_BITS))
        leaf_values[tree_ids[~is_internal], first_leaf[~is_internal]] = nodes["value"][
            ~is_internal
        ]
        return cls(
            dict(
                zip(features.tolist(), np.split(unique_splits[:, 1].copy(), starts[1:]))
            ),
            masks,
            leaf_values,
        )

    def search(
        self, values: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their leaf values, shaped (rows, trees), for each batch of ``values``."""
        mask_ids, counts = self._exceeded(values)
        # Batch together rows that need a similar number of masks.
        row_order = counts.argsort()
        tree_offsets = np.arange(len(self.leaf_values)) * _MASK_BITS - 1
        for start in range(0, len(values), batch_size):
            rows = row_order[start : start + batch_size]
            remaining = np.tile(self.masks[0], (len(rows), 1))
            for batch_mask_ids in mask_ids[: counts[rows[-1]], rows]:
                remaining &= self.masks.take(batch_mask_ids, axis=0)
            yield rows, self.leaf_values.take(
                tree_offsets + np.bitwise_count(remaining ^ (remaining - 1))
            )

    def _exceeded(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a zero-padded column of mask indices for each input row, and the mask count per row."""
        mask_ids = np.zeros((len(self.thresholds), len(values)), np.int32)
        counts = np.zeros(len(values), np.intp)
        mask_offset = 0
        for feature, thresholds in self.thresholds.items():
            rows = np.flatnonzero(values[:, feature] > thresholds[0])
            mask_ids[counts[rows], rows] = mask_offset + thresholds.searchsorted(
                values[rows, feature]
            )
            counts[rows] += 1
            mask_offset += len(thresholds)
        return mask_ids, counts


def _compute_leaf_ranges(
    left: np.ndarray, roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's tree index, the index of its first leaf within that tree, and its subtree's leaf count."""
    tree_ids = np.zeros_like(left)
    first_leaf = np.zeros_like(left)
    leaf_counts = np.ones_like(left)
    tree_ids[roots] = np.arange(len(roots))
    levels, level = [], roots
    while len(parents := level[left[level] != level]):
        levels.append((parents, left[parents]))
        level = np.concatenate([left[parents], left[parents] + 1])
    for parents, children in reversed(levels):
        leaf_counts[parents] = leaf_counts[children] + leaf_counts[children + 1]
    for parents, children in levels:
        tree_ids[children] = tree_ids[children + 1] = tree_ids[parents]
        first_leaf[children], first_leaf[children + 1] = (
            first_leaf[parents],
            first_leaf[parents] + leaf_counts[children],
        )
    return tree_ids, first_leaf, leaf_counts
