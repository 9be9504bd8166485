"""Level-by-level construction of a boosted tree from gradient histograms (based on Ke et al., 2017).

A histogram holds the gradient sum, hessian sum and row count of each bin. These are integers, so merging histograms
produces exactly the same tree however the rows are partitioned. The root is node 1, and the children of node
``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from vulncast.models.binning import BinnedRows, Bins

ROOT = 1
GRADIENT, CURVATURE, ROWS = range(3)
# Scale factor for storing gradients and hessians as fixed-point integers.
FIXED_POINT_SCALE = 1 << 30


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``smoothing`` is the L2 term added to a leaf's hessian sum, which shrinks small leaves."""

    learning_rate: float = 0.05
    max_depth: int = 7
    max_leaves: int = 31
    min_rows_per_leaf: int = 20
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    smoothing: float = 1.0
    max_bins: int = 32
    seed: int = 42

    def sampled_rows(self, keys: np.ndarray, iteration: int) -> np.ndarray:
        """Return the row indices sampled for an iteration. Sampling is by key hash, independent of row position."""
        factors = (
            np.random.default_rng([self.seed, iteration]).integers(
                1 << 64, size=3, dtype=np.uint64
            )
            | 1
        )
        hashes = (keys.astype(np.uint64) + factors[0]) * factors[1]
        return np.flatnonzero(
            ((hashes ^ hashes >> 32) * factors[2] >> 11) < self.row_sampling * 2**53
        )

    def sampled_features(
        self, num_features: int, iteration: int, label: int
    ) -> np.ndarray:
        """Return a boolean mask of the features sampled for one tree."""
        permutation = np.random.default_rng(
            [self.seed, iteration, label + 1]
        ).permutation(num_features)
        return permutation < max(1, round(self.feature_sampling * num_features))


class Tree(NamedTuple):
    """A trained tree: the split bin (the last bin routed left) and gain of each internal node, and the leaf values."""

    splits: dict[int, int]
    gains: dict[int, float]
    leaves: dict[int, float]

    def values(self, rows: BinnedRows) -> np.ndarray:
        """Return the leaf value for each row."""
        node_rows = _NodeRowIndex(rows, np.arange(len(rows)))
        values = np.empty(len(rows))
        for leaf, value in self.leaves.items():
            values[node_rows.of(leaf, self.splits)] = value
        return values


class HistogramRequest(NamedTuple):
    """The ``nodes`` whose histograms a tree needs next, and the ``splits`` that lead to them."""

    nodes: Sequence[int]
    splits: Mapping[int, int]


class Derivatives:
    """Gradients and hessians of the multiclass log-loss with respect to one label's score, for the sampled rows."""

    def __init__(
        self,
        rows: BinnedRows,
        sampled: np.ndarray,
        label: int,
        labels: int,
        probabilities: np.ndarray,
    ):
        self._rows = rows
        self._members = _NodeRowIndex(rows, sampled)
        self._gradients = np.rint(
            (probabilities - (rows.labels == label)) * FIXED_POINT_SCALE
        )
        self._curvatures = np.rint(
            probabilities
            * (1 - probabilities)
            * (FIXED_POINT_SCALE * labels / max(1, labels - 1))
        )

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        """Build histograms indexed by (node, statistic, bin). Zero values are omitted; the last bin holds totals."""
        num_bins = len(self._rows.bins.edges) + 1
        histograms = np.empty((len(request.nodes), 3, num_bins), np.int64)
        for histogram, node in zip(histograms, request.nodes):
            row_indices = self._members.of(node, request.splits)
            bin_ids, counts = self._rows.cells_of(row_indices)
            bin_ids = bin_ids.astype(np.intp)
            histogram[GRADIENT] = np.bincount(
                bin_ids, self._gradients.take(row_indices).repeat(counts), num_bins
            )
            histogram[CURVATURE] = np.bincount(
                bin_ids, self._curvatures.take(row_indices).repeat(counts), num_bins
            )
            histogram[ROWS] = np.bincount(bin_ids, minlength=num_bins)
        return histograms


class TreeBuilder:
    """Incremental tree builder. Call `grow` with the histograms for `request` until no more nodes are requested.

    The result matches best-first (leaf-wise) growth but needs only one request per level: after each request, the best
    splits are reselected from all known candidates, and only the children of selected splits are explored.
    Only the smaller of two siblings is requested; the other is derived from the parent by histogram subtraction.
    """

    def __init__(self, bins: Bins, settings: TreeSettings, iteration: int, label: int):
        self.request = HistogramRequest([ROOT], {})
        self._bins, self._settings = bins, settings
        self._usable = settings.sampled_features(bins.width, iteration, label)[
            bins.features
        ]
        self._cells = {}
        self._gains = {}
        self._sums = {}
        self._level = {}

    def grow(self, histograms: np.ndarray) -> None:
        nodes = list(self.request.nodes)
        if nodes == [ROOT]:
            self._sums[ROOT] = histograms[0, :, -1].tolist()
        else:
            histograms = np.concatenate(
                [
                    histograms,
                    np.stack([self._level[node // 2] for node in nodes]) - histograms,
                ]
            )
            nodes += [node ^ 1 for node in nodes]
        self._level = dict(zip(nodes, histograms))
        for node in filter(self._can_split, nodes):
            self._find_split(node)

        best_splits = {node: self._cells[node] for node in self._best_first()}
        siblings = [(2 * node, 2 * node + 1) for node in nodes if node in best_splits]
        next_nodes = [
            min(pair, key=self._size)
            for pair in siblings
            if any(map(self._can_split, pair))
        ]
        self.request = HistogramRequest(next_nodes, best_splits)

    def finished(self) -> Tree:
        splits = self.request.splits
        leaves = {
            ROOT,
            *(2 * node + side for node in splits for side in (0, 1)),
        } - splits.keys()
        weights = {
            leaf: -self._sums[leaf][GRADIENT] / self._damped(self._sums[leaf])
            for leaf in sorted(leaves)
        }
        values = {
            leaf: self._settings.learning_rate * weight
            for leaf, weight in weights.items()
        }
        return Tree(splits, {node: self._gains[node] for node in splits}, values)

    def _size(self, node: int) -> int:
        return self._sums[node][ROWS]

    def _can_split(self, node: int) -> bool:
        settings = self._settings
        return (
            node.bit_length() <= settings.max_depth
            and self._size(node) >= 2 * settings.min_rows_per_leaf
        )

    def _damped(self, sums: Sequence) -> float | np.ndarray:
        return sums[CURVATURE] + max(1.0, self._settings.smoothing * FIXED_POINT_SCALE)

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction achieved by the optimal leaf value for these sums."""
        return (
            np.square(sums[GRADIENT], dtype=np.float64)
            / self._damped(sums)
            / FIXED_POINT_SCALE
        )

    def _find_split(self, node: int) -> None:
        bins = self._bins
        min_rows = max(1, self._settings.min_rows_per_leaf)
        histogram = self._level[node][:, :-1].copy()
        totals = self._level[node][:, -1:]
        histogram[:, bins.zero_cells] = totals - np.add.reduceat(
            histogram, bins.starts[:-1], axis=1
        )
        # Each feature's bins add up to the totals, so a single cumulative sum covers all features.
        nonempty_bins = np.flatnonzero(histogram[ROWS] > 0)
        left_sums = (
            histogram.take(nonempty_bins, axis=1).cumsum(axis=1)
            - bins.features.take(nonempty_bins) * totals
        )
        has_min_rows = (
            np.minimum(left_sums[ROWS], totals[ROWS] - left_sums[ROWS]) >= min_rows
        )
        candidates = np.flatnonzero(has_min_rows & self._usable.take(nonempty_bins))
        left_sums = left_sums.take(candidates, axis=1)
        gains = (
            self._merit(left_sums)
            + self._merit(totals - left_sums)
            - self._merit(totals)
        )
        if len(gains) and gains[best := gains.argmax()] > 0:
            self._cells[node], self._gains[node] = int(
                nonempty_bins[candidates[best]]
            ), float(gains[best])
            self._sums[2 * node] = left_sums[:, best].tolist()
            self._sums[2 * node + 1] = (totals[:, 0] - left_sums[:, best]).tolist()

    def _best_first(self) -> Iterator[int]:
        heap = [(0.0, ROOT)] if ROOT in self._gains else []
        for _ in range(self._settings.max_leaves - 1):
            if not heap:
                return
            yield (node := heappop(heap)[1])
            for child in self._gains.keys() & (2 * node, 2 * node + 1):
                heappush(heap, (-self._gains[child], child))


class _NodeRowIndex:
    """Row indices for each node, computed lazily and cached."""

    def __init__(self, rows: BinnedRows, root_indices: np.ndarray):
        self._rows = rows
        self._known = {ROOT: root_indices}

    def of(self, node: int, splits: Mapping[int, int]) -> np.ndarray:
        if node not in self._known:
            parent = node // 2
            row_indices = self.of(parent, splits)
            goes_right = self._rows.beyond(splits[parent], row_indices)
            self._known[2 * parent], self._known[2 * parent + 1] = (
                row_indices[~goes_right],
                row_indices[goes_right],
            )
        return self._known[node]
