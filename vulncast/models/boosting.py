"""Multiclass gradient boosting on Spark: each iteration adds one tree per label and then computes the loss.

Features are binned once. Training then uses one of two strategies, which produce identical trees:

- **Data-parallel**, for a matrix of any size. One pass per tree level aggregates the histograms of all labels' trees,
  and one more writes the rows with their updated scores.
- **Label-parallel**, for a binned matrix that is small enough to broadcast. Scanning it is faster than launching a
  job, so each task builds complete trees for a subset of the labels and an iteration is a single job.

Tasks are stateless, so losing an executor only requires retrying the tasks it was running.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vulncast.models.binning import BINNED_SCHEMA, BinnedRows, Bins, as_matrix
from vulncast.models.tree_ensemble import TreeEnsemble, as_arrays, softmax
from vulncast.models.tree_growth import (
    ROWS,
    FIXED_POINT_SCALE,
    Derivatives,
    TreeBuilder,
    HistogramRequest,
    Tree,
    TreeSettings,
)
from vulncast.session import materialize
from vulncast.sources.filesystem import Folder
from vulncast.sources.tables import overwrite_table

_HISTOGRAM_FIELDS = ("gradient", "curvature", "rows")


@dataclass(frozen=True)
class Booster(TreeSettings):
    """Trains gradient-boosted trees, stopping early after ``patience`` iterations without a lower log-loss."""

    max_iterations: int = 200
    patience: int = 20
    max_broadcast_bytes: int = 64 << 20

    def fit(
        self, train_df: DataFrame, num_labels: int, width: int
    ) -> tuple[TreeEnsemble, list[float]]:
        """Return the ensemble retained by early stopping, and the training log-loss of every iteration that ran.

        Each row of the materialised ``train_df`` has an array of ``width`` finite ``values``, a zero-based ``label``,
        and a ``key`` that determines in which iterations it is sampled. The result is independent of partitioning.
        """
        bins = Bins.fit(
            train_df, width, self.max_bins, max(1, self.min_rows_per_leaf // 2)
        )
        binned_df = materialize(bins.encode(train_df))
        label_counts = np.zeros(num_labels, np.int64)
        for label, row_count in binned_df.groupBy("label").count().collect():
            label_counts[label] = row_count
        first_scores = np.log(np.maximum(label_counts, 0.5) / label_counts.sum())
        can_broadcast = (
            label_counts.sum() * (width + 8 * num_labels + 12)
            <= self.max_broadcast_bytes
        )

        trees_by_iteration, losses = [], []
        with closing(
            (_boost_label_parallel if can_broadcast else _boost_data_parallel)(
                binned_df, bins, self, first_scores
            )
        ) as iterations:
            for trees, loss in islice(iterations, self.max_iterations):
                trees_by_iteration.append(trees)
                losses.append(float(loss / FIXED_POINT_SCALE / label_counts.sum()))
                if best_iteration(losses, self.patience) < len(losses):
                    break
        return (
            TreeEnsemble.of(
                trees_by_iteration[: best_iteration(losses, self.patience)],
                bins,
                first_scores,
            ),
            losses,
        )


def best_iteration(losses: Sequence[float], patience: int) -> int:
    """Return how many iterations to keep: up to the best once ``patience`` in a row fail to improve, otherwise all."""
    best_index = 0
    for iteration, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = iteration
        elif iteration - best_index >= patience:
            return best_index + 1
    return len(losses)


def _compute_log_losses(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's log-loss as a fixed-point integer scaled by ``FIXED_POINT_SCALE``."""
    return np.rint(
        -FIXED_POINT_SCALE
        * np.log(np.maximum(softmax(scores)[np.arange(len(labels)), labels], 1e-15))
    ).astype(np.int64)


def _boost_label_parallel(
    binned: DataFrame, bins: Bins, settings: TreeSettings, first_scores: np.ndarray
) -> Iterator[tuple[list[Tree], int]]:
    """Yield each iteration's trees and total loss. Uses RDDs because query planning would dominate each iteration."""
    sc = binned.sparkSession.sparkContext
    num_labels = len(first_scores)
    local_rows = BinnedRows.of(bins, binned.toArrow())
    broadcast_rows, scores = sc.broadcast(local_rows), np.tile(
        first_scores, (len(local_rows), 1)
    )
    trees_per_task = -(-num_labels // sc.defaultParallelism)

    def build_tree(work_item: tuple[int, int, np.ndarray]) -> Tree:
        (iteration, label, probabilities), rows = work_item, broadcast_rows.value
        derivatives = Derivatives(
            rows,
            settings.sampled_rows(rows.keys, iteration),
            label,
            num_labels,
            probabilities,
        )
        builder = TreeBuilder(rows.bins, settings, iteration, label)
        while builder.request.nodes:
            builder.grow(derivatives.histograms(builder.request))
        return builder.finished()

    try:
        for iteration in count():
            work_items = [
                (iteration, label, probabilities)
                for label, probabilities in enumerate(softmax(scores).T)
            ]
            # Collect only the trees: their per-row predictions would be hundreds of times larger.
            trees = (
                sc.parallelize(work_items, -(-num_labels // trees_per_task))
                .map(build_tree)
                .collect()
            )
            scores += np.column_stack([tree.values(local_rows) for tree in trees])
            yield trees, _compute_log_losses(scores, local_rows.labels).sum()
    finally:
        broadcast_rows.unpersist()


def _boost_data_parallel(
    binned: DataFrame, bins: Bins, settings: TreeSettings, first_scores: np.ndarray
) -> Iterator[tuple[list[Tree], int]]:
    """Yield each iteration's trees and total loss. Scored rows are written alternately to two scratch tables."""
    scored_df = binned.withColumn("scores", F.lit(first_scores.tolist()))
    with Folder.scratch(binned.sparkSession, "boosting") as scratch_dir:
        for iteration in count():
            builders = [
                TreeBuilder(bins, settings, iteration, label)
                for label in range(len(first_scores))
            ]
            while requests := {
                label: builder.request
                for label, builder in enumerate(builders)
                if builder.request.nodes
            }:
                for label, histograms in _aggregate_histograms(
                    scored_df, bins, settings, iteration, requests
                ).items():
                    builders[label].grow(histograms)
            trees, observation = [
                builder.finished() for builder in builders
            ], Observation()
            updated_df = _update_scores(scored_df, bins, trees).observe(
                observation, F.sum("loss").alias("loss")
            )
            scored_df = overwrite_table(
                updated_df.drop("loss"), scratch_dir.path, f"scores-{iteration % 2}"
            )
            yield trees, observation.get["loss"]


def _aggregate_histograms(
    scored_df: DataFrame,
    bins: Bins,
    settings: TreeSettings,
    iteration: int,
    requests: Mapping[int, HistogramRequest],
) -> dict[int, np.ndarray]:
    """Compute all labels' requested histograms in one pass. The result size depends on tree shape, not row count."""
    end_offsets = np.cumsum([len(request.nodes) for request in requests.values()])
    num_bins = len(bins.edges) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((end_offsets[-1], len(_HISTOGRAM_FIELDS), num_bins), np.int64)
        for batch in batches:
            rows = BinnedRows.of(bins, batch)
            probs = softmax(as_matrix(batch["scores"], -1))
            sampled_rows = settings.sampled_rows(rows.keys, iteration)
            for label_sums, (label, request) in zip(
                np.split(sums, end_offsets), requests.items()
            ):
                label_sums += Derivatives(
                    rows, sampled_rows, label, probs.shape[1], probs[:, label]
                ).histograms(request)
        slot, cell = np.nonzero(sums[:, ROWS])
        yield pa.record_batch(
            {
                "slot": slot,
                "cell": cell,
                **dict(zip(_HISTOGRAM_FIELDS, sums[slot, :, cell].T)),
            }
        )

    partial_df = scored_df.mapInArrow(
        aggregate_partition,
        ", ".join(f"{name} BIGINT" for name in ("slot", "cell", *_HISTOGRAM_FIELDS)),
    )
    slot, cell, *totals = (
        column.to_numpy()
        for column in partial_df.groupBy("slot", "cell")
        .sum(*_HISTOGRAM_FIELDS)
        .toArrow()
    )
    histograms = np.zeros((end_offsets[-1], len(_HISTOGRAM_FIELDS), num_bins), np.int64)
    histograms[slot, :, cell] = np.column_stack(totals)
    return dict(zip(requests, np.split(histograms, end_offsets)))


def _update_scores(
    scored_df: DataFrame, bins: Bins, trees: Sequence[Tree]
) -> DataFrame:
    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = BinnedRows.of(bins, batch)
            scores = as_matrix(batch["scores"], len(trees)) + np.column_stack(
                [tree.values(rows) for tree in trees]
            )
            batch = batch.drop_columns("scores").append_column(
                "scores", as_arrays(scores)
            )
            yield batch.append_column(
                "loss", pa.array(_compute_log_losses(scores, rows.labels))
            )

    return scored_df.mapInArrow(
        update_batches, f"{BINNED_SCHEMA}, scores ARRAY<DOUBLE>, loss BIGINT"
    )
