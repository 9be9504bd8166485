"""Boosted trees stored as flat arrays, broadcast once for scoring and saved as a table of nodes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.models.binning import Bins, as_matrix
from vulncast.models.leaf_search import LeafMasks
from vulncast.models.tree_growth import Tree
from vulncast.shipping import ship_library

# A row is routed to ``left`` if its feature value is at most the threshold, and to ``left + 1`` otherwise.
# Leaves point to themselves.
NODE_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("iteration", "i4"),
        ("label", "i4"),
        ("depth", "i4"),
        ("feature", "i8"),
        ("threshold", "f8"),
        ("left", "i8"),
        ("value", "f8"),
        ("gain", "f8"),
    ]
)
# Number of (row, tree) pairs traversed per batch, sized to fit in a CPU core's cache.
_TRAVERSAL_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble with one tree per iteration and label. A row's score for a label is the sum of its leaf values."""

    nodes: dict[str, np.ndarray]

    @classmethod
    def of(
        cls,
        trees_by_iteration: Sequence[Sequence[Tree]],
        bins: Bins,
        base_scores: np.ndarray,
    ) -> TreeEnsemble:
        """Flatten trained trees into an ensemble, adding ``base_scores`` to the first iteration's leaf values."""
        rows = []
        for iteration, trees in enumerate(trees_by_iteration):
            for label, tree in enumerate(trees):
                indices = {
                    node: len(rows) + index
                    for index, node in enumerate(sorted([*tree.splits, *tree.leaves]))
                }
                for node, index in indices.items():
                    if (split_bin := tree.splits.get(node)) is not None:
                        rule = (
                            bins.features[split_bin],
                            bins.edges[split_bin],
                            indices[2 * node],
                            0.0,
                            tree.gains[node],
                        )
                    else:
                        rule = (
                            0,
                            np.inf,
                            index,
                            tree.leaves[node]
                            + (0 if iteration else base_scores[label]),
                            0.0,
                        )
                    rows.append((index, iteration, label, node.bit_length() - 1, *rule))
        table = np.array(rows, NODE_DTYPE)
        return cls({name: table[name].copy() for name in NODE_DTYPE.names})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        """Load an ensemble written to ``path`` by `save`."""
        table = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("node")
        return cls({name: table[name].to_numpy() for name in NODE_DTYPE.names})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the Parquet table ``nodes`` under ``path``."""
        spark.createDataFrame(pa.table(self.nodes)).write.mode("overwrite").parquet(
            f"{path}/nodes"
        )

    @property
    def iterations(self) -> int:
        return int(self.nodes["iteration"][-1]) + 1

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = np.bincount(self.nodes["feature"], self.nodes["gain"], num_features)
        return gains / (gains.sum() or 1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Compute the raw score of each label for each row of ``values``."""
        num_trees = len(self._roots)
        search = self._masks.search if self._masks else self._walk
        scores = np.empty((len(values), num_trees // self.iterations))
        for rows, leaf_values in search(
            values, max(1, _TRAVERSAL_BATCH_SIZE // num_trees)
        ):
            scores[rows] = leaf_values.reshape(
                len(leaf_values), self.iterations, -1
            ).sum(axis=1)
        return scores

    def with_probabilities(
        self, df: DataFrame, features: Column, num_features: int
    ) -> DataFrame:
        """Add the class ``probabilities`` predicted from the ``features`` array column, without a shuffle."""
        ship_library(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield as_arrays(
                    softmax(
                        broadcast_model.value.scores(as_matrix(batch, num_features))
                    )
                )

        # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
        return df.withColumn(
            "probabilities",
            F.arrow_udf(score, "ARRAY<DOUBLE>").asNondeterministic()(features),
        )

    @cached_property
    def _roots(self) -> np.ndarray:
        return np.flatnonzero(self.nodes["depth"] == 0)

    @cached_property
    def _masks(self) -> LeafMasks | None:
        return LeafMasks.of(self.nodes, self._roots)

    def _walk(
        self, values: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Traverse all trees at once for each batch of rows. Fallback for `LeafMasks.search` with no size limit."""
        feature, threshold, left, value = (
            self.nodes[name] for name in ("feature", "threshold", "left", "value")
        )
        max_depth = self.nodes["depth"].max()
        for start in range(0, len(values), batch_size):
            batch = values[start : start + batch_size]
            node_ids = self._roots
            offsets = np.arange(0, batch.size, batch.shape[1])[:, None]
            for _ in range(max(1, max_depth)):
                node_ids = left.take(node_ids) + (
                    batch.take(offsets + feature.take(node_ids))
                    > threshold.take(node_ids)
                )
            yield slice(start, start + batch_size), value.take(node_ids)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities that sum to 1."""
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
