"""Vectorised batch inference for MLlib forests, flattened into a few arrays that are broadcast once.

MLlib's ``transform`` traverses each tree one row at a time, with a sparse vector lookup at every node. Here 64 rows are
packed into a one-word bitmask, and rows on the same path are evaluated at each node in a single operation. Since most
features are zero, most rows follow the same path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vulncast.models.binning import as_matrix
from vulncast.models.tree_ensemble import as_arrays
from vulncast.operators.relational import union_by_name
from vulncast.shipping import ship_library

_WORD_BITS = 64
_ALL_ROWS_MASK = ~np.uint64(0)
# Number of rows that traverse all trees together, sized to roughly fit a CPU core's cache.
_BLOCK_ROWS = 16 * _WORD_BITS


@dataclass(frozen=True)
class ForestVotes:
    """The flattened ``nodes`` of all trees. Roots come first, ordered by sub-forest (``grove``).

    An internal node references one of the distinct ``splits``. A row goes to ``left`` if its feature is at most the
    threshold, otherwise to ``left + 1``. A leaf's ``left`` is -1, and its ``vote`` indexes its class probabilities in
    ``shares``.
    """

    nodes: dict[str, np.ndarray]
    splits: np.ndarray
    shares: np.ndarray
    grove_sizes: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, model_dirs: Sequence[str]) -> ForestVotes:
        """Load and flatten the trees of the MLlib forests saved in ``model_dirs``."""
        table = _load_nodes(spark, model_dirs)
        column_names = (
            "grove",
            "id",
            "leftChild",
            "rightChild",
            "feature",
            "threshold",
        )
        subforest_id, node_id, left, right, feature, threshold = (
            table[name].to_numpy() for name in column_names
        )
        roots = np.flatnonzero(node_id == 0)
        is_internal = left >= 0
        split = np.zeros(len(table), np.int64)
        splits, split[is_internal] = np.unique(
            _encode_sort_keys(feature[is_internal], threshold[is_internal]),
            return_inverse=True,
        )
        nodes = {
            "tree": (node_id == 0).cumsum() - 1,
            "split": split,
            "left": np.where(
                is_internal, len(roots) + 2 * (is_internal.cumsum() - 1), -1
            ),
            "vote": (~is_internal).cumsum() - 1,
        }
        # MLlib node IDs are local to each tree. Reorder the nodes so that siblings are adjacent.
        children = (np.arange(len(table)) - node_id)[:, None] + np.column_stack(
            [left, right]
        )
        order = np.concatenate([roots, children[is_internal].ravel()])

        counts = as_matrix(table["counts"].drop_null().combine_chunks(), -1)
        totals = counts.sum(axis=1, keepdims=True)
        probs = counts / np.where(totals, totals, 1)
        return cls(
            {name: column[order] for name, column in nodes.items()},
            splits,
            probs,
            np.bincount(subforest_id[roots]),
        )

    def probabilities(self, spark: SparkSession, vector_col: str) -> Column:
        """Return an array column of class probabilities for ``vector_col``, averaged over all trees."""
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield as_arrays(broadcast_model.value.mean_shares(batch))

        # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
        return F.arrow_udf(score, "ARRAY<DOUBLE>").asNondeterministic()(
            F.unwrap_udt(vector_col)
        )

    def mean_shares(self, vectors: pa.StructArray) -> np.ndarray:
        """Return mean class probabilities per unwrapped vector, summing in MLlib's order to match its rounding."""
        totals = np.empty((len(vectors), self.shares.shape[1]))
        end_offsets = self.grove_sizes.cumsum()
        for start in range(0, len(vectors), _BLOCK_ROWS):
            block = vectors[start : start + _BLOCK_ROWS]
            subforests = np.split(
                self._votes(self._rows_above(block))[:, : len(block)], end_offsets[:-1]
            )
            totals[start : start + _BLOCK_ROWS] = sum(
                sum(self.shares.take(tree, 0) for tree in subforest)
                for subforest in subforests
            )
        return totals / end_offsets[-1]

    def _rows_above(self, vectors: pa.StructArray) -> np.ndarray:
        """Return bitmasks of the rows whose feature exceeds the threshold, indexed by word and split."""
        row, feature, value = _to_coo_arrays(vectors)
        word = row // _WORD_BITS
        bit = 1 << (row % _WORD_BITS).astype(np.uint64)
        split_masks = np.zeros(
            (-(-len(vectors) // _WORD_BITS), len(self.splits) + 1), np.uint64
        )
        # A value branches differently from zero at exactly the thresholds between the two. NaN exceeds all thresholds.
        zero_splits = self._first_not_exceeded(
            np.arange(feature.max(initial=0) + 1), 0.0
        )
        for split in (
            self._first_not_exceeded(feature, np.fmin(value, np.inf)),
            zero_splits.take(feature),
        ):
            np.bitwise_xor.at(
                split_masks.ravel(), word * split_masks.shape[1] + split, bit
            )
        np.bitwise_xor.accumulate(split_masks, axis=1, out=split_masks)
        split_masks[:, np.flatnonzero(self.splits.imag < 0)] ^= _ALL_ROWS_MASK
        return split_masks

    def _first_not_exceeded(
        self, features: np.ndarray, values: np.ndarray | float
    ) -> np.ndarray:
        """Find each value's insertion index in ``splits`` by a vectorised binary search of its feature's thresholds."""
        starts = self.splits.real.searchsorted(np.arange(features.max(initial=0) + 2))
        low = starts.take(features)
        high = starts.take(features + 1)
        thresholds = self.splits.imag.copy()
        for power in reversed(range(int(np.diff(starts).max()).bit_length())):
            step = np.minimum(high - low, 1 << power)
            low += step * (thresholds.take(low + step - 1) < values)
        return low

    def _arrivals(
        self, split_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trees breadth-first, yielding each level's reached leaves, word indices and row bitmasks."""
        node, word = np.divmod(
            np.arange(self.grove_sizes.sum() * len(split_masks)), len(split_masks)
        )
        row_masks = np.full(len(node), _ALL_ROWS_MASK)
        while len(node):
            left = self.nodes["left"].take(node)
            leaf_indices = np.flatnonzero(left < 0)
            yield node.take(leaf_indices), word.take(leaf_indices), row_masks.take(
                leaf_indices
            )
            row_masks[leaf_indices] = 0
            right_masks = row_masks & split_masks.take(
                word * split_masks.shape[1] + self.nodes["split"].take(node)
            )
            row_masks ^= right_masks
            left_indices = np.flatnonzero(row_masks != 0)
            right_indices = np.flatnonzero(right_masks != 0)
            node = np.concatenate(
                [left.take(left_indices), left.take(right_indices) + 1]
            )
            word = np.concatenate([word.take(left_indices), word.take(right_indices)])
            row_masks = np.concatenate(
                [row_masks.take(left_indices), right_masks.take(right_indices)]
            )

    def _votes(self, split_masks: np.ndarray) -> np.ndarray:
        """Return the predicted leaf's index into ``shares`` for each tree and row."""
        leaf, word, row_masks = map(np.concatenate, zip(*self._arrivals(split_masks)))
        votes = np.empty(
            (self.grove_sizes.sum(), len(split_masks) * _WORD_BITS), np.int64
        )
        vote = self.nodes["vote"].take(leaf)
        offsets = self.nodes["tree"].take(leaf) * votes.shape[1] + word * _WORD_BITS - 1
        while len(row_masks):
            # Each pass processes and clears the lowest set bit of every mask.
            votes.put(offsets + np.bitwise_count(row_masks ^ (row_masks - 1)), vote)
            row_masks &= row_masks - 1
            remaining = np.flatnonzero(row_masks != 0)
            row_masks = row_masks.take(remaining)
            vote = vote.take(remaining)
            offsets = offsets.take(remaining)
        return votes


def _load_nodes(spark: SparkSession, model_dirs: Sequence[str]) -> pa.Table:
    raw_df = union_by_name(
        spark.read.parquet(f"{model_dir}/data").select(
            F.lit(subforest_id).alias("grove"), "treeID", "nodeData.*"
        )
        for subforest_id, model_dir in enumerate(model_dirs)
    )
    key_cols = ("grove", "treeID", "id")
    nodes_df = raw_df.select(
        *key_cols,
        "leftChild",
        "rightChild",
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        F.when(F.col("leftChild") < 0, F.col("impurityStats")).alias("counts"),
    )
    return nodes_df.toArrow().sort_by([(name, "ascending") for name in key_cols])


def _to_coo_arrays(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert unwrapped vectors to COO (row, feature, value) arrays. Dense vectors store no indices."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    features = np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(lengths)
    features[indices.is_valid().to_numpy(zero_copy_only=False).repeat(lengths)] = (
        indices.flatten().to_numpy()
    )
    return (
        np.arange(len(vectors)).repeat(lengths),
        features,
        values.flatten().to_numpy(),
    )


def _encode_sort_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (feature, value) pairs as complex numbers, which NumPy sorts by real and then imaginary part."""
    return np.column_stack([features, values]).view(np.complex128).ravel()
