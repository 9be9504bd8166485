"""Discretise feature values into one-byte bins, which boosting computes once and reuses for every tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulncast.shipping import ship_library

MAX_BINS = 254
BINNED_SCHEMA = "key BIGINT, label INT, codes BINARY"


@dataclass(frozen=True)
class Bins:
    """Concatenated bin edges of all features. A *cell* is a global bin index; feature ``f`` begins at ``starts[f]``.

    Each bin excludes its lower edge and includes its upper edge. Zero is always an edge.
    """

    edges: np.ndarray
    starts: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int, max_bins: int, min_rows: int) -> Bins:
        """Compute approximately equal-frequency bins for the non-zero ``values`` of each of ``width`` features."""
        if not 1 <= max_bins <= MAX_BINS:
            raise ValueError(f"A feature has 1 to {MAX_BINS} bins.")
        nonzero_df = df.select(F.posexplode("values").alias("feature", "value")).filter(
            F.col("value") != 0
        )
        # Round up to ten significant bits to keep each feature's cardinality low regardless of the row count.
        step = F.pow(2.0, F.floor(F.log2(F.abs("value"))) - 9)
        counts_df = nonzero_df.groupBy(
            "feature", (F.ceil(F.col("value") / step) * step).alias("edge")
        ).count()

        feature_window = Window.partitionBy("feature")
        rows_per_bin = F.greatest(
            F.sum("count").over(feature_window) / max_bins, F.lit(min_rows)
        )
        preceding_rows = F.sum("count").over(feature_window.orderBy("edge")) - F.col(
            "count"
        )
        binned_df = counts_df.withColumn("bin", F.floor(preceding_rows / rows_per_bin))
        edges = [{0.0, np.inf} for _ in range(width)]
        for feature, _, edge in (
            binned_df.groupBy("feature", "bin").agg(F.max("edge")).collect()
        ):
            edges[feature].add(edge)
        return cls(
            np.concatenate(list(map(sorted, edges))), np.cumsum([0, *map(len, edges)])
        )

    @property
    def width(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def features(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.repeat(np.arange(self.width), np.diff(self.starts))

    @cached_property
    def zero_cells(self) -> np.ndarray:
        """The global index of the bin containing zero, for each feature."""
        return np.flatnonzero(self.edges == 0)

    def encode(self, df: DataFrame) -> DataFrame:
        """Return ``key``, ``label`` and ``codes``, the per-feature bin indices of each row's ``values``."""
        ship_library(df.sparkSession)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                by_feature = zip(
                    np.split(self.edges, self.starts[1:-1]),
                    as_matrix(batch["values"], self.width).T,
                )
                codes = np.column_stack(
                    [
                        edges.searchsorted(values).astype(np.uint8)
                        for edges, values in by_feature
                    ]
                )
                yield batch.drop_columns("values").append_column(
                    "codes", pa.array(map(bytes, codes), pa.binary())
                )

        return df.select("key", "label", "values").mapInArrow(
            encode_batches, BINNED_SCHEMA
        )


@dataclass(frozen=True)
class BinnedRows:
    """An in-memory batch of `Bins.encode` output. ``codes`` has shape (features, rows)."""

    bins: Bins
    keys: np.ndarray
    labels: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, bins: Bins, batch: pa.RecordBatch | pa.Table) -> BinnedRows:
        codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(
            -1, bins.width
        )
        return cls(
            bins,
            batch["key"].to_numpy(),
            batch["label"].to_numpy(),
            np.ascontiguousarray(codes.T),
        )

    def __len__(self) -> int:
        return len(self.keys)

    def beyond(self, bin_index: int, row_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the given rows that fall above the global ``bin_index`` in that bin's feature."""
        feature = self.bins.features[bin_index]
        return self.codes[feature].take(row_indices) > int(
            bin_index - self.bins.starts[feature]
        )

    def cells_of(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated global bin indices of the given rows, and the number of indices per row.

        Most values are zero, so their bins are omitted. Instead, every row belongs to one extra trailing bin.
        """
        bin_indices, row_offsets, counts = self._sparse
        counts = counts.take(row_indices)
        shifts = row_offsets.take(row_indices) - (counts.cumsum() - counts)
        return bin_indices.take(shifts.repeat(counts) + np.arange(counts.sum())), counts

    @cached_property
    def _sparse(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.column_stack([self.codes.T, np.zeros(len(self), np.uint8)])
        rows, features = np.nonzero(
            codes
            != np.append(self.bins.zero_cells - self.bins.starts[:-1], 1).astype("u1")
        )
        counts = np.bincount(rows, minlength=len(self))
        return (
            (self.bins.starts[features] + codes[rows, features]).astype(np.int32),
            counts.cumsum() - counts,
            counts,
        )


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of arrays, each of length ``width``, to a NumPy matrix."""
    return arrays.flatten().to_numpy().reshape(len(arrays), width)
