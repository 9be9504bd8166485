"""Compress embeddings to a few bytes using fixed-point product quantisation (Jégou et al., 2011).

Components are rounded to integers, so each dimension has few distinct values. The squared differences between those
values and all codebook entries are precomputed in a lookup table. A subvector's distances are then the sum of one table
row per dimension, with no per-vector multiplication. Integer sums are exact, so codes are deterministic regardless of
partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulncast.features.state import latest_model_path, load_state, new_save, save_state
from vulncast.llm.batches import to_binary_array, map_batches
from vulncast.operators.skew import adaptive_left_join
from vulncast.session import materialize
from vulncast.shipping import ship_library

SCALE = 1024
NUM_SUBVECTORS = 4
CODEBOOK_SIZE = 256
NUM_ITERATIONS = 4
_BLOCK_ROWS = 8192
_CACHED_ROWS = 256
_RESULT_SCHEMA = "code BINARY, error BIGINT"


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks. ``entries[subspace, index]`` is a centroid in integer units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load the most recently saved codebooks from ``path``."""
        state = load_state(spark, latest_model_path(spark, path))
        return cls(
            np.array(state["entries"], np.int64).reshape(state["shape"]), state["scale"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks so that later runs can decode stored codes and encode new vectors consistently."""
        state = {
            "entries": self.entries.ravel().tolist(),
            "shape": self.entries.shape,
            "scale": self.scale,
        }
        with new_save(spark, path) as folder:
            save_state(spark, folder, state)

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, vectors_df: DataFrame) -> DataFrame:
        """Add ``code``, one byte per subvector for its nearest centroid, and ``error``, the total squared distance.

        Ties go to the first centroid. Rows whose ``embedding`` is null or has a null or non-finite component are
        dropped. Vectors whose dimension does not match the codebooks, including empty ones, get a null code and error.
        Rows are encoded independently without a shuffle, so ids may be null or duplicated.
        """
        ship_library(vectors_df.sparkSession)

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
                codes, errors = self.assign(self.integers(batch.drop_null()))
                packed = to_binary_array(
                    codes.astype(np.uint8).ravel(),
                    np.arange(len(codes) + 1) * codes.shape[1],
                )
                results = pa.StructArray.from_arrays(
                    [packed, pa.array(errors)], ["code", "error"]
                )
                yield results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        result_col = F.arrow_udf(encode_batches, _RESULT_SCHEMA).asNondeterministic()(
            F.when(self._fits(), _cast_embedding())
        )
        encoded_df = _usable(vectors_df).withColumn("code", result_col)
        return encoded_df.withColumns(
            {"error": F.col("code.error"), "code": F.col("code.code")}
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector from ``code``. Return null for a null code."""
        codebooks = [
            F.from_json(F.lit(str(codebook.tolist())), "array<array<bigint>>")
            for codebook in self.entries
        ]
        indices = [
            F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
            for subspace in range(len(codebooks))
        ]
        return F.transform(
            F.concat(*map(F.get, codebooks, indices)), lambda value: value / self.scale
        )

    def refined(self, vectors_df: DataFrame) -> Codebooks:
        """Run one k-means iteration, moving each centroid to the floored mean of its assigned subvectors, if any."""
        num_subvectors, codebook_size, subvector_dim = self.entries.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((num_subvectors * codebook_size, subvector_dim), np.int64)
            counts = np.zeros(num_subvectors * codebook_size, np.int64)
            for batch in batches:
                int_vectors = self.integers(batch["vector"])
                slots = (
                    self.assign(int_vectors)[0]
                    + codebook_size * np.arange(num_subvectors)
                ).ravel()
                np.add.at(sums, slots, int_vectors.reshape(-1, subvector_dim))
                counts += np.bincount(slots, minlength=len(counts))
            used_slots = np.flatnonzero(counts)
            slot_sums = pa.array(sums[used_slots].tolist(), pa.list_(pa.int64()))
            yield pa.record_batch(
                {"slot": used_slots, "count": counts[used_slots], "sums": slot_sums}
            )

        valid_df = (
            _usable(vectors_df)
            .filter(self._fits())
            .select(_cast_embedding().alias("vector"))
        )
        partial_sums_df = map_batches(
            valid_df,
            compute_partial_sums,
            "slot BIGINT, count BIGINT, sums ARRAY<BIGINT>",
        )
        total_sums = F.array(
            *[F.sum(F.col("sums")[dim]) for dim in range(subvector_dim)]
        )
        centroids = self.entries.copy()
        for slot, count, sums in (
            partial_sums_df.groupBy("slot").agg(F.sum("count"), total_sums).collect()
        ):
            centroids[divmod(slot, codebook_size)] = np.array(sums) // count
        return Codebooks(centroids, self.scale)

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """Scale and floor vectors to fixed-point integers. Their dimension must match the codebooks."""
        return _to_fixed_point(
            vectors.flatten().to_numpy().reshape(len(vectors), self.dimensions),
            self.scale,
        )

    def assign(self, int_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index per subspace and its total squared distance to them."""
        codes = np.zeros((len(int_vectors), len(self.entries)), np.intp)
        errors = np.zeros(len(int_vectors), np.int64)
        for start in range(0, len(int_vectors), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            for subspace, subvectors in enumerate(
                np.split(int_vectors[block], len(self.entries), axis=1)
            ):
                distances = compute_codebook_distances(
                    subvectors, self.entries[subspace]
                )
                codes[block, subspace] = distances.argmin(axis=1)
                errors[block] += distances.min(axis=1)
        return codes, errors

    def _fits(self) -> Column:
        return (F.size("embedding") == self.dimensions) & (F.size("embedding") > 0)


def fit_codebooks(
    vectors_df: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = NUM_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Train codebooks with ``rounds`` k-means iterations, seeded by the first ``entries`` valid vectors by ``vec_id``.

    Null ids sort last, ties are ordered by embedding, and duplicate rows each count. The codebooks use the most common
    dimension divisible by ``parts``, preferring the smaller on a tie. They have fewer entries if there are too few
    vectors, and none for empty input. Components large enough for an error to overflow 64 bits raise ValueError.
    """
    if not 1 <= entries <= 256:
        raise ValueError("A byte names one of 1 to 256 entries.")
    length = F.size("embedding")
    divisible_df = (
        _usable(vectors_df)
        .select("vec_id", "embedding")
        .filter((length > 0) & (length % parts == 0))
    )
    most_common = (
        divisible_df.groupBy(length.alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)

    seeds = _to_fixed_point(
        np.array(
            _collect_initial_vectors(
                divisible_df.filter(length == most_common.length), entries
            )
        ),
        scale,
    )
    codebooks = Codebooks(seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1), scale)
    for _ in range(rounds):
        codebooks = codebooks.refined(vectors_df)
    return codebooks


def with_label_errors(encoded_df: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over rows with the same ``label``. Null labels form one group."""
    row_struct = F.struct(encoded_df.drop("label_error")["*"]).alias("row")
    join_key = F.to_json(F.struct("label")).alias("key")
    tagged_df = materialize(
        encoded_df.select(
            row_struct, join_key, F.monotonically_increasing_id().alias("tag")
        )
    )
    totals_df = materialize(
        tagged_df.groupBy("key").agg(F.sum("row.error").alias("label_error"))
    )
    return adaptive_left_join(tagged_df, totals_df, "key", spread_by="tag").select(
        "row.*", "label_error"
    )


def compute_codebook_distances(
    subvectors: np.ndarray, entries: np.ndarray
) -> np.ndarray:
    """Compute the squared distance from every subvector to every codebook entry using per-dimension lookup tables."""
    value_range = int(
        max(subvectors.max(), entries.max()) - min(subvectors.min(), entries.min())
    )
    dtype = np.int32 if value_range**2 * subvectors.shape[1] < 1 << 31 else np.int64
    distances = np.zeros((len(subvectors), len(entries)), dtype)
    for column, entry_values in zip(subvectors.T, entries.T):
        unique_values, indices = np.unique(column, return_inverse=True)
        lookup_table = np.square(
            np.subtract.outer(unique_values, entry_values).astype(dtype)
        )
        for start in range(0, len(subvectors), _CACHED_ROWS):
            distances[start : start + _CACHED_ROWS] += lookup_table.take(
                indices[start : start + _CACHED_ROWS], axis=0
            )
    return distances


def _cast_embedding() -> Column:
    return F.col("embedding").cast("array<double>")


def _usable(vectors_df: DataFrame) -> DataFrame:
    # array_contains returns null if the value is absent and the array has a null. Spark orders NaN above all numbers.
    no_nulls = ~F.array_contains(_cast_embedding(), -np.inf)
    return vectors_df.filter(
        no_nulls
        & ((F.size("embedding") == 0) | (F.array_max(_cast_embedding()) < np.inf))
    )


def _collect_initial_vectors(vectors_df: DataFrame, count: int) -> list[list[float]]:
    """Collect the first ``count`` vectors, filtering by id first so tasks do not each send their own to the driver."""
    id_order = F.col("vec_id").asc_nulls_last()
    cutoff_id = vectors_df.select("vec_id").orderBy(id_order).take(count)[-1].vec_id
    candidates_df = (
        vectors_df
        if cutoff_id is None
        else vectors_df.filter(F.col("vec_id") <= cutoff_id)
    )
    return [
        row.embedding
        for row in candidates_df.orderBy(id_order, "embedding").take(count)
    ]


def _to_fixed_point(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and 2 * np.abs(scaled).max() >= (2**63 / vectors.shape[1]) ** 0.5:
        raise ValueError(
            "Some components are too large for squared distances in 64 bits; use a smaller scale."
        )
    return scaled.astype(np.int64)
