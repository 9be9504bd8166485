"""Helpers for running Python over size-bounded Arrow batches and converting token ids between NumPy and Arrow."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vulncast.shipping import ship_library

SLICE_BYTES = 4 << 20
ID_TYPE = np.dtype("<u4")


def with_batch_columns(
    df: DataFrame,
    values: Column,
    output_ddl: str,
    batch_func: Callable[[pa.Array], Sequence[Sequence]],
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``batch_func`` to slices of non-null string or binary ``values``.

    Only ``values`` is sent to the Python workers, so the other columns may have any type and can still be pruned.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chain.from_iterable(map(slices, batches)):
            arrays = [
                pa.array(output, field.type)
                for output, field in zip(batch_func(chunk), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed_df = df.withColumn(temp_col, udf(values))
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of at most ``max_bytes``. An oversized value gets its own slice."""
    _, offsets = to_byte_buffer(values)
    for start, end in slice_ranges(offsets, max_bytes):
        yield values[start:end]


def slice_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that span at most ``limit`` in ``offsets``, or contain a single item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield start, end
        start = end


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its zero-based offsets."""
    offset_dtype = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``data``, split at the byte ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lookup_indices(dictionary: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return the index of each of ``distinct_values`` in the much larger ``dictionary``, or -1 if missing."""
    # Building the hash table on the small array and probing with the large one is cheaper than the reverse.
    value_indices = pc.index_in(dictionary, distinct_values).fill_null(-1).to_numpy()
    matches = np.flatnonzero(value_indices >= 0)
    indices = np.full(len(distinct_values), -1)
    indices[value_indices[matches]] = matches
    return indices


@dataclass(frozen=True)
class TokenIdLists:
    """Flattened lists of token ids: list ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence[int]]) -> TokenIdLists:
        offsets = lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
        return cls(
            np.fromiter(chain.from_iterable(lists), ID_TYPE, offsets[-1]), offsets
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> TokenIdLists:
        data, offsets = to_byte_buffer(packed)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Packed ids take four bytes each.")
        return cls(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    def pack(self) -> pa.Array:
        """Serialize each list as one binary value."""
        return to_binary_array(
            self.ids.astype(ID_TYPE, copy=False),
            self.offsets.astype(np.int64) * ID_TYPE.itemsize,
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets).astype(np.int64)

    def starting_with(self, token: int) -> TokenIdLists:
        return self._inserted(self.offsets[:-1], token)

    def ending_with(self, token: int) -> TokenIdLists:
        return self._inserted(self.offsets[1:], token)

    def _inserted(self, positions: np.ndarray, token: int) -> TokenIdLists:
        return TokenIdLists(
            np.insert(self.ids, positions, token),
            self.offsets + np.arange(len(self.offsets)),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.ids[start:end]
            for start, end in zip(self.offsets[:-1], self.offsets[1:])
        )
