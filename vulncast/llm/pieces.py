"""Splitting tokenised documents into pieces that fit a training sequence, and assembling packed sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulncast.llm.batches import (
    ID_TYPE,
    SLICE_BYTES,
    TokenIdLists,
    to_byte_buffer,
    map_batches,
    lengths_to_offsets,
    slice_ranges,
)
from vulncast.llm.corpus import valid_utf8_text
from vulncast.llm.vocabularies import JsonTokenizer, DistributedTokenizerFile

_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"


def tokenize_into_pieces(
    docs: DataFrame,
    end_id: int,
    tokenizer: str,
    max_length: int,
    short_first: bool = False,
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the result into pieces of ``max_length`` tokens.

    The remainder forms the last piece, or the first if ``short_first`` is set. Returns ``doc_id``, the zero-based
    ``piece`` index, ``start``, ``length``, the document's token count ``doc_tokens``, and the packed ``ids``.

    Each row is treated as a document, even with a null or duplicate ``doc_id``. A null or empty text yields only
    ``end_id``, long texts are never truncated, and empty input produces empty output. Other columns are dropped.
    """
    encoder = DistributedTokenizerFile.read(tokenizer, JsonTokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start_row, end_row in slice_ranges(
                to_byte_buffer(batch["text"])[1], SLICE_BYTES
            ):
                encoded = (
                    encoder.get()
                    .encode(batch["text"][start_row:end_row])
                    .ending_with(end_id)
                )
                piece_counts = -(-encoded.lengths() // max_length)
                doc_indices = np.repeat(np.arange(end_row - start_row), piece_counts)
                piece_indices = (
                    np.arange(len(doc_indices))
                    - lengths_to_offsets(piece_counts)[doc_indices]
                )
                doc_lengths = encoded.lengths()[doc_indices]
                starts = np.maximum(
                    piece_indices * max_length
                    - (-doc_lengths % max_length if short_first else 0),
                    0,
                )
                pieces = TokenIdLists(
                    encoded.ids,
                    np.append(encoded.offsets[doc_indices] + starts, len(encoded.ids)),
                )
                position_columns = {
                    "doc_id": batch["doc_id"].take(start_row + doc_indices),
                    "piece": piece_indices.astype("i4"),
                    "start": starts,
                }
                yield pa.record_batch(
                    {
                        **position_columns,
                        "length": pieces.lengths(),
                        "doc_tokens": doc_lengths,
                        "ids": pieces.pack(),
                    }
                )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text")),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids``, ``n_tokens`` before padding, and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two. Its ``ids`` are null if any of its pieces
    has null ``ids``. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.substring(
        F.lit(np.full(capacity, pad_id, ID_TYPE).tobytes()),
        1,
        pad_length * ID_TYPE.itemsize,
    )
    ids = F.concat(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)),
        padding,
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        n_tokens,
        F.col("pieces.offset").alias("offsets"),
    )
