"""Binary storage for a tokenised corpus: concatenated token ids with Elias-Fano encoded document offsets.

A store is a directory. ``shards/`` holds three files for each shard:

- ``<name>.ids``: concatenated little-endian token ids, 16-bit if the vocabulary allows and 32-bit otherwise;
- ``<name>.offsets``: the start offset of each document and the end offset of the last (see ``EliasFano``);
- ``<name>.docs``: the ``doc_id`` of each document as a 64-bit integer. Documents with a null id come last.

``manifest/`` is a Parquet table listing the shards. Each task attempt writes to unique file names, and Spark commits
the manifest rows of only one attempt, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count
from typing import NamedTuple
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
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
from vulncast.llm.elias_fano import EliasFano
from vulncast.llm.vocabularies import JsonTokenizer, DistributedTokenizerFile
from vulncast.operators.skew import running_totals
from vulncast.session import qualify_path, get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_TOKENS = 1 << 26
SHARD_DOCUMENTS = 1 << 20
MANIFEST_SCHEMA = "part BIGINT, number BIGINT, name STRING, id_bytes BIGINT, documents BIGINT, tokens BIGINT"
_DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


class _EncodedBatch(NamedTuple):
    """Document ids and token ids for a batch of consecutive documents."""

    doc_ids: pa.Array
    lists: TokenIdLists


def write_store(
    docs_df: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer: str = DEFAULT_TOKENIZER,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenise each full text, append ``eos_id``, and write the token ids in ascending ``doc_id`` order.

    All rows are written, including duplicates. Ties on ``doc_id`` are ordered by text hash, and null ids sort last.
    A null or empty text encodes to just ``eos_id``; empty input produces a store with no shards. A shard is closed
    once it reaches ``shard_tokens`` tokens. ``folder`` must not already contain a store, and must be on a file system
    that both Spark and PyArrow can access from all executors.
    """
    tokenizer_file = DistributedTokenizerFile.read(tokenizer, JsonTokenizer)
    folder = qualify_path(docs_df.sparkSession, folder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        for batch in batches:
            for start, end in slice_ranges(
                to_byte_buffer(batch["text"])[1], min(SLICE_BYTES, shard_tokens)
            ):
                chunk = batch[start:end]
                yield _EncodedBatch(
                    chunk["doc_id"],
                    tokenizer_file.get().encode(chunk["text"]).ending_with(eos_id),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encode_batches(batches)
        shard_numbers = count()
        for first_batch in encoded_batches:
            id_bytes = 2 if max(tokenizer_file.get().size - 1, eos_id) < 1 << 16 else 4
            entry = {
                "part": TaskContext.get().partitionId(),
                "number": next(shard_numbers),
            }
            entry["name"] = (
                f"{entry['part']:06d}-{entry['number']:04d}-{uuid.uuid4().hex}"
            )
            counts = _write_shard(
                folder,
                entry["name"],
                chain([first_batch], encoded_batches),
                id_bytes,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [{**entry, "id_bytes": id_bytes, **counts}]
            )

    # The source partition id spreads heavily duplicated rows across tasks and, unlike a row number, is stable on retry.
    sort_cols = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "origin"]
    source_partition = F.spark_partition_id().alias("origin")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text"), source_partition
    )
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(docs_df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    map_batches(sorted_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens`` and packed ``ids``."""
    folder = qualify_path(spark, folder)
    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn("end", F.col("tokens"))
    )
    shard_offsets_df = running_totals(
        manifest_df, [], ["part", "number"], ["end"]
    ).repartition(get_shuffle_partitions(spark), "name")
    return map_batches(
        shard_offsets_df, partial(_read_shards, folder), _DOCUMENT_SCHEMA
    )


def read_document(folder: str, shard: dict, index: int) -> np.ndarray:
    """Read one document's token ids by random access, as a data loader would. ``shard`` is a manifest row."""
    filesystem, stem = _resolve_shard_path(folder, shard["name"])
    offsets = EliasFano.from_bytes(_read_bytes(filesystem, f"{stem}.offsets")).take(
        [index, index + 1]
    )
    with filesystem.open_input_file(f"{stem}.ids") as source:
        return _read_ids(source, offsets, shard["id_bytes"]).ids


def _write_shard(
    folder: str,
    name: str,
    batches: Iterable[_EncodedBatch],
    id_bytes: int,
    shard_tokens: int,
) -> dict[str, int]:
    """Write ``batches`` until the shard is full. Only document lengths and document ids are retained in memory."""
    filesystem, stem = _resolve_shard_path(folder, name)
    filesystem.create_dir(os.path.dirname(stem))
    lengths = []
    doc_ids = []
    counts = {"documents": 0, "tokens": 0}
    with filesystem.open_output_stream(f"{stem}.ids") as sink:
        for batch in batches:
            sink.write(batch.lists.ids.astype(f"<u{id_bytes}"))
            lengths.append(batch.lists.lengths())
            doc_ids.append(batch.doc_ids.drop_null().to_numpy().astype("<i8"))
            counts["documents"] += len(batch.doc_ids)
            counts["tokens"] += len(batch.lists.ids)
            if (
                counts["tokens"] >= shard_tokens
                or counts["documents"] >= SHARD_DOCUMENTS
            ):
                break
    with filesystem.open_output_stream(f"{stem}.offsets") as sink:
        sink.write(EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes())
    with filesystem.open_output_stream(f"{stem}.docs") as sink:
        sink.write(np.concatenate(doc_ids).tobytes())
    return counts


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, stem = _resolve_shard_path(folder, shard["name"])
        offsets = EliasFano.from_bytes(_read_bytes(filesystem, f"{stem}.offsets")).take(
            np.arange(shard["documents"] + 1)
        )
        non_null_ids = pa.array(
            np.frombuffer(_read_bytes(filesystem, f"{stem}.docs"), "<i8")
        )
        doc_ids = pa.concat_arrays(
            [non_null_ids, pa.nulls(shard["documents"] - len(non_null_ids), pa.int64())]
        )
        with filesystem.open_input_file(f"{stem}.ids") as source:
            for start, end in slice_ranges(offsets, SLICE_BYTES // ID_TYPE.itemsize):
                token_lists = _read_ids(
                    source, offsets[start : end + 1], shard["id_bytes"]
                )
                global_offsets = shard["end"] - shard["tokens"] + offsets[start:end]
                columns = {
                    "doc_id": doc_ids[start:end],
                    "start": global_offsets,
                    "n_tokens": token_lists.lengths(),
                }
                yield pa.record_batch({**columns, "ids": token_lists.pack()})


def _read_ids(
    source: pa.NativeFile, offsets: np.ndarray, id_bytes: int
) -> TokenIdLists:
    num_tokens = int(offsets[-1] - offsets[0])
    data = source.read_at(num_tokens * id_bytes, int(offsets[0]) * id_bytes)
    return TokenIdLists(
        np.frombuffer(data, f"<u{id_bytes}", num_tokens), offsets - offsets[0]
    )


def _resolve_shard_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    # Hadoop leaves characters such as spaces unescaped in its URIs.
    filesystem, path = fs.FileSystem.from_uri(
        quote(folder, "/:@") if urlparse(folder).scheme else os.path.abspath(folder)
    )
    return filesystem, f"{path}/shards/{name}"


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path) as source:
        return source.read()
