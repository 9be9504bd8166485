"""SentencePiece encoding and decoding, using dynamic programming over prefixes to encode.

Removing the last token of a byte-pair encoding (BPE) leaves the encoding of the remaining prefix. Each prefix therefore
has exactly one last token: the piece that ends there and is compatible with the preceding token. An Aho-Corasick
automaton lists the pieces ending at each position, a pairwise compatibility check selects one, and backtracking
recovers the ids (van Antwerpen and Neubeck, 2024; Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vulncast.llm.batches import (
    TokenIdLists,
    to_binary_array,
    to_byte_buffer,
    with_batch_columns,
)
from vulncast.llm.corpus import valid_utf8_text
from vulncast.llm.vocabularies import (
    DistributedTokenizerFile,
    WordCache,
    separates_punctuation,
    add_prefix_space,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 17
# Detects unsupported models: any other normalisation, model type or unknown-character handling encodes it differently.
_PROBE_TEXT = (
    " The ﬁrst  UNDERSTANDINGS\tof 12345 antidisestablishmentarians \U0010fffd "
)


def encode(
    docs: DataFrame, model: str = DEFAULT_MODEL, begin_and_end: bool = True
) -> DataFrame:
    """Tokenize each text, adding the packed token ``ids`` and the token count ``n_tokens``.

    Rows, including duplicates, are encoded independently without a shuffle. Null or empty text yields only the BOS
    and EOS ids, long text is not truncated, and empty input produces empty output. Requires a BPE model with byte
    fallback and no normalisation.
    """
    codec = DistributedTokenizerFile.read(model, PieceCodec)

    def encode_batch(texts: pa.Array) -> tuple:
        ids = codec.get().encode(texts, begin_and_end)
        return ids.pack(), ids.lengths()

    return with_batch_columns(
        docs, valid_utf8_text(), "ids BINARY, n_tokens BIGINT", encode_batch
    )


def decode(df: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's packed ``ids`` into a ``decoded`` column. Null or empty ids yield an empty string."""
    codec = DistributedTokenizerFile.read(model, PieceCodec)
    ids = F.coalesce("ids", F.lit(b""))
    return with_batch_columns(
        df,
        ids,
        "decoded STRING",
        lambda packed: [codec.get().decode(TokenIdLists.unpack(packed))],
    )


def round_trip(docs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python pass, adding both the token ids and the decoded text."""
    codec = DistributedTokenizerFile.read(model, PieceCodec)

    def round_trip_batch(texts: pa.Array) -> tuple:
        ids = codec.get().encode(texts, begin_and_end=True)
        return ids.pack(), ids.lengths(), codec.get().decode(ids)

    return with_batch_columns(
        docs,
        valid_utf8_text(),
        "ids BINARY, n_tokens BIGINT, decoded STRING",
        round_trip_batch,
    )


class _MergeState(NamedTuple):
    """One step in a piece's merge sequence: its first and last symbols and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """Splits words into pieces following BPE merge order: highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._stages = lru_cache(len(scores))(self._merge_stages)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1 and self._merge_stages(piece)[-1].first == piece:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

    def split(self, word: str) -> list[str]:
        # A prefix's last token is a single character unless a longer piece is compatible. At most one can be.
        last_pieces = list(word)
        resolved_end = -1
        is_compatible = self._compatible
        for end, (piece, length) in (
            self._automaton.iter(word) if len(self._automaton) else ()
        ):
            if end != resolved_end and (
                end < length or is_compatible(last_pieces[end - length], piece)
            ):
                last_pieces[end], resolved_end = piece, end
        pieces, end = [], len(word) - 1
        while end >= 0:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _merge_stages(self, piece: str) -> list[_MergeState]:
        symbols, stages = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-math.inf)
            stages.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return stages
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left_piece: str, right_piece: str) -> bool:
        """Return whether two adjacent pieces are both fully merged before any merge crosses their boundary."""
        left_stages = iter(self._stages(left_piece))
        right_stages = iter(self._stages(right_piece))
        left = next(left_stages)
        right = next(right_stages)
        while True:
            boundary_score = self._scores.get(left.last + right.first, -math.inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if right.next_score > left.next_score:
                right = next(right_stages)
            elif left.next_score > -math.inf:
                left = next(left_stages)
            else:
                return True


class PieceCodec:
    """Encodes and decodes Arrow batches using a SentencePiece model's vocabulary."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        token_ids = range(model.get_piece_size())
        self._is_control = np.array(
            [model.is_control(token_id) for token_id in token_ids]
        )
        self._is_byte = np.array([model.is_byte(token_id) for token_id in token_ids])
        regular_ids = [
            token_id
            for token_id in token_ids
            if not (
                self._is_control[token_id]
                or self._is_byte[token_id]
                or model.is_unknown(token_id)
            )
        ]
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._continues_character = np.isin(token_ids, self._byte_ids[0x80:0xC0])
        self._ids = {
            model.id_to_piece(token_id): [token_id] for token_id in regular_ids
        }
        self._table = PrefixTable(
            {
                model.id_to_piece(token_id): model.get_score(token_id)
                for token_id in regular_ids
            }
        )
        self._cache = WordCache(self._encode_words, separates_punctuation(self._ids))
        self._surfaces = pa.array(
            self._surface_bytes(opening=False) + self._surface_bytes(opening=True)
        )
        if self.encode(
            pa.array([_PROBE_TEXT]), begin_and_end=False
        ).ids.tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "Only merge-type models with byte fallback and without normalisation are supported."
            )

    def encode(self, texts: pa.Array, begin_and_end: bool) -> TokenIdLists:
        ids = self._cache.encode(add_prefix_space(texts))
        return (
            ids.starting_with(self._model.bos_id()).ending_with(self._model.eos_id())
            if begin_and_end
            else ids
        )

    def decode(self, batch: TokenIdLists) -> pa.Array:
        """Decode by concatenating token bytes.

        Falls back to SentencePiece to replace invalid byte sequences, which the encoder never produces.
        """
        surface_indices = batch.ids.astype(np.int32)
        if len(surface_indices) and batch.ids.max() >= len(self._is_byte):
            raise ValueError(f"The model has no token {batch.ids.max()}.")
        surface_indices[self._openings(batch)] += len(self._is_byte)
        data, offsets = to_byte_buffer(self._surfaces.take(surface_indices))
        text_bytes = to_binary_array(data, offsets[batch.offsets])
        ids_before_continuations = batch.ids[
            np.flatnonzero(self._continues_character[batch.ids]) - 1
        ]
        if self._is_byte[ids_before_continuations].all() and _is_utf8(text_bytes):
            return text_bytes.view(pa.string())
        return pa.array(
            [self._model.decode(ids.tolist()) if len(ids) else "" for ids in batch],
            pa.string(),
        )

    def _openings(self, batch: TokenIdLists) -> np.ndarray:
        """Return the index in ``batch.ids`` of each sequence's first non-control token."""
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[batch.ids]), len(batch.ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, batch.offsets[:-1])
        ]
        return first_indices[first_indices < batch.offsets[1:]]

    def _encode_words(self, words: list[str]) -> TokenIdLists:
        encoded_words = []
        for word in words:
            ids = []
            for piece in self._table.split(word.replace(" ", SPACE_MARK)):
                ids += self._ids.get(piece) or [
                    self._byte_ids[byte] for byte in piece.encode()
                ]
            encoded_words.append(ids)
        return TokenIdLists.of(encoded_words)

    def _surface_bytes(self, opening: bool) -> list[bytes]:
        """Return the decoded bytes for each token id. With ``opening``, strip the prefix space added by encoding."""
        surfaces = [b""] * len(self._is_byte)
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        for piece, (token_id,) in self._ids.items():
            surfaces[token_id] = (
                (piece.removeprefix(SPACE_MARK) if opening else piece)
                .replace(SPACE_MARK, " ")
                .encode()
            )
        surfaces[self._model.unk_id()] = self._model.decode(
            [self._model.unk_id()]
        ).encode()
        return surfaces


def _is_utf8(values: pa.Array) -> bool:
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True
