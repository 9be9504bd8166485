"""Elias-Fano encoding of sorted offsets, with a sampled select index for random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 128
# Signature, number of values, low bits per value, and the word counts of the low and high arrays.
_HEADER = struct.Struct("<8s4I")
_SIGNATURE = b"EFOFFS01"
_WORD = np.dtype("<u8")
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """Stores ``count`` non-decreasing values up to u in about 2.25 + log2(u / count) bits each.

    The lowest ``low_bits`` bits of each value are bit-packed in ``low``. The upper bits of value ``i`` are unary-coded
    by setting bit ``upper + i`` of ``high``. ``samples`` holds the 32-bit position of every 128th set bit.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if (
            not 0 < len(values) < 1 << 30
            or values[0] < 0
            or (np.diff(values) < 0).any()
        ):
            raise ValueError(
                "Expected between 1 and 2**30 ascending values, none of them negative."
            )
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        bits = np.unpackbits(
            values.astype(_WORD)[:, None].view(np.uint8), axis=1, bitorder="little"
        )
        set_positions = (values >> low_bits) + np.arange(len(values))
        unary = np.zeros(set_positions[-1] + 1, np.uint8)
        unary[set_positions] = 1
        samples = set_positions[::SAMPLE_EVERY].astype("<u4")
        return cls(
            len(values),
            low_bits,
            _words(bits[:, :low_bits].ravel()),
            _words(unary),
            samples,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        signature, count, low_bits, low_words, high_words = _HEADER.unpack_from(data)
        if signature != _SIGNATURE:
            raise ValueError("Not a file of Elias-Fano offsets.")
        words = np.frombuffer(data, _WORD, low_words + high_words, _HEADER.size)
        samples = np.frombuffer(
            data, "<u4", -(-count // SAMPLE_EVERY), _HEADER.size + words.nbytes
        )
        return cls(count, low_bits, words[:low_words], words[low_words:], samples)

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            _SIGNATURE, self.count, self.low_bits, len(self.low), len(self.high)
        )
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the others."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are {self.count} values.")
        return (self._select(indices) - indices) << self.low_bits | self._low_parts(
            indices
        )

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate set bits of ``high`` by rank: scan words from the preceding sample, then binary search in the word."""
        word_index, shift = np.divmod(
            self.samples[indices // SAMPLE_EVERY].astype(np.int64), 64
        )
        bits = self.high[word_index] >> shift.astype(_WORD) << shift.astype(_WORD)
        to_skip = indices % SAMPLE_EVERY
        active = np.arange(len(indices))
        while len(active := active[np.bitwise_count(bits[active]) <= to_skip[active]]):
            to_skip[active] -= np.bitwise_count(bits[active])
            word_index[active] += 1
            bits[active] = self.high[word_index[active]]
        positions = word_index * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(bits & np.uint64((1 << half_width) - 1))
            in_upper_half = lower_count <= to_skip
            to_skip -= lower_count * in_upper_half
            positions += half_width * in_upper_half
            bits[in_upper_half] >>= np.uint64(half_width)
        return positions

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = np.divmod(indices * self.low_bits, 64)
        shift = shift.astype(_WORD)
        bits = (
            self.low[word_index] >> shift
            | self.low.take(word_index + 1, mode="clip")
            << (np.uint64(63) - shift)
            << _ONE
        )
        return (bits & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(
        _WORD
    )
