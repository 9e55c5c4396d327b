"""Vectorised word splitting and hashing for blocks of texts, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# Odd multipliers for polynomial hashes modulo 2^64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word offsets into a shared byte buffer.

    Word i is `data[starts[i]:ends[i]]`. Text t has words `bounds[t]` to `bounds[t + 1]`, exclusive.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        sums = mix64(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        word_idx, chunk_idx = ragged_indices((lengths - 1) // 8)
        offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(sums, word_idx, mix64(mix64(chunks) + offsets.astype(np.uint64)))
        return mix64(sums + lengths.astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and in-text word offset of every sliding window of `size` words."""
        return ragged_indices(np.maximum(self.counts() - size + 1, 0))


class SortedHashes:
    """Sorted distinct hashes, with a lookup table on their leading bits to reject most misses."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 4
        self.hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching queries and their positions in `hashes`."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        positions = np.searchsorted(self.hashes, queries[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on runs of the given ASCII separators. Texts must not be null."""
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    data = padded.buffers()[2][: offsets[-1]].to_pybytes() + b" " * 8
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


class RollingHash:
    """Constant-time Rabin-Karp hashing, modulo 2^64, of any slice of a sequence."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self._powers = _powers(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _powers(pow(base, -1, 2**64), len(values)), out=self._sums[1:]
        )

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hashes of the slices with the given starts and lengths."""
        stops = starts + length
        return (self._sums[stops] - self._sums[starts]) * self._powers[stops]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair (i, j) with j < counts[i], in order, as two arrays."""
    row_idx = np.repeat(np.arange(len(counts)), counts)
    return row_idx, np.arange(len(row_idx)) - (np.cumsum(counts) - counts)[row_idx]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values without sorting; return their codes and one input index per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.zeros(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
