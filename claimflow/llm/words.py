"""Vectorized word splitting and hashing for batches of UTF-8 texts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from claimflow.llm.arrays import lengths_to_offsets, concat_ranges


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches ``pattern`` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def deterministic_randoms(count: int) -> np.ndarray:
    """Generate pseudorandom unsigned 64-bit integers that are the same on every machine."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    remaining = np.repeat(lengths, chunk_counts) - 8 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    chunks = uint64_view[np.repeat(ends, chunk_counts) - remaining] << (
        8 * np.maximum(8 - remaining, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of ``size`` consecutive items."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_size = current_size + step
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges of ``data``. Text i has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of the bytes in a ``byte_class`` table, which must exclude the line feed."""
        data = b"\n".join([b"", *texts, b""])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)
