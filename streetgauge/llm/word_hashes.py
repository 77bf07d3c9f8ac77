"""Vectorized hashing of words and word k-grams with NumPy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Approximate batch size for hashing. It bounds the working set and keeps it in the CPU cache.
MAX_BATCH_BYTES = 2**19

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordHashes:
    """Flattened word hashes for a batch of texts. Text ``i`` maps to ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def left_in_text(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.hashes)
        )

    def grams(self, width: int) -> np.ndarray:
        """Return the hash of the ``width``-gram starting at each word, truncated at the end of its text."""
        grams = self.hashes.copy()
        remaining = self.left_in_text()
        for step in range(1, width):
            np.copyto(
                grams[:-step],
                mix64(grams[:-step]) + self.hashes[step:],
                where=remaining[:-step] > step,
            )
        return mix64(grams)


def hash_words(texts: pa.Array, word_pattern: str) -> Iterator[WordHashes]:
    """Yield word hashes batch by batch, lowercasing A-Z. ``word_pattern`` must match every non-ASCII character."""
    lowercase_bytes = bytes(range(256)).lower()
    translation_table = bytes(
        byte if re.fullmatch(word_pattern, chr(byte)) else _SPACE
        for byte in lowercase_bytes
    )
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= MAX_BATCH_BYTES:
            yield _hash_batch(batch, translation_table)
            batch, batch_bytes = [], 0
    if batch:
        yield _hash_batch(batch, translation_table)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_batch(texts: list[bytes], translation_table: bytes) -> WordHashes:
    joined = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )

    # Read each word in 8-byte chunks. Its hash is the sum of the chunk hashes, each keyed by the bytes remaining.
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    chunk_offsets = np.repeat(starts - 8 * first_chunk, chunk_counts) + 8 * np.arange(
        chunk_counts.sum()
    )
    bytes_left = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    raw_chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)[chunk_offsets]
    trimmed_chunks = raw_chunks << (64 - 8 * np.minimum(bytes_left, 8))
    return WordHashes(
        np.add.reduceat(
            mix64(mix64(trimmed_chunks) + bytes_left * _GOLDEN_RATIO), first_chunk
        ),
        offsets,
    )
