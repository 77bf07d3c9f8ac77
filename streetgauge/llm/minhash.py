"""Shingle sets, 8-bit MinHash signatures, and multi-index hashing for Hamming distance search over the signatures.

See Li and König (2010) for b-bit signatures, and Norouzi, Punjani and Fleet (2012) for multi-index hashing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import flatten, lit, transform, xxhash64

from streetgauge.llm.columns import SPACE_SEPARATED
from streetgauge.llm.udfs import text_udf
from streetgauge.llm.word_hashes import WordHashes, hash_words, mix64

# A symbol is a one-byte hash of a MinHash value. A chunk packs eight symbols into a 64-bit integer.
CHUNK_SYMBOLS = 8


@dataclass(frozen=True)
class HammingIndex:
    """Matches signatures that differ in at most ``chunk_errors`` symbols in at least one chunk.

    By the pigeonhole principle, this includes every pair whose total Hamming distance is at most ``radius``.
    """

    chunks: int = 16
    chunk_errors: int = 1

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.chunk_errors < CHUNK_SYMBOLS:
            raise ValueError(
                f"An index needs a chunk, and fewer than {CHUNK_SYMBOLS} errors in each."
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 2e-5
    ) -> HammingIndex:
        """Return the index with the fewest chunk errors that meets ``max_miss_rate`` at this Jaccard similarity."""
        for errors in range(1, CHUNK_SYMBOLS):
            if (index := cls(chunk_errors=errors)).miss_chance(
                similarity
            ) <= max_miss_rate:
                return index
        raise ValueError(
            f"A similarity of {similarity} is too low to be told from chance by these signatures."
        )

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets with this Jaccard similarity share no key."""
        chunk_match_prob = sum(
            math.comb(CHUNK_SYMBOLS, errors)
            * (1 - similarity) ** errors
            * similarity ** (CHUNK_SYMBOLS - errors)
            for errors in range(self.chunk_errors + 1)
        )
        return (1 - chunk_match_prob) ** self.chunks

    def keys(self, signature: Column) -> Column:
        """Return one join key per chunk and combination of error positions, with those positions masked out."""
        error_positions = combinations(range(CHUNK_SYMBOLS), self.chunk_errors)
        byte_masks = [
            bytes(0 if i in masked else 255 for i in range(CHUNK_SYMBOLS))
            for masked in error_positions
        ]
        masks = lit(
            [int.from_bytes(byte_mask, signed=True) for byte_mask in byte_masks]
        ).cast("array<bigint>")

        def build_chunk_keys(chunk: Column, chunk_index: Column) -> Column:
            return transform(
                masks, lambda mask: xxhash64(chunk_index, mask, chunk.bitwiseAND(mask))
            )

        return flatten(transform(signature, build_chunk_keys))

    def share_key(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signatures in ``others`` that share a key with ``signature``."""
        mismatches = (signature.view(np.uint8) != others.view(np.uint8)).view(np.uint64)
        return (np.bitwise_count(mismatches) <= self.chunk_errors).any(axis=1)


def sketch(
    text: Column, shingle_words: int, chunks: int, *, with_shingles: bool = False
) -> Column:
    """Sketch a text's shingle set as a 128-bit ``digest``, ``n_shingles``, ``signature`` and optionally ``shingles``.

    A shingle is the 64-bit hash of ``shingle_words`` consecutive words, with A-Z lowercased. A text with fewer words
    yields a single shingle.
    """
    schema = (
        "digest binary, n_shingles bigint, signature array<bigint>"
        + ", shingles array<bigint>" * with_shingles
    )

    @text_udf(schema)
    def sketch_udf(texts: pa.Array) -> pa.Array:
        batches = hash_words(texts, SPACE_SEPARATED)
        return pa.concat_arrays(
            [
                _compute_sketches(words, shingle_words, chunks, with_shingles)
                for words in batches
            ]
        )

    return sketch_udf(text)


def _compute_sketches(
    words: WordHashes, shingle_words: int, chunks: int, with_shingles: bool
) -> pa.StructArray:
    ngrams = words.grams(shingle_words).view(np.int64)
    shingle_sets = [
        _distinct(ngrams[start:end][: max(1, end - start - shingle_words + 1)])
        for start, end in pairwise(words.offsets.tolist())
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    offsets = np.concatenate([[0], np.cumsum(sizes)])

    # Shingle hashes are already well mixed, so multiplying by a random odd number serves as a random permutation.
    multipliers = (
        mix64(np.arange(1, chunks * CHUNK_SYMBOLS + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    symbols = np.zeros((len(shingle_sets), len(multipliers)), np.uint8)
    shingles32 = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    min_hashes = np.stack(
        [np.minimum.reduceat(shingles32 * factor, starts) for factor in multipliers],
        axis=1,
    )
    # Rehash before truncating: a product's low byte is determined by the shingle's low byte, which would limit
    # single-shingle texts to 256 distinct signatures.
    symbols[sizes > 0] = mix64(min_hashes.astype(np.uint64))

    columns = {
        "digest": pa.array(
            [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
            pa.binary(),
        ),
        "n_shingles": pa.array(sizes),
        "signature": pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * chunks, symbols.view(np.int64).ravel()
        ),
    }
    if with_shingles:
        columns["shingles"] = pa.ListArray.from_arrays(offsets, shingles)
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
