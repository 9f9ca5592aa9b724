"""Convert texts to sequences of word hashes and word shingle hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbwatch.llm import arrays
from ebbwatch.llm.arrays import window_hashes

# Sized so that intermediate arrays fit in the CPU cache.
_TEXT_BYTES_PER_BATCH = 1 << 17
_MATRIX_CELLS = 1 << 17


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's lowercased, whitespace-separated words."""
    word_hashes = []
    for chunk in arrays.iter_chunk_slices(
        np.diff(arrays.to_utf8_buffer(texts)[1]), _TEXT_BYTES_PER_BATCH
    ):
        data, offsets = arrays.to_utf8_buffer(pc.utf8_lower(texts[chunk]))
        starts, ends = arrays.find_true_runs(arrays.non_whitespace_mask(data), offsets)
        hashes = arrays.hash_spans(data, starts, ends)
        word_hashes += [
            hashes[a:b] for a, b in pairwise(np.searchsorted(starts, offsets).tolist())
        ]
    return word_hashes


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` words. A shorter or empty text yields a single shingle."""
    return (
        window_hashes(words, min(width, len(words)))
        if len(words)
        else np.zeros(1, np.uint64)
    )


def hash_shingles_batch(texts: Sequence[np.ndarray], width: int) -> list[np.ndarray]:
    """Compute ``hash_shingles`` for multiple texts in one pass over their concatenated words."""
    hashes = window_hashes(np.concatenate(texts), width)
    bounds = pairwise(arrays.sizes_to_offsets([len(words) for words in texts]).tolist())
    return [
        (
            hashes[start : end - width + 1]
            if len(words) >= width
            else hash_shingles(words, width)
        )
        for words, (start, end) in zip(texts, bounds)
    ]


def build_hash_family(size: int, seed: int) -> np.ndarray:
    """Return ``size`` (odd multiplier, offset) pairs, reproducible across NumPy versions."""
    coefficients = [
        xxhash.xxh3_64_intdigest(str(i).encode(), seed) for i in range(2 * size)
    ]
    return np.array(coefficients, np.uint64).reshape(size, 2) | np.array(
        [1, 0], np.uint64
    )


def iter_permuted_hashes(
    hash_family: np.ndarray, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ``(a * value + b) mod 2^64`` in bounded-size chunks, one row per hash function."""
    chunk_size = max(1, _MATRIX_CELLS // len(values))
    for start in range(0, len(hash_family), chunk_size):
        coefficients = hash_family[start : start + chunk_size]
        permuted = coefficients[:, :1] * values
        permuted += coefficients[:, 1:]
        yield permuted
