"""Vectorized NumPy helpers for text batches: byte buffers, tokenization and window hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers with well-mixed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their ``len(texts) + 1`` offsets."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. The inverse of ``to_utf8_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def lists(parts: Sequence[np.ndarray]) -> pa.Array:
    """Build one Arrow list per part, reinterpreting unsigned hashes as Spark's signed integers."""
    values = np.concatenate(parts)
    offsets = sizes_to_offsets([len(part) for part in parts])
    return pa.ListArray.from_arrays(offsets, values.view(f"i{values.itemsize}"))


def iter_chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices, each totalling at most ``target_size`` excluding its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return index arrays for every ``(i, j)`` with ``0 <= j < counts[i]``, in order."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(counts)[group_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def without_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove ``spans`` from ``text``. The spans must already be sorted and merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``width`` values by combining overlapping halves, in log2 steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    hashes = left * _GOLDEN_RATIO_64
    hashes += right
    hashes ^= hashes >> np.uint64(31)
    hashes *= _HASH_MIX_MULTIPLIER
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    return reduce_sliding_windows(
        (values.astype(np.uint64) + np.uint64(1)) * _HASH_MIX_MULTIPLIER,
        width,
        hash_pairs,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        values = blocks[positions] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip")
        salt = n_remaining.view(np.uint64)
        return hash_pairs(hash_pairs(values, salt), salt)

    sizes = ends - starts
    hashes = hash_blocks(starts, sizes)
    long_span_ids = np.flatnonzero(sizes > 8)
    group_ids, block_indices = expand_counts((sizes[long_span_ids] - 1) // 8)
    span_ids = long_span_ids[group_ids]
    offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, sizes[span_ids] - offsets),
    )
    return hashes


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded tokens for a batch of texts.

    Token ``i`` is ``vocabulary[ids[i]]`` and spans bytes ``starts[i]`` to ``ends[i]`` of its
    source text. Text ``t`` contains the tokens from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, token_mask_fn: Callable[[np.ndarray], np.ndarray]
    ) -> TokenizedBatch:
        """Tokenize texts into maximal runs of the bytes selected by ``token_mask_fn``."""
        data, text_offsets = to_utf8_buffer(texts)
        token_mask = token_mask_fn(data)
        starts, ends = find_true_runs(token_mask, text_offsets)
        encoded = from_utf8_buffer(
            data[token_mask], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(bounds))
        ids = encoded.indices.to_numpy()
        return cls(
            encoded.dictionary, ids, starts - text_starts, ends - text_starts, bounds
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the source text for each token position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting every byte except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting ASCII letters, digits and all bytes of non-ASCII characters."""
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    return is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)
