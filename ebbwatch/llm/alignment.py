"""Banded, bit-parallel edit distance.

Implements the recurrence from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau
edit distances" (2003), using Python's arbitrary-precision integers as bit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_INITIAL_BAND_WIDTH = 128
_COMPARISONS_PER_BATCH = 1 << 20


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Narrow bands are tried first, so near-identical sequences of any length take linear time.
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance:
        return False
    if (
        length_diff + np.count_nonzero(shorter != longer[: len(shorter)])
        <= max_distance
    ):
        return True
    max_margin = (max_distance - length_diff) // 2
    margin = _INITIAL_BAND_WIDTH
    while not _aligns_within_band(
        longer, shorter, min(margin, max_margin), max_distance
    ):
        if margin >= max_margin:
            return False
        margin *= 8
    return True


def _aligns_within_band(
    longer: np.ndarray, shorter: np.ndarray, margin: int, max_distance: int
) -> bool:
    """Return whether an alignment within the band costs at most ``max_distance``.

    The band extends ``margin`` diagonals beyond those through the matrix's start and end corners.
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    end_diagonal_bit = 1 << (distance + margin)
    vert_pos = band_mask >> margin << margin
    vert_neg = 0
    for match_mask in _iter_band_match_masks(longer, shorter, margin, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & end_diagonal_bit:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_zero >> 1 | horiz_pos))
        vert_neg = diag_zero >> 1 & horiz_pos
    return True


def _iter_band_match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per element of ``shorter``, marking its in-band matches in ``longer``."""
    padding = np.full(margin, np.iinfo(np.int64).min)
    padded = np.concatenate([padding, longer, padding])
    bands = np.lib.stride_tricks.sliding_window_view(padded, width)
    batch_size = max(1, _COMPARISONS_PER_BATCH // width)
    for start in range(0, len(shorter), batch_size):
        matches = (
            bands[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        for bits in np.packbits(matches, axis=1, bitorder="little"):
            yield int.from_bytes(bits.tobytes(), "little")
