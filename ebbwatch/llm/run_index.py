"""Run-length index for a batch of short texts: a run-length BWT with samples at run boundaries.

Based on Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in
BWT-runs bounded space" (2020). Matching statistics are streamed as in Boucher et al., "PHONI"
(2021).
"""

from __future__ import annotations

import numpy as np

from ebbwatch.llm.arrays import sizes_to_offsets, run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 1 << _SYMBOL_BITS


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each 0 terminates a text and sorts before any later 0."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"an index holds at most {MAX_SYMBOLS} symbols, not {n}")
    positions = np.arange(n)
    padded = np.concatenate([symbols, np.zeros(4, symbols.dtype)])
    keys = np.zeros(n, np.int64)
    unterminated = np.ones(n, bool)
    for offset in range(4):
        unterminated &= padded[offset : offset + n] != 0
        keys = keys << 9 | padded[offset : offset + n] * unterminated

    ranks = np.empty(n, np.int64)
    is_new_rank = np.zeros(n, bool)
    prefix_length = 4
    while True:
        keys <<= _SYMBOL_BITS
        keys |= positions
        keys.sort()
        order = keys & (MAX_SYMBOLS - 1)
        keys >>= _SYMBOL_BITS
        np.not_equal(keys[1:], keys[:-1], out=is_new_rank[1:])
        if prefix_length == 4:
            is_new_rank[1:] |= ~unterminated[order[1:]]
        if is_new_rank[1:].all():
            return order
        ranks[order] = np.cumsum(is_new_rank, out=keys)
        np.left_shift(ranks, _SYMBOL_BITS, out=keys)
        keys[:-prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


class RunLengthIndex:
    """A run-length BWT index over one or more texts ``data[bounds[i] : bounds[i + 1]]``.

    The suffix array is discarded after construction. Each BWT run stores its symbol, its length and
    the text positions of its first and last rows. Text ``i`` occurs ``copies[i]`` times. Copies
    occupy adjacent rows, so they only lengthen runs and add no indexing cost.
    """

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, copies: np.ndarray
    ) -> None:
        self._bounds = bounds
        self._end_rows = sizes_to_offsets(copies)[:-1]
        self._symbols = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
        suffix_array = build_suffix_array(self._symbols)
        bwt = self._symbols[suffix_array - 1]

        starts = run_starts(bwt)
        n_rows = np.repeat(copies, np.diff(bounds) + 1)[suffix_array]
        self.run_lengths = np.add.reduceat(n_rows, starts, dtype=np.int64)
        self.run_starts = sizes_to_offsets(self.run_lengths)[:-1]
        self.run_symbols = bwt[starts]
        self.first_samples = suffix_array[starts]
        self.last_samples = suffix_array[np.roll(starts, -1) - 1]

        is_run_head = np.zeros(-(-self.run_lengths.sum() // 64) * 64, bool)
        is_run_head[self.run_starts] = True
        self._head_bits = np.packbits(is_run_head, bitorder="little").view("<u8")
        self._heads_before = sizes_to_offsets(np.bitwise_count(self._head_bits))

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All texts are scanned together from last byte to first using LF mapping. The longest match
        is in the row directly above or below. Within a run, that neighbor is preceded by the same
        byte, so its match grows by one. At a run boundary, the neighbor becomes a sampled endpoint
        of the nearest run of that byte.
        """
        lf_starts, match_above, match_below = self._run_tables()
        sizes = np.diff(self._bounds)
        longest_first = np.argsort(-sizes)
        rows = self._end_rows[longest_first]
        ends = self._bounds[1:][longest_first]
        active_counts = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max()))
        last_offsets = self.run_lengths - 1
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        lengths = np.empty(self._bounds[-1], np.int32)
        for step, n in enumerate(active_counts.tolist(), 1):
            run = self._run_of(rows[:n])
            offset = rows[:n] - self.run_starts[run]
            lcp_above = np.where(offset == 0, match_above[run], lcp_above[:n] + 1)
            lcp_below = np.where(
                offset == last_offsets[run], match_below[run], lcp_below[:n] + 1
            )
            rows = lf_starts[run] + offset
            lengths[ends[:n] - step] = np.maximum(lcp_above, lcp_below)
        return lengths

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_index = rows >> 6
        prefix_bits = self._head_bits[word_index] << (~rows & 63).view(np.uint64)
        return self._heads_before[word_index] + np.bitwise_count(prefix_bits) - 1

    def _run_tables(self) -> np.ndarray:
        """Return the LF mapping of each run's first row and the match lengths at its boundaries."""
        order = np.argsort(self.run_symbols, kind="stable")
        tables = np.zeros((3, len(order)), np.int64)
        tables[0, order] = sizes_to_offsets(self.run_lengths[order])[:-1]
        order = order[self.run_symbols[order] != 0]
        upper, lower = order[:-1], order[1:]
        lcp = self._common_prefix(
            self.last_samples[upper] - 1, self.first_samples[lower] - 1
        )
        tables[1, lower] = tables[2, upper] = lcp
        return tables

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each position pair, in doubling strides."""
        lengths = np.zeros(len(left), np.int64)
        active, stride = np.arange(len(left)), 8
        while len(active):
            padded = np.concatenate([self._symbols, np.zeros(stride, np.uint16)])
            windows = np.lib.stride_tricks.sliding_window_view(padded, stride)
            left_windows = windows[left[active] + lengths[active]]
            stops = (left_windows != windows[right[active] + lengths[active]]) | (
                left_windows == 0
            )
            first_stop = stops.argmax(axis=1)
            finished = stops[np.arange(len(active)), first_stop]
            lengths[active] += np.where(finished, first_stop, stride)
            active, stride = active[~finished], 2 * stride
        return lengths
