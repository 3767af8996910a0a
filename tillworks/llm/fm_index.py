"""Per-shard FM-index (Ferragina and Manzini, 2000) with vectorized search over many passages.

Symbols are word IDs starting at 1. Passages are concatenated, each terminated by a 0.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm.arrays import offsets_from_counts

_BITS_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A compressed sequence supporting rank queries, in about its entropy plus one bit per symbol.

    Frequent symbols have short codes. Each level is one bit vector with nodes in wavelet matrix
    order and the codes that end at that level last (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.maximum(np.bincount(symbols), 1)
        self._depths = np.maximum(np.ceil(np.log2(counts.sum() / counts)), 1).astype(
            np.int8
        )
        self._paths = np.zeros(len(counts), np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == level + 1)
            children = np.concatenate((nodes, nodes | 1 << level))
            nodes, self._paths[leaves] = np.split(
                children, [len(children) - len(leaves)]
            )

        self._levels = []
        codes = self._paths[symbols]
        counts_by_depth = np.bincount(
            self._depths[symbols], minlength=self._depths.max() + 1
        )
        for level, num_finished in enumerate(counts_by_depth[1:]):
            bits = (codes & 1 << level) > 0
            packed = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            )
            blocks = packed.view("<u8")
            ones_before = offsets_from_counts(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, ones_before, len(bits) - int(ones_before[-1])))
            codes = np.concatenate((codes.compress(~bits), codes.compress(bits)))
            codes = codes[: len(codes) - num_finished]
        (self._leaves,) = self._descend(
            np.arange(len(counts)), np.zeros_like(counts)[None]
        )

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` before each position in `ends[:, i]`."""
        return self._descend(symbols, ends) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        deepest_first = np.argsort(-depths, kind="stable")
        codes = self._paths[symbols[deepest_first]]
        current = positions.take(deepest_first, axis=1)
        active_counts = len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        for level, num_active in enumerate(active_counts):
            blocks, ones_before, num_zeros = self._levels[level]
            active = current[:, :num_active]
            block_idx = active >> 6
            ones_in_block = np.bitwise_count(
                blocks.take(block_idx) & _BITS_BELOW.take(active & 63)
            )
            num_ones = ones_before.take(block_idx) + ones_in_block
            active -= num_ones
            active += (codes[:num_active] >> level & 1) * (
                num_zeros + num_ones - active
            )
        leaf_positions = np.empty_like(current)
        for row, values in zip(leaf_positions, current):
            row[deepest_first] = values
        return leaf_positions


class FMIndex:
    """An index over passages tagged with owner IDs, for matches of up to `max_length` symbols.

    `owners` holds a small non-negative integer ID for each position in `text`.
    """

    def __init__(self, text: np.ndarray, owners: np.ndarray, max_length: int):
        is_terminator = text == 0
        remapped_text = np.where(
            is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
        )
        suffix_array = _build_suffix_array(remapped_text)
        self._size, self._horizon = len(text), max_length
        self._smaller = offsets_from_counts(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._first_owner = _RangeMinimumQuery(owners[suffix_array])
        self._depths = _build_lcp_array(remapped_text, suffix_array, max_length)
        self._enclosing = _find_lcp_intervals(self._depths)

    def matching_statistics(self, text: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return the longest match length from each position, among passages with a lower owner ID.

        Lengths are capped at the index's `max_length`. Each passage is searched from its end. A
        match is extended by one backward search step; if that fails, it falls back to the enclosing
        LCP interval and retries (Ohlebusch, Gog and Kügel, 2010).
        """
        statistics = np.zeros(len(text), np.int64)
        positions = np.flatnonzero(text == 0) - 1
        intervals = np.repeat([[0], [self._size]], len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(text[positions])):
            positions = positions[active]
            lengths = lengths[active]
            symbols = text[positions]
            intervals = intervals.take(active, axis=1)
            extended = self._smaller[symbols] + self._transform.rank(symbols, intervals)
            found = extended[0] < extended[1]
            hits = np.flatnonzero(found)
            found[hits] = (
                self._first_owner.of(*extended.take(hits, axis=1))
                < owners[positions[hits]]
            )

            low, high = intervals
            boundary = np.where(self._depths[low] >= self._depths[high], low, high)
            should_advance = found | (lengths == 0)
            intervals = np.where(
                found, extended, self._enclosing.take(boundary, axis=1)
            )
            lengths = np.where(found, lengths + 1, self._depths[boundary])
            statistics[positions] = lengths
            positions -= should_advance
        return np.minimum(statistics, self._horizon)


class _RangeMinimumQuery:
    """A sparse table that answers range minimum queries by combining two power-of-two ranges."""

    def __init__(self, values: np.ndarray):
        num_levels = len(values).bit_length()
        self._table = np.zeros(
            (num_levels, len(values)), np.min_scalar_type(values.max())
        )
        self._table[0] = values
        for level in range(1, num_levels):
            half = 1 << level - 1
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
        offsets = levels * self._table.shape[1]
        right_starts = stops - (1 << levels)
        return np.minimum(
            self._table.take(offsets + starts), self._table.take(offsets + right_starts)
        )


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Unique passage terminators allow an early exit."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        sorted_ranks = np.cumsum(np.diff(keys[suffix_array], prepend=-1) > 0)
        if sorted_ranks[-1] == len(text):
            return suffix_array
        ranks[suffix_array], prefix_length = sorted_ranks, 2 * prefix_length


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at `max_length`, with 0 at both ends."""
    padded = np.pad(text.astype(np.int32), (0, max_length))
    lcp = np.zeros(len(text) + 1, np.int32)
    prefix_matches = np.ones(len(text) - 1, bool)
    for depth in range(max_length):
        symbols = padded[depth:].take(suffix_array)
        prefix_matches &= symbols[1:] == symbols[:-1]
        lcp[1:-1] += prefix_matches
    return lcp


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """For each pair of adjacent sorted suffixes, return the interval that shares their LCP."""
    intervals = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for depth in range(1, lcp.max() + 1):
        bounds = np.flatnonzero(lcp < depth)
        positions = np.flatnonzero(lcp == depth)
        right_idx = np.searchsorted(bounds, positions)
        intervals[:, positions] = bounds[right_idx - 1], bounds[right_idx]
    return intervals
