"""NumPy idioms for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers `start, ..., start + count - 1` of each pair, one range behind the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which all columns stay the same."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def contains(ascending: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value occurs in a sorted, non-empty array."""
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that weigh at most `limit`, or hold a single item."""
    through = offsets_from_counts(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(through, through[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly and one-to-one, by the finalizer of SplitMix64."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)
