"""Task-local routines for the Jaccard similarity join: index-level and answer-level skipping.

Both follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017). A set is represented by its size and the sorted tokens it shares with at least one other set.
Tokens unique to a set are treated as sorting first. Thresholds are integer percentages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import (
    contains,
    split_by_weight,
    concat_ranges,
    find_runs,
    value_counts,
)

_CANDIDATE_BATCH_SIZE = 1 << 19
_CHANGE_BATCH_SIZE = 2048


class Block(NamedTuple):
    """A group of similar sets, delta-encoded against one representative set, the `leader`.

    Token `changes[i]` is in the symmetric difference of the leader and member `changed[i]`.
    `changes` is sorted in ascending order.
    """

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    changes: np.ndarray
    changed: np.ndarray

    @classmethod
    def of(
        cls,
        set_ids: np.ndarray,
        copies: np.ndarray,
        sizes: np.ndarray,
        sets: Sequence[np.ndarray],
    ) -> Block:
        """Build a block whose leader is the medoid: the set with the least total difference."""
        members = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        _, inverse, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        leader = sets[
            np.bincount(members, 2 * token_counts[inverse] - len(sets)).argmax()
        ]
        differences = [
            np.setxor1d(tokens, leader, assume_unique=True) for tokens in sets
        ]
        changes = np.concatenate(differences)
        changed = np.repeat(
            np.arange(len(sets)), [len(tokens) for tokens in differences]
        )
        order = np.argsort(changes, kind="stable")
        return cls(set_ids, copies, sizes, leader, changes[order], changed[order])

    def signs(self) -> np.ndarray:
        """Return 1 for each change that adds a token and -1 for each that removes one."""
        return 1 - 2 * contains(self.leader, self.changes)

    def gains_among(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with the sorted `tokens`, minus the leader's overlap."""
        deltas = self.signs() * contains(tokens, self.changes)
        return np.bincount(self.changed, deltas, len(self.sizes)).astype(np.int64)

    def centre(self) -> np.ndarray:
        """Return the tokens present in a majority of the sets, or the leader if there are none."""
        tokens, change_counts = value_counts(self.changes)
        majority_changes = tokens[2 * change_counts > len(self.sizes)]
        majority = np.setxor1d(self.leader, majority_changes, assume_unique=True)
        return majority if len(majority) else self.leader

    def to_bytes(self) -> bytes:
        return (
            np.concatenate([[len(field) for field in self], *self])
            .astype("<i8")
            .tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        lengths, values = np.split(np.frombuffer(data, "<i8"), [len(cls._fields)])
        return cls(*np.split(values, np.cumsum(lengths[:-1])))


def min_overlap(size: np.ndarray | int, threshold_pct: int) -> np.ndarray | int:
    """Return the minimum overlap a set of this size needs to meet the similarity threshold."""
    return -(-size * threshold_pct // 100)


def build_index_entries(
    sizes: np.ndarray, sets: Sequence[np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Build an inverted index entry (token, size, max match size) for each prefix token in a block.

    The first common token of two matching sets lies in both prefixes. The later its position, the
    fewer tokens remain to overlap, which limits the size of a matching set (positional filtering).
    Each entry aggregates over the block's sets, taking the smallest size and largest max match size.
    """
    lengths = np.array([len(tokens) for tokens in sets])
    prefix_lengths = lengths - min_overlap(sizes, threshold_pct) + 1
    tokens = np.concatenate(
        [tokens[:prefix_length] for tokens, prefix_length in zip(sets, prefix_lengths)]
    )
    size = np.repeat(sizes, prefix_lengths)
    remaining = np.repeat(lengths, prefix_lengths) - concat_ranges(0, prefix_lengths)
    max_match_size = remaining * (100 + threshold_pct) // threshold_pct - size
    order = np.argsort(tokens)
    starts, _ = find_runs(tokens[order])
    bounds = np.minimum.reduceat(size[order], starts), np.maximum.reduceat(
        max_match_size[order], starts
    )
    return np.array([tokens[order[starts]], *bounds], "<i8")


def candidate_pairs(entries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield owner pairs, smaller id first, whose entries for a token meet each other's size bound.

    `entries` holds owner, component, token, size and max match size. Each token's posting list is
    split into runs of equal set size, sorted by position. A probe skips runs above its max match
    size, and scans the others only up to the first entry that fails the positional filter. Owners
    in the same nonzero component are already connected, so they also skip each other's runs.
    """
    _, components, tokens, sizes, max_match_sizes = entries
    order = np.lexsort((-max_match_sizes, components, sizes, tokens))
    owners, components, tokens, sizes, max_match_sizes = entries[:, order]
    run_starts, run_lengths = find_runs(tokens, sizes, components)
    _, list_lengths = find_runs(tokens)
    stride = max(max_match_sizes.max(), sizes.max()) + 1
    list_keys = np.repeat(np.arange(len(list_lengths)), list_lengths) * stride
    run_keys = (list_keys + sizes)[run_starts]
    entry_keys = (
        np.repeat(np.arange(len(run_starts)), run_lengths) * stride - max_match_sizes
    )

    first_run = np.searchsorted(run_keys, list_keys)
    run_counts = np.searchsorted(
        run_keys, list_keys + np.minimum(sizes, max_match_sizes), "right"
    )
    run_counts -= first_run
    for batch in split_by_weight(run_counts, _CANDIDATE_BATCH_SIZE):
        probes = np.repeat(np.arange(batch.start, batch.stop), run_counts[batch])
        probed_runs = concat_ranges(first_run[batch], run_counts[batch])
        cutoffs = np.searchsorted(
            entry_keys, probed_runs * stride - sizes[probes], "right"
        )
        hits = np.maximum(np.minimum(cutoffs, probes) - run_starts[probed_runs], 0)
        probe_components = components[probes]
        hits[
            (probe_components != 0)
            & (probe_components == components[run_starts[probed_runs]])
        ] = 0
        for chunk in split_by_weight(hits, _CANDIDATE_BATCH_SIZE):
            hit_indices = concat_ranges(run_starts[probed_runs[chunk]], hits[chunk])
            pairs = np.sort(
                [np.repeat(owners[probes[chunk]], hits[chunk]), owners[hit_indices]],
                axis=0,
            )
            pairs = pairs[:, np.lexsort(pairs)]
            yield pairs[:, find_runs(*pairs)[0]]


def intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Compute the pairwise intersection sizes between the sets of two blocks.

    Only the two leaders are intersected directly. The left leader's overlap with each right set is
    derived from that set's changes, then adjusted for each left set using its own changes.
    """
    left_signs = left.signs()
    right_signs = right.signs()

    def build_change_matrix(
        tokens: np.ndarray, block: Block, signs: np.ndarray
    ) -> np.ndarray:
        mask = contains(tokens, block.changes)
        matrix = np.zeros((len(block.sizes), len(tokens)), np.float32)
        columns = np.searchsorted(tokens, block.changes[mask])
        matrix[block.changed[mask], columns] = signs[mask]
        return matrix

    leader_overlaps = contains(left.leader, right.leader).sum() + right.gains_among(
        left.leader
    )
    overlaps = leader_overlaps + left.gains_among(right.leader)[:, None]
    common_changes = np.intersect1d(
        value_counts(left.changes)[0],
        value_counts(right.changes)[0],
        assume_unique=True,
    )
    for start in range(0, len(common_changes), _CHANGE_BATCH_SIZE):
        batch = common_changes[start : start + _CHANGE_BATCH_SIZE]
        correction = (
            build_change_matrix(batch, left, left_signs)
            @ build_change_matrix(batch, right, right_signs).T
        )
        overlaps += correction.astype(np.int64)
    return overlaps


def compare_blocks(
    left: Block, right: Block, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match matrix (excluding self-matches) and all pairwise Jaccard similarities."""
    overlaps = intersection_sizes(left, right)
    union_sizes = left.sizes[:, None] + right.sizes - overlaps
    is_match = (100 * overlaps >= threshold_pct * union_sizes) & (
        left.set_ids[:, None] != right.set_ids
    )
    return is_match, overlaps / union_sizes


def in_core(block: Block, centre: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Flag sets close enough to `centre` that any two, from any blocks, are guaranteed to match.

    The intersection of two sets is at least the centre minus the tokens either lacks, and their
    union is at most the centre plus the tokens either adds. Each set may use half of the slack
    allowed by the threshold.
    """
    overlaps = contains(centre, block.leader).sum() + block.gains_among(centre)
    missing = len(centre) - overlaps
    added = block.sizes - overlaps
    return 2 * (100 * missing + threshold_pct * added) <= (100 - threshold_pct) * len(
        centre
    )


def propagate_min_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label both sides of a bipartite graph with the minimum id in each connected component."""
    while True:
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, row_ids[:, None]).min(axis=1)
        )
        new_col_ids = np.minimum(
            col_ids, np.where(adjacency, new_row_ids[:, None], col_ids).min(axis=0)
        )
        if (new_row_ids == row_ids).all() and (new_col_ids == col_ids).all():
            return row_ids, col_ids
        row_ids, col_ids = new_row_ids, new_col_ids
