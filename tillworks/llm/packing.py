"""Bin-pack document pieces into training sequences, with a per-partition optimality check.

Each partition is packed with best-fit decreasing. Dual feasible functions (Fekete and Schepers,
2001) give a lower bound on its sequence count, and a partition that meets the bound is optimal. The
other partitions reshuffle their underfilled or underweight sequences, and each new partition is
repacked. A new packing is accepted only if it uses fewer sequences.

All partitions use the function with the tightest bound for the whole corpus. This makes their bounds
additive, so an optimal partition can save less than one sequence by exchanging pieces with another.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import offsets_from_counts
from tillworks.llm.corpus import columns_except, hash_bucket
from tillworks.operators.frames import union_all
from tillworks.scratch import materialize

PARTITION_PIECES = 10_000
# Partition size multiplier for repacking rounds, as leftover pieces need more candidates to fit with.
EXCHANGE_FACTOR = 8
# Maximum number of steps in the step functions evaluated for the lower bound.
BOUND_STEPS = 20

_PLACEMENTS_SCHEMA = (
    "key long, length long, sequence_id long, offset long, movable boolean"
)


def pack(
    pieces: DataFrame, capacity: int, pieces_per_partition: int = PARTITION_PIECES
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, laying pieces out contiguously from 0.

    `length` must be between 1 and `capacity`. Every row, including duplicates, is placed exactly
    once, and existing `sequence_id` and `offset` columns are overwritten. Rows are distributed into
    partitions of about `pieces_per_partition` regardless of content, and only their lengths are used
    for packing. Repacking continues as long as it reduces the sequence count.
    """
    row = F.struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row")
    keyed = materialize(
        pieces.select(F.monotonically_increasing_id().alias("key"), row)
    )
    length = F.col("row.length").cast("long")
    movable = keyed.select(
        "key", length.alias("length"), F.col("key").alias("sequence_id")
    )
    movable = movable.withColumn("offset", F.lit(0).cast("long"))
    histogram = _length_histogram(movable, capacity)
    piece_count = sequence_count = int(histogram.sum())
    weights = dual_feasible_function(histogram)

    finalized = []
    is_sequence_start = F.col("offset") == 0
    while piece_count:
        num_partitions = math.ceil(
            piece_count / pieces_per_partition / (EXCHANGE_FACTOR if finalized else 1)
        )
        partition = hash_bucket(
            num_partitions, "sequence_id", F.lit(len(finalized))
        ).alias("partition")
        groups = movable.select("*", partition).groupBy("partition")
        packed = materialize(
            groups.applyInArrow(
                lambda table: _repack(table, weights), _PLACEMENTS_SCHEMA
            )
        )
        finalized.append(packed.filter(~F.col("movable")))
        movable = packed.filter("movable").drop("movable")

        count_before = sequence_count
        count_after, piece_count, sequence_count = packed.agg(
            F.count_if(is_sequence_start),
            F.count_if("movable"),
            F.count_if(F.col("movable") & is_sequence_start),
        ).first()
        if num_partitions == 1 or count_after == count_before:
            break

    placements = union_all([*finalized, movable]).select("key", "sequence_id", "offset")
    return keyed.join(placements, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id` with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place items in decreasing order of length, each into the fullest bin it fits in.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(residuals, length)
        if best_fit == len(residuals):
            residual, bin_id = capacity, item
        else:
            residual = residuals[best_fit]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit]
        bins[item], offsets[item] = bin_id, capacity - residual
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins, offsets


def dual_feasible_function(histogram: np.ndarray) -> np.ndarray:
    """Return a weight per length such that no bin's total exceeds the weight of a full-length item.

    `histogram` holds the item count for each length up to the capacity, and the weights that
    maximize its lower bound are selected. Each step function is evaluated at every threshold: items
    shorter than the threshold get weight 0, and items that leave less free space than the threshold
    get the weight of a full bin.
    """
    capacity = len(histogram) - 1
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = (
        histogram.sum() - offsets_from_counts(histogram)[capacity - thresholds + 1]
    )

    step_functions = [sizes]
    for num_steps in range(1, BOUND_STEPS + 1):
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        step_functions.append(
            np.where(remainder == 0, sizes * num_steps, step * capacity)
        )
    bounds = []
    for weights in step_functions:
        prefix_sums = offsets_from_counts(histogram * weights)
        medium_item_weights = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        bounds.append(large_item_counts + medium_item_weights / weights[capacity])
    best, threshold = divmod(int(np.argmax(bounds)), len(thresholds))
    weights = np.where(
        sizes > capacity - threshold,
        step_functions[best][capacity],
        step_functions[best],
    )
    return np.where(sizes < threshold, 0, weights)


def lower_bound(lengths: np.ndarray, weights: np.ndarray) -> int:
    """Compute a lower bound on the bin count from the weights of a dual feasible function."""
    return int(-(-weights[lengths].sum() // weights[-1]))


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces by length. `capacity` bounds the number of rows collected to the driver."""
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(length).count().collect())
    if None in counts:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def _repack(table: pa.Table, weights: np.ndarray) -> pa.Table:
    """Repack a partition of complete sequences and flag the pieces eligible for the next round."""
    table = table.sort_by("key")
    capacity = len(weights) - 1
    keys = table["key"].to_numpy()
    lengths = table["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(offsets == 0) >= np.count_nonzero(
        table["offset"].to_numpy() == 0
    ):
        bins, offsets = (
            np.searchsorted(keys, table["sequence_id"]),
            table["offset"].to_numpy(),
        )

    bin_lengths, bin_weights = (
        np.bincount(bins, sizes)[bins] for sizes in (lengths, weights[lengths])
    )
    is_optimal = np.count_nonzero(offsets == 0) == lower_bound(lengths, weights)
    has_slack = (bin_lengths < capacity) | (bin_weights < weights[-1])
    # The lowest-weight sequences of different optimal partitions may still be merged.
    movable = has_slack & ((bins == bins[bin_weights.argmin()]) | (not is_optimal))
    columns = [keys, lengths, keys[bins], offsets, movable]
    return pa.table(columns, ["key", "length", "sequence_id", "offset", "movable"])
