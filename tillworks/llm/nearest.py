"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are lifted onto a sphere with one extra dimension, which reduces maximum inner product search
to nearest neighbour search. Queries and data are assigned to the cell of their nearest pivot.
Per-cell statistics bound the kNN distance of each cell's queries, so a vector is replicated only to
query groups for which it is a candidate. Each group is then scored locally with exact integer results.

To mitigate skew, groups are hash-partitioned by id into query blocks and data slices, spreading a
large cell over many tasks. On unclustered data the bounds prune little, and the join degrades to a
full scan of the data for each query block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import concat_ranges
from tillworks.llm.corpus import hash_bucket, deduplicate_by_id, get_shuffle_partitions
from tillworks.operators.ranking import top_per_group
from tillworks.scratch import materialize

# Bounds all collected and broadcast data: k + 1 distances per pivot, or one per pair of pivots.
MAX_PIVOTS = 1024
BLOCK_QUERIES = 4096
# Approximate limit on the data vector components, and on the scores, a task holds in memory at once.
VALUES_PER_TASK = 2 << 20

_MIN_SLICE_ROWS = 128
# Widens the bounds by far more than the floating-point error of distances on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
_SCORES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` as floor(scale * x), returning `vec_id` and `vector`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    quantized = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * scale)
    )
    return vectors.filter(F.forall("embedding", is_finite)).select(
        "vec_id", quantized.alias("vector")
    )


def top_k(
    queries: DataFrame, data: DataFrame, k: int = 10, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return each query's `k` largest inner products: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and an integer `vector` without nulls, as produced by `quantize`.
    Self-matches are excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    queries, data = (
        deduplicate_by_id(
            df.select(F.col("vec_id").cast("long"), "vector"), "vec_id", "vector"
        )
        for df in (queries, data)
    )
    space = _PivotSpace.around(data)
    queries, data = space.locate(queries, as_queries=True), space.locate(
        data, as_queries=False
    )
    groups, routes = _plan(space, queries, data, k, block_queries)

    tile_keys = ["group", "block", "slice"]
    tiled_queries = queries.join(
        F.broadcast(spark.createDataFrame(groups)), "cell"
    ).select(
        "vec_id",
        "vector",
        "group",
        _hash_partition_id("blocks", "block"),
        _each("slices", "slice"),
    )
    candidates = data.join(F.broadcast(spark.createDataFrame(routes)), "cell")
    candidates = candidates.filter(F.col("distance") >= F.col("from_distance")).select(
        "vec_id",
        "vector",
        "group",
        _each("blocks", "block"),
        _hash_partition_id("slices", "slice"),
    )
    width = space.width
    scores = tiled_queries.groupBy(tile_keys).cogroup(candidates.groupBy(tile_keys))
    scores = scores.applyInArrow(
        lambda left, right: _local_top_k(left, right, k, width), _SCORES_SCHEMA
    )
    top_scores = top_per_group(
        scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_scores.select("query_id", "rank", "vec_id", "score")


def _hash_partition_id(count_col: str, name: str) -> Column:
    return hash_bucket(F.col(count_col), "vec_id").alias(name)


def _each(count_col: str, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1)).alias(name)


@dataclass(frozen=True)
class _PivotSpace:
    """Pivots on the unit sphere, for data with `width` dimensions and a norm of at most `radius`."""

    width: int
    radius: float
    pivots: np.ndarray

    @classmethod
    def around(cls, data: DataFrame) -> _PivotSpace:
        """Build the space by hash-sampling about sqrt(row count) vectors as pivots."""
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stats = data.agg(F.count("*"), F.max(F.size("vector")), F.max(squared_norm))
        row_count, width, max_squared_norm = stats.first()
        width = width or 0
        radius = math.sqrt(max_squared_norm or 1)
        sample = data.orderBy(F.xxhash64("vec_id")).limit(
            min(math.isqrt(row_count), MAX_PIVOTS)
        )
        return cls(
            width,
            radius,
            _lift_to_sphere(_to_matrix(sample.toArrow()["vector"], width) / radius),
        )

    def locate(self, rows: DataFrame, as_queries: bool) -> DataFrame:
        """Add the `cell` of each row's nearest pivot and the `distance` to it, then materialize."""
        width, radius = self.width, self.radius
        pivots = rows.sparkSession.sparkContext.broadcast(self.pivots)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch_size = VALUES_PER_TASK // len(pivots.value)
            for batch in (
                b.slice(i, batch_size)
                for b in batches
                for i in range(0, len(b), batch_size)
            ):
                points = _to_matrix(batch["vector"], width).astype(float)
                norms = np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
                if as_queries:
                    points = np.pad(points / norms, ((0, 0), (0, 1)))
                else:
                    points = _lift_to_sphere(points / radius)
                distances = _pairwise_distances(points, pivots.value)
                with_cell = batch.append_column("cell", pa.array(distances.argmin(1)))
                yield with_cell.append_column("distance", pa.array(distances.min(1)))

        rows = rows.filter(F.lit(len(self.pivots) > 0))
        rows = rows.select("vec_id", F.col("vector").cast("array<long>"))
        schema = "vec_id long, vector array<long>, cell long, distance double"
        return materialize(rows.mapInArrow(assign_cells, schema))


def _plan(
    space: _PivotSpace, queries: DataFrame, data: DataFrame, k: int, block_queries: int
) -> tuple[pa.Table, pa.Table]:
    """Map each query cell to a group, and each group to its candidate data cells.

    Within a data cell, only vectors at least `from_distance` from the pivot are candidates.
    """
    pivot_distances = _pairwise_distances(space.pivots, space.pivots)
    query_counts, query_radii = _collect_cell_stats(queries, len(pivot_distances))
    data_counts, data_radii = _collect_cell_stats(data, len(pivot_distances))
    nearest_to_pivot = top_per_group(
        data.select("cell", "distance"), ["cell"], ["distance"], k + 1, "rank"
    )
    cells, distances, _ = (
        column.to_numpy() for column in nearest_to_pivot.toArrow().columns
    )

    def compute_thresholds(cell: int) -> np.ndarray:
        """Return pivot distances below which k + 1 other vectors are closer to every query in `cell`."""
        upper_bounds = np.sort(
            query_radii[cell] + pivot_distances[cell, cells] + distances
        )
        knn_bound = upper_bounds[k] if len(upper_bounds) > k else math.inf
        return (
            pivot_distances[cell] - query_radii[cell] - knn_bound - _DISTANCE_TOLERANCE
        )

    groups, routes = [], []
    num_partitions = get_shuffle_partitions(data.sparkSession)
    for group, query_cells in enumerate(
        _group_nearby_cells(pivot_distances, query_counts, block_queries)
    ):
        thresholds = np.min([compute_thresholds(cell) for cell in query_cells], axis=0)
        data_cells = np.flatnonzero(
            (data_counts > 0) & (thresholds <= data_radii)
        ).tolist()
        num_rows = data_counts[data_cells].sum()
        num_queries = query_counts[query_cells].sum()
        num_blocks = math.ceil(num_queries / block_queries)
        slices_for_parallelism = min(
            num_partitions * num_queries / query_counts.sum() / num_blocks,
            num_rows / _MIN_SLICE_ROWS,
        )
        num_slices = math.ceil(
            max(num_rows * space.width / VALUES_PER_TASK, slices_for_parallelism)
        )
        tiling = {"group": group, "blocks": num_blocks, "slices": num_slices}
        groups += [tiling | {"cell": cell} for cell in query_cells]
        routes += [
            tiling | {"cell": cell, "from_distance": thresholds[cell]}
            for cell in data_cells
        ]

    schema = pa.schema(dict.fromkeys(["cell", "group", "blocks", "slices"], pa.int64()))
    routes_schema = schema.append(pa.field("from_distance", pa.float64()))
    return pa.Table.from_pylist(groups, schema), pa.Table.from_pylist(
        routes, routes_schema
    )


def _collect_cell_stats(df: DataFrame, cell_count: int) -> np.ndarray:
    """Collect each cell's row count and maximum distance from its pivot."""
    stats = np.zeros((2, cell_count))
    for cell, *cell_stats in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        stats[:, cell] = cell_stats
    return stats


def _group_nearby_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, max_rows: int
) -> Iterator[list[int]]:
    """Group nearby cells, which share most of their candidates, up to `max_rows` rows per group."""
    remaining = np.flatnonzero(counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(counts[remaining]), max_rows, "right")
        )
        yield remaining[:group_size].tolist()
        remaining = remaining[group_size:]


def _local_top_k(queries: pa.Table, data: pa.Table, k: int, width: int) -> pa.Table:
    """Select each query's top k + 1 scores in a data slice, then drop self-matches."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], width)
    data_matrix = _to_matrix(data["vector"], width)
    top_n = min(k + 1, len(data))
    batch_size = VALUES_PER_TASK // (len(data) + 1) + 1
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_matrix) if top_n else 0, batch_size):
        scores = _inner_products(query_matrix[start : start + batch_size], data_matrix)
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        above, tied = scores > cutoff, scores == cutoff
        ties_to_keep = top_n - above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(above | tied & (tied.cumsum(axis=1) <= ties_to_keep))
        results.append(
            [query_ids[start + rows], data_ids[columns], scores[rows, columns]]
        )
    results = np.hstack(results)
    return pa.table(
        list(results[:, results[0] != results[1]]), ["query_id", "vec_id", "score"]
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute inner products as doubles when exact, falling back to arbitrary-precision integers."""
    as_doubles = left.astype(float), right.astype(float)
    if (
        math.prod(np.abs(matrix).max(initial=0) for matrix in as_doubles)
        * left.shape[1]
        < 2**53
    ):
        return (as_doubles[0] @ as_doubles[1].T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to `width`. Extra components would only multiply zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        values
    )
    return matrix[:, :width]


def _lift_to_sphere(points: np.ndarray) -> np.ndarray:
    """Append a component to points in the unit ball so that each has unit norm."""
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
