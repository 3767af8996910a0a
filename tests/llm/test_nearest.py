import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows
from tillworks.llm import nearest


def create_vectors_df(spark, rows, column="vector", element_type=pa.int64()):
    ids = pa.array([r[0] for r in rows], pa.int64())
    values = pa.array([r[1] for r in rows], pa.list_(element_type))
    return spark.createDataFrame(pa.table({"vec_id": ids, column: values}))


def brute_force_knn(queries, data, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def clustered(rng):
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(12, size=1500)] + rng.normal(size=(1500, 6)) * 3


def uneven(rng):
    return rng.normal(size=(1500, 5)) * rng.choice([0, 1, 30, 1000], size=(1500, 1))


@pytest.mark.parametrize("make", [clustered, uneven])
def test_top_k_matches_brute_force(spark, make):
    data = list(enumerate(make(np.random.default_rng(0)).astype(int).tolist()))
    queries = with_conflicting_columns(create_vectors_df(spark, data[::10]))
    result = nearest.top_k(
        queries,
        with_conflicting_columns(create_vectors_df(spark, data)),
        10,
        block_queries=8,
    )
    assert_same_rows(result, brute_force_knn(data[::10], data, 10))


def test_routes_clustered_data_only_to_nearby_groups(spark, monkeypatch):
    plans, plan_fn = [], nearest._plan
    monkeypatch.setattr(
        nearest, "_plan", lambda *args: plans.append(plan_fn(*args)) or plans[0]
    )
    data = list(enumerate(clustered(np.random.default_rng(1)).astype(int).tolist()))
    nearest.top_k(
        create_vectors_df(spark, data[::10]),
        create_vectors_df(spark, data),
        10,
        block_queries=8,
    )
    groups, routes = plans[0]
    assert len(routes) < 0.4 * len(groups["group"].unique()) * math.isqrt(len(data))


def test_top_k_handles_edge_case_vectors_and_ids(spark):
    data = [(1, [3, 4]), (2, []), (3, [5]), (4, [1, 1, 7]), (5, [2**31 - 1, 2**31 - 3])]
    queries = [*data, (6, [2**31 - 5, 3, 0, 9])]
    edge_case_vectors = create_vectors_df(
        spark, [*data, (1, [3, 4]), (1, [0, 9]), (None, [9, 9])]
    )
    assert_same_rows(
        nearest.top_k(create_vectors_df(spark, queries), edge_case_vectors),
        brute_force_knn(queries, data, 10),
    )


@pytest.mark.parametrize(
    "queries, data", [([], []), ([], [(1, [1])]), ([(1, [0])], [(1, [0])])]
)
def test_top_k_returns_no_rows_without_queries_or_candidates(spark, queries, data):
    assert (
        nearest.top_k(
            create_vectors_df(spark, queries), create_vectors_df(spark, data)
        ).collect()
        == []
    )


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    quantized = nearest.quantize(
        create_vectors_df(spark, [*rows, (6, [1e30])], "embedding", pa.float32())
    )
    assert_same_rows(quantized, [(1, [512, -1]), (6, [2**63 - 1])])
