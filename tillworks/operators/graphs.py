"""Iterative graph algorithms using joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.scratch import materialize

STEPS_PER_CHECKPOINT = 5


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for every connected node except the smallest in each component.

    `edge_list` has two columns of node ids. The large-star and small-star steps of Kiveris et al.
    (2014) flatten each component into a star around its smallest node, at least halving the length
    of a path in each iteration.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("node", "root")
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Rewire each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_neighbours, "node")
        .select(source, "lowest")
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node points to exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_flags = endpoints.groupBy("id").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def page_rank(
    edge_list: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (`node`, `neighbours`, `score`) after `steps` iterations of weighted PageRank.

    `edge_list` has one row per undirected edge and three columns: two nodes and a positive weight.
    There are no dangling nodes, so the scores sum to 1.
    """
    symmetrize_expr = "stack(2, a, b, b, a) AS (node, neighbour)"
    edges = materialize(
        edge_list.toDF("a", "b", "weight").selectExpr(symmetrize_expr, "weight")
    )
    degree_aggs = [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    nodes = materialize(edges.groupBy("node").agg(*degree_aggs))
    uniform_score = 1 / max(nodes.count(), 1)
    sources = nodes.selectExpr("node AS neighbour", "strength")
    transition_exprs = ["node", "neighbour", "weight / strength AS share"]
    edges = materialize(
        lookup_join(edges, sources, "neighbour").selectExpr(*transition_exprs)
    )

    ranks = nodes.select("node", F.lit(uniform_score).alias("score"))
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    for step in range(steps):
        if step and step % STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
        contributions = lookup_join(
            edges, ranks.toDF("neighbour", "score"), "neighbour"
        )
        ranks = contributions.groupBy("node").agg(score.alias("score"))
    return nodes.join(ranks, "node").select("node", "neighbours", "score")
