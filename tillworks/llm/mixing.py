"""Resample sources to match target mixture weights, using native Spark expressions.

Word counts are summed per source, and each source's share of the budget determines its sampling
rate. Each document is emitted floor(rate) times, plus once more if the hash of its id falls below
the fractional part of the rate. Sampling variance can make a small source miss its target by 50%,
so several hash seeds are tried and each source uses the one with the lowest error. The plan has one
row per source and is never collected, so it scales to high-cardinality sources such as web hosts.

A null source is treated as a separate source, and null text has zero words. Duplicate rows are
counted individually; rows with the same id (including null) share the same sampling decision.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.corpus import columns_except, hash_bucket, sum_column, words
from tillworks.operators.ranking import with_running_totals
from tillworks.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

CANDIDATE_SEEDS = range(32)

_HASH_BUCKETS = 1 << 53


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = with_running_totals(
            sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", F.lit(list(weights))[index]).drop("rank")

    return assign_weights


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight_fn: WeightFunction,
    budget: float = 1,
    max_rate: float = 3,
    seeds: Sequence[int] = CANDIDATE_SEEDS,
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `weight`, `target`, `rate` and `seed`.

    `budget` times the total size is allocated across sources by weight. Each target is capped at
    `max_rate` times the source size, and the excess is redistributed to the other sources. Sources
    with no words get a target and rate of 0. With a single seed, sampling decisions are independent.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", F.zeroifnull(size).alias("size"))
    )
    sources = weight_fn(
        materialize(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    max_target = F.col("source_size") * float(max_rate)
    words_per_weight = _solve_words_per_weight(
        sources, max_target, budget * sum_column(sources, "source_size")
    )
    target = F.least(F.col("weight") * words_per_weight, max_target)
    rate = F.least(
        F.zeroifnull(F.try_divide(target, "source_size")), F.lit(float(max_rate))
    )
    rates = materialize(sources.withColumns({"target": target, "rate": rate}))

    def evaluate_seed(seed: Column) -> Column:
        sampled_size = F.sum(
            F.col("size") * _copy_count(F.col("doc_id"), F.col("rate"), seed)
        )
        return F.struct(
            F.abs(sampled_size - F.col("target")).alias("miss"), seed.alias("seed")
        )

    best = F.array_min(
        F.array(*(evaluate_seed(F.lit(seed).cast("long")) for seed in seeds))
    )
    per_source = _join_plan(doc_sizes, rates).groupBy(
        *(rates[name] for name in rates.columns)
    )
    return materialize(per_source.agg(best["seed"].alias("seed")))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and the number of `copies` (possibly 0) to every row.

    Existing columns with these names are overwritten. Sources missing from the plan get 0 copies.
    """
    return _join_plan(docs, plan).select(
        *columns_except(docs, ["source_size", "target", "copies"]),
        plan["source_size"],
        plan["target"],
        F.zeroifnull(_copy_count(docs["doc_id"], plan["rate"], plan["seed"])).alias(
            "copies"
        ),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count under the plan."""
    with_counts = with_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_counts.select("row", exploded_copies).select("row.*")


def _join_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Left join the plan on `source`. Spark broadcasts it if small, or else splits skewed sources."""
    return docs.join(plan, docs["source"].eqNullSafe(plan["source"]), "left")


def _copy_count(doc_id: Column, rate: Column, seed: Column) -> Column:
    return F.floor(rate) + (
        hash_bucket(_HASH_BUCKETS, seed, doc_id) / _HASH_BUCKETS < rate % 1
    ).cast("long")


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Solve by water-filling: redistribute the excess of capped sources until no more hit the cap."""
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= max_target)
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_target)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level
