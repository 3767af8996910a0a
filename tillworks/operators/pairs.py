"""Exact co-occurrence counts for item pairs that meet a minimum support threshold.

Enumerating every pair in every basket is quadratic in the largest basket: one order with a million
products would give half a trillion pairs, nearly all of them occurring only once. This module uses
prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) instead.

Order the baskets by size. A pair that shares `n` baskets must share one that is not among the
`n - 1` largest baskets of either item. Each item is therefore *excluded* from its `n - 1` largest
wide baskets, and candidate pairs are generated from the remaining rows. An outlier basket is the
largest for all its items and generates no pairs. Each candidate's count is then completed by
looking up its items in the few baskets they were excluded from. Nothing is capped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import count_by, lookup_join
from tillworks.operators.ranking import top_per_group
from tillworks.scratch import materialize
from tillworks.session import run_concurrently, tasks_for

WIDE_BASKET = 64


class Baskets:
    """Baskets built from (`basket`, `item`) rows, which may contain duplicates.

    A basket of up to `wide_threshold` rows is aggregated into an array. A wider basket is kept as
    one row per item. The threshold affects only performance, not the results.
    """

    def __init__(self, members: DataFrame, wide_threshold: int = WIDE_BASKET):
        self._spark = members.sparkSession
        self._slice_size = wide_threshold
        self._rows = members.count()
        with tasks_for(self._spark, self._rows):
            sizes = count_by(members, "basket", name="size")
            sizes = materialize(sizes.filter(F.col("size") > wide_threshold))
            narrow_df = (
                lookup_join(members, sizes, "basket", "left_anti")
                .groupBy("basket")
                .agg(F.sort_array(F.collect_set("item")).alias("items"))
                .select("items")
            )
            wide_df = lookup_join(members, sizes, "basket").distinct()
            self._narrow, self._in_wide = run_concurrently(
                self._spark, materialize, [narrow_df, wide_df]
            )

    def count(self) -> int:
        return self._narrow.count() + self._in_wide.select("basket").distinct().count()

    def per_item(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        items = self._in_wide.select("item").union(
            self._narrow.select(F.explode("items"))
        )
        return count_by(items, "item", name="baskets")

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return (`item_a` < `item_b`, `baskets`) for pairs in at least `min_baskets` baskets."""
        largest_first = [F.desc("size"), F.desc("basket")]
        with tasks_for(self._spark, self._rows):
            exclusions = materialize(
                top_per_group(
                    self._in_wide, ["item"], largest_first, min_baskets - 1, "place"
                )
                .groupBy("item")
                .agg(F.collect_list("basket").alias("held"))
            )
            is_excluded = F.array_contains("held", F.col("basket"))
            remaining = lookup_join(
                self._in_wide, exclusions, "item", "left_anti", is_excluded
            ).drop("size")
            sizes = count_by(remaining, "basket", name="size").select("size")
            sizes = sizes.union(self._narrow.select(F.size("items")))
            (pair_count,) = sizes.selectExpr("sum(size * (size - 1) div 2)").first()

        pair_occurrences = _pairs_in_arrays(self._narrow).union(
            _pairs_in_slices(remaining, self._slice_size)
        )
        candidates = count_by(pair_occurrences, "item_a", "item_b", name="baskets")
        with tasks_for(self._spark, max(pair_count or 0, self._rows)):
            return materialize(self._completed(candidates, exclusions, min_baskets))

    def _completed(
        self, candidates: DataFrame, exclusions: DataFrame, min_baskets: int
    ) -> DataFrame:
        """Add co-occurrences from either item's excluded baskets, then filter by `min_baskets`."""
        for side in ("a", "b"):
            side_exclusions = exclusions.toDF(f"item_{side}", f"held_{side}")
            candidates = lookup_join(
                candidates, side_exclusions, f"item_{side}", "left"
            )

        # An item with no exclusions is in no wide basket, so its pair counts are already final.
        is_frequent = F.col("baskets") >= min_baskets
        probes = (
            candidates.filter(
                is_frequent | F.expr("held_a IS NOT NULL AND held_b IS NOT NULL")
            )
            .withColumn("basket", F.explode_outer(F.array_union("held_a", "held_b")))
            .withColumn(
                "item", F.expr("IF(array_contains(held_a, basket), item_b, item_a)")
            )
        )
        return (
            lookup_join(probes, self._in_wide, ["basket", "item"], "left")
            .filter(is_frequent | F.col("size").isNotNull())
            .groupBy("item_a", "item_b")
            .agg((F.max("baskets") + F.count("size")).alias("baskets"))
            .filter(is_frequent)
        )


def _pairs_in_arrays(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("items", F.posexplode("items").alias("place", "item_a"))
    following_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(following_items).alias("item_b"))


def _pairs_in_slices(members: DataFrame, slice_size: int) -> DataFrame:
    """Pair the remaining items of wide baskets, salting the self-join to spread it across tasks."""
    with_size = lookup_join(members, count_by(members, "basket", name="size"), "basket")
    num_slices = F.ceil(F.col("size") / slice_size)
    salted = with_size.select("basket", F.pmod(F.xxhash64("item"), num_slices), "item")
    replicated = with_size.select(
        "basket", F.explode(F.sequence(F.lit(0), num_slices - 1)), "item"
    )
    return (
        salted.toDF("basket", "slice", "item_a")
        .join(replicated.toDF("basket", "slice", "item_b"), ["basket", "slice"])
        .filter(F.col("item_a") < F.col("item_b"))
        .select("item_a", "item_b")
    )
