"""Frequent itemset mining by pattern growth (Han, Pei and Yin, 2000), one itemset size at a time.

Spark's FPGrowth builds an item's entire conditional tree in a single task's memory, which does not
scale when a few dozen items share billions of baskets. Here conditional databases are stored as
rows: an itemset, the basket suffix after its last item, and a basket count. Identical rows are
aggregated, like shared paths in an FP-tree, and every step can spill to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.operators.joins import count_by, lookup_join
from tillworks.scratch import materialize


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return (`items`, `baskets`) for every itemset that occurs in at least `min_baskets` baskets.

    `basket_items` has (`basket`, `item`) rows, may contain duplicates, and is scanned twice.
    `items` is sorted. Infrequent items are pruned first, which bounds the size of every basket.
    """
    frequent_items = materialize(
        count_by(basket_items, "item", name="rows").filter(F.col("rows") >= min_baskets)
    )
    baskets = (
        lookup_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("rest"))
    )
    conditional_db = count_by(baskets, "rest", name="baskets").withColumn(
        "items", F.slice("rest", 1, 0)
    )

    results = []
    while True:
        candidates = materialize(_extend_itemsets(conditional_db))
        support_counts = candidates.groupBy("items").agg(
            F.sum("baskets").alias("baskets")
        )
        frequent = materialize(support_counts.filter(F.col("baskets") >= min_baskets))
        results.append(frequent)
        if frequent.isEmpty():
            return union_all(results)
        conditional_db = lookup_join(
            candidates, frequent.select("items"), "items", "left_semi"
        )


def _extend_itemsets(df: DataFrame) -> DataFrame:
    """Extend each itemset with each item in its basket suffixes."""
    exploded = df.select(
        "items", "rest", "baskets", F.posexplode("rest").alias("place", "item")
    )
    return exploded.groupBy(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    ).agg(F.sum("baskets").alias("baskets"))
