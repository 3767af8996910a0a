"""Market basket analysis. A basket is the set of distinct products or categories per order ID."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.graphs import page_rank
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.joins import lookup_join
from tillworks.operators.pairs import Baskets
from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.shop import Shop

MIN_PAIR_BASKETS = 3


def find_product_pairs(shop: Shop, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Find product pairs that occur in at least `min_baskets` baskets, with confidence and lift."""
    baskets = Baskets(_to_basket_items(sales.items(shop), "product_id"))
    item_counts = baskets.per_item()
    pairs = baskets.frequent_pairs(min_baskets).toDF(
        "product_a", "product_b", "pair_baskets"
    )
    for side in ("a", "b"):
        side_counts = item_counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, side_counts, f"product_{side}")
    confidence = F.col("pair_baskets") / F.col("baskets_a")
    lift = confidence * baskets.count() / F.col("baskets_b")
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def rank_by_copurchase(shop: Shop, min_baskets: int = MIN_PAIR_BASKETS) -> DataFrame:
    """Rank products by PageRank on the co-purchase graph, weighted by shared basket count."""
    pairs = Baskets(_to_basket_items(sales.items(shop), "product_id")).frequent_pairs(
        min_baskets
    )
    return page_rank(pairs).withColumnRenamed("node", "product_id")


def find_category_itemsets(
    shop: Shop, min_baskets: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find category itemsets of any size that meet both `min_baskets` and `min_support`."""
    categorized_items = lookup_join(
        sales.items(shop), sales.product_categories(shop), "product_id"
    )
    basket_items = materialize(_to_basket_items(categorized_items, "category_id"))
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    return frequent_itemsets(basket_items, min_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("category_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def _to_basket_items(items: DataFrame, item_col: str) -> DataFrame:
    return items.select("order_id", item_col).toDF("basket", "item")
