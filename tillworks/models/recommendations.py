"""Top-k recommendations of products that a customer has not yet purchased.

A product's score is its popularity, plus a bonus for each of the customer's past purchases that it
is frequently ordered with. These associations (`companion` products) are mined from exact
co-occurrence counts over orders of any size: every pair with enough support and confidence is a
rule. A product without a bonus is scored on popularity alone, so the associated products and the
most popular unpurchased ones contain the exact top k. This avoids a cross join of customers with
the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.operators.joins import count_by, lookup_join
from tillworks.operators.pairs import Baskets
from tillworks.operators.ranking import with_running_totals, top_per_group
from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.session import tasks_for
from tillworks.shop import Shop

# Rule thresholds: co-occurrence count, standard deviations above the count expected by chance, and
# affinity (the excess count as a share of `context`, the product's total co-occurrences).
# Affinities sum to at most 1, so a product has no more than 1 / MIN_AFFINITY rules.
MIN_COOCCURRENCES = 3
MIN_DEVIATIONS = 2
MIN_AFFINITY = 0.005
# Shrinkage pseudo-counts for products with few co-occurrences and customers with few purchases.
PRIOR_LINKS = 100
PRIOR_PURCHASES = 10
BONUS_WEIGHT = 2
# Chunk size for exploding a large account's candidate ranks. Does not affect results.
PIECE_ROWS = 10_000


class Recommender:
    """Recommender trained on order lines before `cutoff` and evaluated on the remaining ones.

    Most steps group by high-cardinality keys, so their task counts scale with their row counts.
    """

    def __init__(self, shop: Shop, cutoff: date, top_k: int = 10):
        lines = sales.ordered_items(
            shop, customer_id=F.col("order_customer_id"), day=F.col("order_date")
        )
        self._spark = lines.sparkSession
        self._picks = top_k
        self._rows = shop.order_items.count()
        with tasks_for(self._spark, self._rows):
            purchases = materialize(
                lines.select("customer_id", "order_id", "product_id", "day").distinct()
            )
            self._past = purchases.filter(F.col("day") < cutoff)
            self._later = purchases.filter(F.col("day") >= cutoff)
            purchase_counts = count_by(
                self._past, "customer_id", "product_id", name="times"
            )
            self._owned = materialize(purchase_counts)
            self._popularity = self._rank_by_buyers()
            self._customers = materialize(self._describe_customers())
        self._rows += self._customers.agg(F.sum("depth")).first()[0] or 0
        with tasks_for(self._spark, self._rows):
            self._popular_picks = materialize(self._most_popular_unbought())

    def recommend(self) -> DataFrame:
        """Return each customer's top unpurchased products, with `pick_rank` and `score`."""
        with tasks_for(self._spark, self._rows):
            rules = self._companions()
            bonus_count_df = rules.join(self._popularity, "product_id").agg(
                F.sum("buyers")
            )
            bonus_count = bonus_count_df.first()[0] or 0
        with tasks_for(self._spark, self._rows + bonus_count):
            return materialize(self._best_picks(rules))

    def quality(self, recommendations: DataFrame) -> dict[str, int]:
        """Count hits in the holdout period for the model and for the popularity baseline."""
        join_keys = ["customer_id", "product_id"]
        combined = union_all(
            [recommendations.select(*join_keys, "score"), self._popular_picks]
        )
        with tasks_for(self._spark, self._rows):
            hits = combined.join(self._later, join_keys, "left_semi")
            model_hits, total_hits = hits.agg(F.count("score"), F.count("*")).first()
        return {"hits": model_hits, "popularity_hits": total_hits - model_hits}

    def _best_picks(self, rules: DataFrame) -> DataFrame:
        bonuses = lookup_join(self._owned, rules, "product_id").select(
            "customer_id",
            F.col("companion").alias("product_id"),
            "buyer_share",
            (F.col("times") * F.col("affinity")).alias("bonus"),
        )
        candidates = (
            union_all([bonuses, self._popular_picks, self._owned])
            .groupBy("customer_id", "product_id")
            .agg(
                F.zeroifnull(F.sum("bonus")).alias("bonus"),
                F.max("buyer_share").alias("buyer_share"),
                F.count("times").alias("owned"),
            )
            .filter(F.col("owned") == 0)
        )
        # The popularity candidates score at least this, so prune anything lower before sorting.
        min_scores = self._popularity.selectExpr(
            "place AS depth", "buyer_share AS floor"
        )
        customers = materialize(
            lookup_join(self._customers, min_scores, "depth", "left")
        )
        bonus = (
            BONUS_WEIGHT * F.col("bonus") / 1e9 / (F.col("purchases") + PRIOR_PURCHASES)
        )
        scored = (
            lookup_join(candidates, customers, "customer_id")
            .withColumn("score", F.col("buyer_share") + bonus)
            .filter(F.col("score") >= F.zeroifnull("floor"))
        )
        top_products = top_per_group(
            scored,
            ["customer_id"],
            [F.desc("score"), "product_id"],
            self._picks,
            "pick_rank",
        )
        return top_products.select("customer_id", "pick_rank", "product_id", "score")

    def _rank_by_buyers(self) -> DataFrame:
        ranked, totals = with_running_totals(
            count_by(self._owned, "product_id", name="buyers"),
            [F.desc("buyers"), "product_id"],
            {"place": F.lit(1), "all_buyers": F.col("buyers")},
        )
        share = (F.col("buyers") / totals["all_buyers"]).alias("buyer_share")
        return materialize(ranked.select("product_id", "place", "buyers", share))

    def _describe_customers(self) -> DataFrame:
        """Compute each customer's `purchases` and the `depth` of the popularity ranking to scan.

        A customer who bought n products has enough unpurchased ones within the top n + `top_k`.
        Most bought few of the top-ranked products, in which case only those add to the depth.
        """
        head = self._popularity.filter(F.col("place") <= 3 * self._picks).collect()
        overlap = F.count_if(F.col("product_id").isin([row.product_id for row in head]))
        num_excluded = F.when(overlap + self._picks <= len(head), overlap).otherwise(
            F.count("*")
        )
        return self._owned.groupBy("customer_id").agg(
            F.sum("times").alias("purchases"),
            (num_excluded + self._picks).alias("depth"),
        )

    def _most_popular_unbought(self) -> DataFrame:
        starts = F.explode(F.sequence(F.lit(1), "depth", F.lit(PIECE_ROWS)))
        chunks = self._customers.withColumn("start", starts).repartition(
            "customer_id", "start"
        )
        ranks = F.sequence("start", F.least("depth", F.col("start") + PIECE_ROWS - 1))
        candidate_ranks = chunks.select("customer_id", F.explode(ranks).alias("place"))
        unpurchased = lookup_join(candidate_ranks, self._popularity, "place").join(
            self._owned, ["customer_id", "product_id"], "left_anti"
        )
        top_products = top_per_group(
            unpurchased, ["customer_id"], ["place"], self._picks, "pick_rank"
        )
        return top_products.select("customer_id", "product_id", "buyer_share")

    def _companions(self) -> DataFrame:
        """Mine association rules for products that co-occur more often than expected by chance.

        Affinities are integers scaled by 1e9, so bonus totals do not depend on summation order.
        """
        items = materialize(self._past.select("order_id", "product_id").distinct())
        with_size = lookup_join(
            items, count_by(items, "order_id", name="size"), "order_id"
        )
        cooccurrences = with_size.groupBy("product_id").agg(
            F.sum(F.col("size") - 1).alias("context")
        )
        products = materialize(cooccurrences.join(self._popularity, "product_id"))
        total_cooccurrences = products.agg(F.sum("context")).first()[0] or 1

        pairs = Baskets(items.toDF("basket", "item")).frequent_pairs(MIN_COOCCURRENCES)
        symmetrize_expr = (
            "stack(2, item_a, item_b, item_b, item_a) AS (product_id, companion)"
        )
        rules = pairs.selectExpr(symmetrize_expr, "baskets")
        rules = lookup_join(
            rules, products.select("product_id", "context"), "product_id"
        )
        consequents = products.selectExpr(
            "product_id AS companion", "context AS its", "buyer_share"
        )

        expected = F.col("context") * (F.col("its") / total_cooccurrences)
        excess = F.col("baskets") - expected
        affinity = excess / (F.col("context") + PRIOR_LINKS)
        return materialize(
            lookup_join(rules, consequents, "companion")
            .filter(
                (excess > MIN_DEVIATIONS * F.sqrt(expected))
                & (affinity >= MIN_AFFINITY)
            )
            .withColumn("affinity", F.floor(affinity * 1e9))
            .select("product_id", "companion", "buyer_share", "affinity")
        )
