"""Suggest product categories from product names and descriptions.

Each distinct word in a product votes for the categories of the other products that contain it. The
model is count-based, so leave-one-out scoring only needs to subtract the product's own label. The
counts stay in a DataFrame, so the vocabulary size is not capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import words
from tillworks.operators.joins import count_by, lookup_join
from tillworks.scratch import materialize
from tillworks.shop import Shop

# A word votes for a category only if more than this fraction of its products are in that category.
# This filters out words spread across all categories and limits each word to nine categories.
MIN_CONFIDENCE = 0.1
# Smoothing term added to each word's product count to avoid overconfidence in rare words.
PRIOR_PRODUCTS = 2
# Sum votes as integer multiples of this unit so that ties do not depend on row order.
VOTE_UNIT = 1e-9


def suggest_categories(raw: Shop) -> DataFrame:
    """Return each product id with its `listed_category_id`, if known, and `suggested_category_id`.

    Products with no votes fall back to the most frequent category among the other products.
    """
    products = materialize(_listed_categories(raw))
    text = F.concat_ws(" ", "product_name", "product_description")
    texts = raw.products.select("product_id", text.alias("text")).distinct()
    word = F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    product_words = texts.select("product_id", word).distinct()
    product_words = materialize(lookup_join(product_words, products, "product_id"))

    suggested = F.coalesce("category_id", _leave_one_out_mode(products))
    return products.join(
        _vote_on_categories(product_words), "product_id", "left"
    ).select(
        "product_id", "listed_category_id", suggested.alias("suggested_category_id")
    )


def _listed_categories(raw: Shop) -> DataFrame:
    """Return one row per product id, with its smallest category id that exists in `categories`."""
    valid_categories = raw.categories.selectExpr(
        "category_id AS product_category_id", "category_id"
    )
    products_with_id = raw.products.filter(F.col("product_id").isNotNull())
    return (
        lookup_join(
            products_with_id, valid_categories.distinct(), "product_category_id", "left"
        )
        .groupBy("product_id")
        .agg(F.min("category_id").alias("listed_category_id"))
    )


def _vote_on_categories(product_words: DataFrame) -> DataFrame:
    """Pick each product's category, weighting votes by squared confidence to favor strong signals."""
    listed_category = F.col("listed_category_id")
    category_counts = count_by(
        product_words, "word", listed_category.alias("category_id"), name="in_category"
    )
    word_counts = count_by(product_words, "word", name="in_all")

    def compute_confidence(category_count: Column) -> Column:
        return category_count / (F.col("in_all") + PRIOR_PRODUCTS)

    association_rules = materialize(
        lookup_join(category_counts.dropna(), word_counts, "word").filter(
            compute_confidence(F.col("in_category")) > MIN_CONFIDENCE
        )
    )
    is_own_category = listed_category.eqNullSafe(F.col("category_id")).cast("int")
    held_out_confidence = compute_confidence(F.col("in_category") - is_own_category)
    return (
        lookup_join(
            product_words,
            association_rules,
            "word",
            where=held_out_confidence > MIN_CONFIDENCE,
        )
        .groupBy("product_id", "category_id")
        .agg(F.sum((held_out_confidence**2 / VOTE_UNIT).cast("bigint")).alias("votes"))
        .groupBy("product_id")
        .agg(
            F.min_by("category_id", F.struct(-F.col("votes"), "category_id")).alias(
                "category_id"
            )
        )
    )


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return the most frequent category, excluding the current product.

    Excluding one product can only promote the runner-up, so the top two categories are enough.
    """
    labelled = products.dropna(subset=["listed_category_id"])
    category_counts = count_by(labelled, "listed_category_id", name="size")
    top_categories = category_counts.orderBy(F.desc("size"), "listed_category_id").take(
        2
    )
    candidates = [F.lit(None).cast("struct<shortfall: bigint, id: bigint>")]
    for category, count in top_categories:
        other_count = count - F.col("listed_category_id").eqNullSafe(category).cast(
            "bigint"
        )
        candidate = F.struct(
            (-other_count).alias("shortfall"),
            F.lit(category).cast("bigint").alias("id"),
        )
        candidates.append(F.when(other_count > 0, candidate))
    return F.array_min(F.array(*candidates))["id"]


def suggestion_quality(suggestions: DataFrame) -> dict[str, float | None]:
    """Return the number of labelled products and the leave-one-out accuracy on them."""
    is_correct = F.col("listed_category_id").eqNullSafe(F.col("suggested_category_id"))
    metrics = suggestions.dropna(subset=["listed_category_id"]).agg(
        F.count("*").alias("labelled_products"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )
    return metrics.first().asDict()
