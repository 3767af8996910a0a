"""Product sales analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import Money
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import with_running_totals, top_per_group
from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.shop import Shop

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold
# exceeds the combined revenue share of all higher-ranked products.
ABC_CLASSES = {"A": 80, "B": 95}


def top_per_category(shop: Shop, count: int = 10) -> DataFrame:
    """Return the top products by revenue per category and year, breaking ties by lowest id."""
    yearly = _aggregate_yearly_sales(shop)
    keys = ["order_year", "category_id"]
    ranked = top_per_group(
        yearly, keys, [F.desc("revenue"), "product_id"], count, "sales_rank"
    )
    return ranked.select(*keys, "sales_rank", "product_id", "units", "revenue")


def compute_revenue_bridge(shop: Shop) -> DataFrame:
    """Decompose each category's revenue change between consecutive years with sales in the shop.

    Products sold in both years contribute `volume_effect` (the change in units at the prior year's
    average price) and `price_effect` (the remainder). All other products count as new or dropped,
    including those in a category that starts or stops selling. The four components reconcile
    `previous_revenue` to `revenue`, up to rounding, so the categories sum to the shop-wide change.
    """
    yearly = materialize(_aggregate_yearly_sales(shop))
    years = {year for (year,) in yearly.select("order_year").distinct().collect()}
    stack_years_sql = """stack(
        2, order_year, units, revenue, 0L, 0D, order_year + 1, 0L, 0D, units, revenue
    ) AS (order_year, units, revenue, units_before, before)"""
    products = (
        yearly.selectExpr("category_id", "product_id", stack_years_sql)
        .filter(F.col("order_year").isin([year for year in years if year - 1 in years]))
        .groupBy("order_year", "category_id", "product_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("units", "revenue", "units_before", "before")
            )
        )
    )
    revenue_at_prior_price = (
        "IF(units > 0 AND units_before > 0, before * units / units_before, NULL)"
    )
    measures = {
        "previous_revenue": "before",
        "volume_effect": f"{revenue_at_prior_price} - before",
        "price_effect": f"revenue - {revenue_at_prior_price}",
        "new_products": "IF(units_before = 0, revenue, 0)",
        "dropped_products": "IF(units = 0, -before, 0)",
        "revenue": "revenue",
    }
    return (
        products.withColumns({name: F.expr(sql) for name, sql in measures.items()})
        .groupBy("order_year", "category_id")
        .agg(
            *(
                Money.from_double(name).sum().to_double().alias(name)
                for name in measures
            )
        )
    )


def _aggregate_yearly_sales(shop: Shop) -> DataFrame:
    """Aggregate `units` and rounded `revenue` by year, category and product."""
    yearly = sales.product_sales(shop, order_year=F.year("order_date"))
    return lookup_join(
        yearly, sales.catalogue(shop, "category_id"), "product_id"
    ).select(
        "order_year",
        "category_id",
        "product_id",
        (F.col("units") * F.col("listings")).alias("units"),
        Money.col("amount").times("listings").to_double().alias("revenue"),
    )


def assign_abc_classes(shop: Shop) -> DataFrame:
    """Rank all products by revenue and classify each as A, B, C or unsold."""
    orders = shop.orders.groupBy("order_id").agg(
        F.count("*").alias("order_rows"), F.max("order_date").alias("order_date")
    )
    amount = Money.from_double("subtotal").times("order_rows").sum()
    product_sales = (
        lookup_join(sales.items(shop), orders, "order_id")
        .groupBy("product_id")
        .agg(
            amount.to_double().alias("revenue"),
            F.expr(amount.rounded().cents).alias("cents"),
            F.max("order_date").alias("last_sold"),
        )
    )
    catalogue = (
        shop.products.select("product_id")
        .distinct()
        .join(product_sales, "product_id", "left")
        .withColumns({name: F.zeroifnull(name) for name in ("revenue", "cents")})
    )
    ranked, totals = with_running_totals(
        catalogue,
        [F.desc("revenue"), "product_id"],
        {"sales_rank": F.lit(1), "cents_so_far": F.col("cents")},
    )
    total_cents = totals["cents_so_far"]

    abc_class = F.when(F.col("last_sold").isNull(), "unsold")
    for name, percent in ABC_CLASSES.items():
        threshold_cents = -(-total_cents * percent // 100)
        abc_class = abc_class.when(
            F.col("cents_so_far") - F.col("cents") < threshold_cents, name
        )
    return ranked.select(
        "product_id",
        "revenue",
        "last_sold",
        "sales_rank",
        F.try_divide("cents_so_far", F.lit(total_cents)).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def price_elasticity(shop: Shop) -> DataFrame:
    """Estimate the price elasticity of demand for each category.

    Elasticity is the within-product slope of log quantity on log price, pooled over the category,
    so price differences between products do not affect it. It is null if no product was sold at
    more than one price.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    price_varies = F.min("price") < F.max("price")
    product_stats = (
        sales.items(shop)
        .filter(F.col("price") < float("inf"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_rows"),
            F.when(price_varies, F.regr_sxy(log_quantity, log_price)).alias("sxy"),
            F.when(price_varies, F.regr_sxx(log_quantity, log_price)).alias("sxx"),
        )
    )
    return (
        lookup_join(sales.product_categories(shop), product_stats, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.count("*").alias("product_count"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
