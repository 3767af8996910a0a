"""Job entry points that run the analytics on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import baskets, customers, estimates, products, revenue
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake

SCORING_DATE = date(2025, 1, 1)
BUYER_SKETCHES_TABLE = "gold/category_buyer_sketches"


def ticket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, revenue and average order value by day, month, year and overall."""
    return revenue.ticket_rollup(Dataset(spark, data_dir).clean)


def department_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly revenue by department and category, with subtotals and shares."""
    return revenue.department_rollup(Dataset(spark, data_dir).clean)


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth in each category's monthly revenue."""
    return revenue.category_growth(Dataset(spark, data_dir).clean)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series with trailing and year-to-date totals."""
    return revenue.compute_daily_trend(Dataset(spark, data_dir).clean)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly rate and value of canceled orders, and count misspelled statuses."""
    return revenue.cancellation_rates(Dataset(spark, data_dir).clean)


def net_revenue_per_quarter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly revenue per category, net of canceled and returned orders."""
    return revenue.compute_net_revenue(Dataset(spark, data_dir).clean)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products by revenue in each category and year."""
    return products.top_per_category(Dataset(spark, data_dir).clean)


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price and assortment effects."""
    return products.compute_revenue_bridge(Dataset(spark, data_dir).clean)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis by revenue contribution on all products, including unsold ones."""
    return products.assign_abc_classes(Dataset(spark, data_dir).clean)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from the prices charged."""
    return products.price_elasticity(Dataset(spark, data_dir).clean)


def top_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten customers by revenue in each state."""
    return customers.rank_customers_per_state(Dataset(spark, data_dir).clean)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).clean, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention for each first-order-month cohort."""
    return customers.cohort_retention(Dataset(spark, data_dir).clean)


def monthly_buyer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, reactivated and lapsed buyers."""
    return customers.compute_monthly_retention(Dataset(spark, data_dir).clean)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities by grouping accounts that belong to the same person."""
    return customers.resolve_identities(Dataset(spark, data_dir).clean)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that occur in at least three orders, with confidence and lift."""
    return baskets.find_product_pairs(Dataset(spark, data_dir).clean)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank centrality in the co-purchase graph."""
    return baskets.rank_by_copurchase(Dataset(spark, data_dir).clean)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories bought in the same order."""
    return baskets.find_category_itemsets(Dataset(spark, data_dir).clean)


def approx_buyers_per_category(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write monthly buyer sketches per category and estimate distinct buyers for every period."""
    sketches = estimates.build_buyer_sketches(Dataset(spark, data_dir).clean)
    stored_sketches = (lake or Lake.scratch(spark)).replace(
        BUYER_SKETCHES_TABLE, sketches
    )
    return estimates.estimate_buyers_per_period(stored_sketches)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for each day the number of distinct buyers in the trailing 30 days."""
    return estimates.estimate_active_customers(Dataset(spark, data_dir).clean)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return estimates.estimate_ticket_quantiles(Dataset(spark, data_dir).clean)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products across order items, with bounded error."""
    return estimates.estimate_best_sellers(Dataset(spark, data_dir).clean)
