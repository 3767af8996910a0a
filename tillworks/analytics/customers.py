"""Customer analytics: revenue rankings, RFM scoring, retention and identity resolution."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import month_label, month_number, month_start
from tillworks.functions.money import Money
from tillworks.functions.text import lower_trimmed, upper_trimmed
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import count_by, lookup_join
from tillworks.operators.ranking import exact_quantiles, top_per_group
from tillworks.plans import sales
from tillworks.scratch import materialize_and_clean_up, materialize
from tillworks.shop import Shop

RFM_QUANTILE_COUNT = 5
NAME_AND_ADDRESS_COLUMNS = (
    "customer_fname",
    "customer_lname",
    "customer_street",
    "customer_zipcode",
)


def rank_customers_per_state(shop: Shop, top_n: int = 10) -> DataFrame:
    """Rank each state's highest-spending customers, with their share of its revenue.

    A customer with records in several states is ranked in each. Unknown customers are excluded.
    """
    states = shop.customer.select(
        "customer_id", upper_trimmed("customer_state").alias("customer_state")
    ).distinct()
    spending = sales.customer_sales(shop).select(
        "customer_id", "order_count", Money.col("amount").rounded().alias("amount")
    )
    spending_with_state = materialize(lookup_join(states, spending, "customer_id"))
    state_totals = spending_with_state.groupBy(
        F.col("customer_state").alias("state")
    ).agg(Money.col("amount").sum().to_double().alias("state_revenue"))
    top_customers = top_per_group(
        spending_with_state.withColumn("revenue", Money.col("amount").to_double()),
        ["customer_state"],
        [F.desc("revenue"), "customer_id"],
        top_n,
        "sales_rank",
    )
    return top_customers.join(state_totals, F.expr("customer_state <=> state")).select(
        "customer_state",
        "sales_rank",
        "customer_id",
        "order_count",
        "revenue",
        F.try_divide("revenue", "state_revenue").alias("state_share"),
    )


def compute_rfm_values(shop: Shop, as_of: date) -> DataFrame:
    """Compute each buyer's recency in days, distinct order count and revenue before `as_of`."""
    return sales.customer_sales(sales.filter_orders_before(shop, as_of)).select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        "order_count",
        Money.col("amount").to_double().alias("revenue"),
    )


def compute_rfm_scores(shop: Shop, as_of: date) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by exact quintiles.

    A score is 1 plus the number of full quintiles of buyers with a strictly worse value, so ties
    always get the same score.
    """
    rfm_values = materialize(compute_rfm_values(shop, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("revenue"),
    }
    cutoffs = exact_quantiles(rfm_values, metrics, RFM_QUANTILE_COUNT)

    def compute_score(name: str) -> Column:
        above_cutoff = (
            (metrics[name] > cutoff).cast("int") for cutoff in cutoffs[name]
        )
        return reduce(operator.add, above_cutoff, F.lit(1))

    return rfm_values.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly active customers and retention for each first-order-month cohort."""
    activity = shop.orders.select(
        "order_customer_id", month_start("order_date").alias("month")
    )
    first_month = F.min("month").over(Window.partitionBy("order_customer_id"))
    cohort_counts = count_by(
        activity.distinct().withColumn("cohort", first_month),
        "cohort",
        "month",
        name="active_customers",
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        month_label("cohort").alias("cohort_month"),
        (month_number("month") - month_number("cohort")).alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def compute_monthly_retention(shop: Shop) -> DataFrame:
    """Break down each month's buyers into new, retained from the previous month and reactivated.

    `lapsed` counts the previous month's buyers who did not order, so `buyers` equals the previous
    month's `buyers` plus `new_buyers` and `won_back`, minus `lapsed`. A month without orders gets
    a row if buyers lapse in it, up to the last month with orders.
    """
    activity = shop.orders.select(
        "order_customer_id", month_start("order_date").alias("month")
    )
    month_idx = month_number("month")
    gap = month_idx - F.lag(month_idx).over(
        Window.partitionBy("order_customer_id").orderBy("month")
    )
    monthly_counts = materialize(
        activity.distinct()
        .withColumn("pause", gap)
        .groupBy("month")
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.isnull("pause")).alias("new_buyers"),
            F.count_if(F.col("pause") == 1).alias("retained"),
            F.count_if(F.col("pause") > 1).alias("won_back"),
        )
    )
    previous = monthly_counts.selectExpr(
        "add_months(month, 1) AS month", "buyers AS buyers_before"
    )
    previous = previous.filter(
        F.col("month") <= monthly_counts.agg(F.max("month")).first()[0]
    )
    return (
        monthly_counts.join(previous, "month", "full")
        .fillna(0)
        .select(
            month_label("month").alias("order_month"),
            *monthly_counts.drop("month").columns,
            (F.col("buyers_before") - F.col("retained")).alias("lapsed"),
        )
    )


def resolve_identities(shop: Shop) -> DataFrame:
    """Group accounts that are transitively linked by a shared email or a shared name and address.

    Accounts that share a match key are linked to the smallest ID among them instead of pairwise,
    so the edge count is linear in the number of accounts. `group_id` is the group's smallest ID.
    """
    duplicates = materialize_and_clean_up(
        shop.customer.sparkSession, lambda: _find_duplicate_accounts(shop)
    )
    accounts = (
        shop.customer.select("customer_id")
        .distinct()
        .join(duplicates, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    with_counts = lookup_join(
        accounts, count_by(duplicates, "group_id", name="followers"), "group_id", "left"
    )
    group_size = F.zeroifnull("followers") + 1
    return with_counts.select("customer_id", "group_id", group_size.alias("group_size"))


def _find_duplicate_accounts(shop: Shop) -> DataFrame:
    """Return the accounts whose ID is not the smallest in their group.

    This writes PII (emails and addresses) to scratch storage.
    """
    match_keys = materialize(
        shop.customer.select(
            "customer_id", F.explode(_identity_match_keys()).alias("trait")
        )
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter(F.col("first_id") < F.col("last_id"))
    )
    edges = lookup_join(match_keys, shared_keys, "trait").select(
        "customer_id", "first_id"
    )
    return connected_components(edges).toDF("customer_id", "group_id")


def _identity_match_keys() -> Column:
    """Build a row's match keys as arrays: email if valid, and name and address if complete."""
    email = lower_trimmed("custome_email")
    is_valid_email = email.contains("@") & ~email.endswith(".invalid")
    parts = [lower_trimmed(column) for column in NAME_AND_ADDRESS_COLUMNS]
    is_complete = reduce(operator.and_, (part != "" for part in parts))
    return F.array_compact(
        F.array(
            F.when(is_valid_email, F.array(email)), F.when(is_complete, F.array(*parts))
        )
    )
