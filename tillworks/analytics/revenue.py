"""Revenue analytics by period, category and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.entities import CANCELED, RETURNED
from tillworks.functions.dates import month_label, month_number, month_start
from tillworks.functions.money import Money
from tillworks.functions.text import upper_trimmed
from tillworks.operators.calendar import YearlyCalendar
from tillworks.plans import sales
from tillworks.shop import Shop

# Date format of the period label for each grain.
GRAINS = {"day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy", "all": "'all'"}

CANCELED_SPELLINGS = (CANCELED, "CANCELLED")


def ticket_rollup(shop: Shop) -> DataFrame:
    """Roll up ticket count, revenue and average ticket by day, month, year and overall."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.date_format("order_date", pattern).alias("period_label"),
        )
        for grain, pattern in GRAINS.items()
    )
    return (
        sales.daily_tickets(shop)
        .select(F.inline(F.array(*periods)), "tickets", "amount")
        .groupBy("grain", "period_label")
        .agg(
            F.sum("tickets").alias("tickets"),
            Money.col("amount").sum().to_double().alias("revenue"),
            sales.mean_ticket().alias("avg_ticket"),
        )
    )


def department_rollup(shop: Shop) -> DataFrame:
    """Roll up yearly sales by category, department and overall, with shares of annual revenue."""
    orders = sales.order_counts(shop, order_year=F.year("order_date"))
    categories = sales.category_sales(
        shop, orders, "category_department_id"
    ).withColumnRenamed("category_department_id", "department_id")
    keys = ["order_year", "department_id", "category_id"]
    grain = (
        F.when(F.grouping("department_id") == 1, "year")
        .when(F.grouping("category_id") == 1, "department")
        .otherwise("category")
    )
    totals = categories.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        grain.alias("grain"),
        F.sum("units").alias("units"),
        Money.col("amount").sum().to_double().alias("revenue"),
    )
    department_names = shop.departments.groupBy("department_id").agg(
        F.min("department_name").alias("department_name")
    )
    year_revenue = F.max(F.when(F.col("grain") == "year", F.col("revenue")))
    year_share = F.try_divide(
        "revenue", year_revenue.over(Window.partitionBy("order_year"))
    )
    return totals.join(department_names, "department_id", "left").select(
        "order_year",
        "grain",
        "department_id",
        "category_id",
        "department_name",
        "units",
        "revenue",
        year_share.alias("year_share"),
    )


def category_growth(shop: Shop) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of each category's monthly revenue."""
    monthly = sales.category_sales(
        shop, sales.order_counts(shop, month=month_start("order_date"))
    )
    month_window = Window.partitionBy("category_id").orderBy(month_number("month"))
    return (
        monthly.withColumn("revenue", Money.col("amount").to_double())
        .select(
            "category_id",
            month_label("month").alias("order_month"),
            "revenue",
            F.first("revenue")
            .over(month_window.rangeBetween(-1, -1))
            .alias("previous_month"),
            F.first("revenue")
            .over(month_window.rangeBetween(-12, -12))
            .alias("previous_year"),
        )
        .withColumn("month_ratio", F.try_divide("revenue", "previous_month"))
        .withColumn("year_ratio", F.try_divide("revenue", "previous_year"))
    )


def compute_daily_trend(shop: Shop) -> DataFrame:
    """Compute daily revenue with rolling 7-day, rolling 28-day and year-to-date totals."""
    daily = sales.daily_sales(shop).select("order_date", "amount")
    calendar = YearlyCalendar(daily, "order_date", lead_in=27)
    amount = Money.col("amount")
    totals = {
        "revenue": amount.sum_over(calendar.window(0, 0)),
        "revenue_7d": amount.sum_over(calendar.window(-6, 0)),
        "revenue_28d": amount.sum_over(calendar.window(-27, 0)),
        "revenue_ytd": amount.only_if("in_year").sum_over(calendar.window(-365, 0)),
    }
    return (
        calendar.days.withColumns(totals)
        .filter("in_year")
        .select(
            "order_date", *(Money.col(name).to_double().alias(name) for name in totals)
        )
    )


def cancellation_rates(shop: Shop) -> DataFrame:
    """Compute the monthly cancellation rate and amount, deduplicating order ids within a month.

    `lookalike_orders` counts cancellations with status variants that an exact match would miss.
    """
    orders = shop.orders.groupBy(
        "order_id", month_start("order_date").alias("month")
    ).agg(
        (F.count_if(F.col("order_status") == CANCELED) > 0).alias("canceled"),
        F.bool_or(upper_trimmed("order_status").isin(*CANCELED_SPELLINGS)).alias(
            "alike"
        ),
    )
    is_canceled = F.col("canceled")
    return (
        orders.join(sales.order_totals(shop), "order_id", "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_canceled).alias("canceled_orders"),
            F.count_if(F.col("alike") & ~is_canceled).alias("lookalike_orders"),
            (F.count_if(is_canceled) / F.count("*")).alias("cancel_rate"),
            Money.col("amount")
            .only_if("canceled")
            .sum()
            .to_double()
            .alias("canceled_amount"),
        )
        .select(month_label("month").alias("order_month"), "*")
        .drop("month")
    )


def compute_net_revenue(shop: Shop) -> DataFrame:
    """Split revenue per quarter and category into canceled, returned and net amounts.

    `gross` matches the published revenue report, which includes orders of every status. Status
    matching accepts case, padding and spelling variants. Each component is rounded independently.
    """
    status = upper_trimmed("order_status")
    outcome = (
        F.when(status.isin(*CANCELED_SPELLINGS), "canceled")
        .when(status == RETURNED, "returned")
        .otherwise("net")
    )
    orders = sales.order_counts(
        shop, quarter=F.trunc("order_date", "quarter"), outcome=outcome
    )
    amount = Money.col("amount")
    outcome_totals = (
        amount.only_if(f"outcome = '{name}'").sum().to_double().alias(name)
        for name in ("canceled", "returned", "net")
    )
    return (
        sales.category_sales(shop, orders, "category_name")
        .groupBy(
            F.year("quarter").alias("order_year"),
            F.quarter("quarter").alias("order_quarter"),
            F.upper("category_name").alias("category_name"),
        )
        .agg(amount.sum().to_double().alias("gross"), *outcome_totals)
    )
