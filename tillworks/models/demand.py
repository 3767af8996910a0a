"""Daily demand forecasts per category, a few weeks ahead.

A single category's daily sales are too noisy to estimate seasonality, so it is pooled shop-wide:

    forecast = the category's recent level * the shop's weekday factor * the shop's seasonal factor

The seasonal factor compares the weeks around the same day with the weeks before the cutoff in all
prior years. A year is treated as 52 weeks, which keeps weekdays aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date
from itertools import accumulate
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.plans import sales
from tillworks.scratch import materialize
from tillworks.shop import Shop

HORIZON_DAYS = 28
LEVEL_DAYS = 26 * 7
YEAR_DAYS = 52 * 7


def demand_forecast(
    shop: Shop, cutoff: date, horizon: int = HORIZON_DAYS, level_days: int = LEVEL_DAYS
) -> DataFrame:
    """Forecast daily units starting at `cutoff` for each category with earlier sales.

    Each row has `forecast_units`, `actual_units` and `last_week_units`, a seasonal naive baseline
    from the same weekday just before the cutoff. A category's recent level is its mean over the
    last `level_days`: a shorter window tracks trends faster, and a longer one is more stable.
    """
    orders = sales.order_counts(shop, offset=F.datediff("order_date", F.lit(cutoff)))
    daily = materialize(
        sales.category_sales(shop, orders).select("category_id", "offset", "units")
    )
    offset = F.col("offset")
    history = daily.filter(offset < 0)

    def sum_units_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("units"))))

    days_on_sale = F.least(-F.min(offset), F.lit(level_days))
    categories = history.groupBy("category_id").agg(
        (sum_units_if(offset >= -level_days) / days_on_sale).alias("level"),
        F.array(*(sum_units_if(offset == day - 7) for day in range(7))).alias(
            "last_week"
        ),
    )
    # Safe to collect: there is at most one row per calendar day.
    shop_units = dict(history.groupBy("offset").agg(F.sum("units")).collect())
    factors = F.lit(_seasonal_factors(shop_units, horizon, level_days))

    forecast_days = categories.select(
        "*", F.posexplode(factors).alias("offset", "factor")
    )
    return forecast_days.join(daily, ["category_id", "offset"], "left").select(
        "category_id",
        F.date_add(F.lit(cutoff), offset).alias("forecast_date"),
        F.zeroifnull("units").alias("actual_units"),
        (F.col("level") * F.col("factor")).alias("forecast_units"),
        F.col("last_week")[offset % 7].alias("last_week_units"),
    )


def _seasonal_factors(
    units: dict[int, int], horizon: int, level_days: int
) -> list[float]:
    """Return the product of the weekday and seasonal factors for each day of the horizon.

    `units` maps day offsets from the cutoff to shop-wide totals, so its keys are negative. Medians
    make both factors robust to outliers such as one-day promotions and outages.
    """

    def mean_units(start: int, days: int) -> float:
        return fmean(units.get(day, 0) for day in range(start, start + days))

    weeks = [start for start in range(-YEAR_DAYS, 0, 7) if mean_units(start, 7) > 0]
    weekday_factors = [
        median(
            [units.get(start + day, 0) / mean_units(start, 7) for start in weeks]
            or [1.0]
        )
        for day in range(7)
    ]

    first_day = min(units, default=0)
    prior_cutoffs = range(-YEAR_DAYS, first_day + level_days - 1, -YEAR_DAYS)
    levels = {
        cutoff: mean_units(cutoff - level_days, level_days) for cutoff in prior_cutoffs
    }

    def estimate_seasonal_factor(day: int) -> float:
        """Weight each year by its level, so a few misdated orders do not count as a full year."""
        ratios = [
            (
                units.get(cutoff + offset, 0) / (level * weekday_factors[offset % 7]),
                level,
            )
            for cutoff, level in levels.items()
            for offset in range(day - 7, day + 8)
            if level > 0 and weekday_factors[offset % 7] > 0
        ]
        return _weighted_median(ratios) if ratios else 1.0

    return [
        weekday_factors[day % 7] * estimate_seasonal_factor(day)
        for day in range(horizon)
    ]


def _weighted_median(weighted_values: list[tuple[float, float]]) -> float:
    values, weights = zip(*sorted(weighted_values))
    return values[bisect_left(list(accumulate(weights)), sum(weights) / 2)]


def forecast_quality(forecast: DataFrame) -> dict[str, float | None]:
    """Sum the actual units and the absolute errors of the forecast and the last-week baseline."""
    actual = F.col("actual_units")
    totals = forecast.agg(
        F.sum(actual).alias("actual_units"),
        F.sum(F.abs(F.col("forecast_units") - actual)).alias("absolute_error"),
        F.sum(F.abs(F.col("last_week_units") - actual)).alias(
            "last_week_absolute_error"
        ),
    )
    return totals.first().asDict()
