"""Detect anomalies in daily order volume, such as those caused by missed loads or promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.calendar import YearlyCalendar
from tillworks.shop import Shop


def detect_volume_anomalies(
    shop: Shop, baseline_days: int = 28, factor: float = 2
) -> DataFrame:
    """Flag days whose distinct order count is above baseline * factor or below baseline / factor.

    The baseline is the rolling median over the preceding `baseline_days` calendar days, including
    days with no orders. Days with a zero baseline have no basis for comparison and are not flagged.
    """
    daily_counts = shop.orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    calendar = YearlyCalendar(daily_counts, "order_date", lead_in=baseline_days)
    count = F.col("order_count")
    baseline = F.col("baseline")
    flag = F.when(count > baseline * factor, "high").when(
        count * factor < baseline, "low"
    )
    return (
        calendar.days.fillna({"order_count": 0})
        .withColumn(
            "baseline",
            F.percentile(count, 0.5).over(calendar.window(-baseline_days, -1)),
        )
        .filter(F.col("in_year") & (baseline > 0) & flag.isNotNull())
        .select("order_date", "order_count", "baseline", flag.alias("flag"))
    )
