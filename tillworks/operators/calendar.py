"""Date spines for gap-filling daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.scratch import materialize


class YearlyCalendar:
    """Date spine covering each year present in a daily series, with nulls for missing days.

    Each year is padded with a copy of the preceding `lead_in` days, whose `in_year` is false.
    Trailing windows can thus be partitioned by year and still span the year boundary, and an
    outlier date in 1970 adds one year to the calendar instead of fifty.
    """

    def __init__(self, daily_df: DataFrame, day: str, lead_in: int):
        daily_df = materialize(daily_df)
        years = daily_df.select(F.trunc(day, "year").alias("_year")).distinct()
        date_range = F.sequence(
            F.date_sub("_year", lead_in), F.last_day(F.add_months("_year", 11))
        )
        self.days = (
            years.select("_year", F.explode(date_range).alias(day))
            .withColumn("in_year", F.col(day) >= F.col("_year"))
            .join(daily_df, day, "left")
        )
        self._in_order = Window.partitionBy("_year").orderBy(day)

    def window(self, start: int, end: int) -> WindowSpec:
        """Return a window from `start` to `end` inclusive, in days relative to the current row."""
        return self._in_order.rowsBetween(start, end)
