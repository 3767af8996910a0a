"""Job entry points that run the models on a dataset directory.

Predictions are written to the lake under `models/`. Evaluation metrics are logged and written
alongside them, in a table with the `_quality` suffix.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics.jobs import SCORING_DATE
from tillworks.models import (
    cancellation,
    categories,
    demand,
    retention,
    segments,
    value,
)
from tillworks.models.classification import evaluate_binary_classifier
from tillworks.models.recommendations import Recommender
from tillworks.models.results import save_and_evaluate
from tillworks.sources.dataset import Dataset
from tillworks.sources.lake import Lake


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Dataset(spark, data_dir).clean, as_of)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = date(2024, 7, 1),
) -> DataFrame:
    """Recommend ten unpurchased products per buyer and evaluate against a popularity baseline."""
    recommender = Recommender(Dataset(spark, data_dir).clean, as_of)
    return save_and_evaluate(
        lake, "recommendations", recommender.recommend(), recommender.quality
    )


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = date(2024, 7, 1),
) -> DataFrame:
    """Predict each order's cancellation risk from its contents and prior order history."""
    predictions = cancellation.cancellation_risk(Dataset(spark, data_dir).clean, as_of)
    return save_and_evaluate(
        lake,
        "cancellation_risk",
        predictions,
        lambda df: evaluate_binary_classifier(df, "risk", "is_canceled"),
    )


def repeat_purchase_prediction(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = date(2024, 10, 1),
) -> DataFrame:
    """Predict which customers will order again in the next quarter, to identify churn risk."""
    return save_and_evaluate(
        lake,
        "repeat_purchases",
        retention.predict_repeat_purchases(Dataset(spark, data_dir).clean, as_of),
        lambda df: evaluate_binary_classifier(df, "probability", "ordered_again"),
    )


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = date(2024, 7, 1),
) -> DataFrame:
    """Forecast each buyer's six-month spend, with the previous six months as the baseline."""
    forecast = value.forecast_spend(Dataset(spark, data_dir).clean, as_of)
    return save_and_evaluate(lake, "customer_value", forecast, value.forecast_quality)


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    as_of: date = date(2024, 12, 4),
) -> DataFrame:
    """Forecast each category's daily units for four weeks, with the last week as the baseline."""
    forecast = demand.demand_forecast(Dataset(spark, data_dir).clean, as_of)
    saved_df = save_and_evaluate(
        lake, "demand_forecast", forecast, demand.forecast_quality
    )
    return saved_df.drop("last_week_units")


def product_category_suggestions(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Suggest categories from product text, to fill missing values and flag miscategorization."""
    suggestions = categories.suggest_categories(Dataset(spark, data_dir).raw)
    return save_and_evaluate(
        lake, "category_suggestions", suggestions, categories.suggestion_quality
    )
