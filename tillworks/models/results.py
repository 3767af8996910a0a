"""Storage for predictions and their evaluation metrics, under `models/` in the lake."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillworks.operators.frames import literal_rows
from tillworks.sources.lake import Lake

log = logging.getLogger(__name__)


def read_metrics(lake: Lake, model_name: str) -> dict[str, float | None]:
    """Read the evaluation metrics for the predictions in `models/<model_name>`."""
    return dict(lake.read(f"models/{model_name}_quality").collect())


def save_and_evaluate(
    lake: Lake | None,
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], Mapping[str, float | None]],
) -> DataFrame:
    """Save predictions, evaluate the saved rows, then log and save the metrics."""
    lake = lake or Lake.scratch(predictions.sparkSession)
    saved_df = lake.replace(f"models/{model_name}", predictions)
    metrics = evaluate(saved_df)
    log.info("quality of %s: %s", model_name, metrics)
    rows = [{"metric": metric, "value": value} for metric, value in metrics.items()]
    lake.replace(
        f"models/{model_name}_quality",
        literal_rows(lake.spark, rows, "metric string, value double"),
    )
    return saved_df
