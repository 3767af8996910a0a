"""Job registry. Each job takes a SparkSession and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.analytics import jobs as analytics
from tillworks.changes import jobs as changes
from tillworks.models import jobs as models
from tillworks.plans import jobs as plans
from tillworks.privacy import jobs as privacy
from tillworks.quality import jobs as quality
from tillworks.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, quality, changes, privacy, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
