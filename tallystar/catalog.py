"""Registry of built-in queries by name. Each takes a session and a dataset folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallystar.analytics import queries as analytics
from tallystar.etl import queries as etl
from tallystar.models import queries as models
from tallystar.plans import queries as plans
from tallystar.quality import queries as quality
from tallystar.reporting import queries as reporting
from tallystar.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, streaming, etl, quality, reporting, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
