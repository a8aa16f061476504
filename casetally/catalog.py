"""Registry of queries by name. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casetally.indicators import queries as indicators
from casetally.models import queries as models
from casetally.plans import queries as plans
from casetally.quality import queries as quality
from casetally.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, quality, indicators, models, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
