"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallycast.queries import (
    accuracy,
    demand,
    demand_models,
    indicators,
    monitoring,
    requests,
    retail_features,
    retail_models,
    sales,
)

_MODULES = (
    sales,
    demand,
    demand_models,
    requests,
    accuracy,
    indicators,
    retail_features,
    retail_models,
    monitoring,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in inspect.getmembers(module, inspect.isfunction)
    if member.__module__ == module.__name__ and not name.startswith("_")
}
