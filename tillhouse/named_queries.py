"""Registry of the named queries that run on a data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analysis import queries as analysis
from tillhouse.history import queries as history
from tillhouse.models import queries as models
from tillhouse.plans import queries as loads
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.star import queries as star

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the queries from every package, keyed by name."""
    return collect_module_queries(
        loads, star, reports, quality, history, analysis, models
    )


def collect_module_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
