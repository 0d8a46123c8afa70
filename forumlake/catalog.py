"""Registry of the predefined queries from all packages, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forumlake.analytics import queries as analytics
from forumlake.models import queries as models
from forumlake.operators import queries as operators
from forumlake.plans import queries as plans
from forumlake.streaming import queries as streaming


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``queries`` modules. Each takes a SparkSession and a table directory."""
    return {
        name: function
        for module in (plans, operators, analytics, models, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
