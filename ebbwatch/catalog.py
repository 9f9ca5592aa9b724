"""Registry of built-in queries: every public function of a ``queries`` module, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbwatch.model import queries as model
from ebbwatch.operators import queries as operators
from ebbwatch.plans import queries as plans
from ebbwatch.reports import queries as reports
from ebbwatch.sources import queries as sources

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, operators, plans, model, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
