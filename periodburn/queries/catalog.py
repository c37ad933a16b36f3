"""Registry of the predefined queries, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame

from periodburn import queries


class Query(NamedTuple):
    run: Callable[..., DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Discover every public ``(spark, data_dir)`` function in this package, with its reference SQL if defined."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                registry[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return dict(sorted(registry.items()))
