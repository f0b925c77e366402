"""Predefined queries and jobs that run on a dataset folder (see :mod:`fleettrail.sources.datasets`).

Each plan takes ``(spark, folder)`` and returns a DataFrame. Plans that write data also take an ``output`` folder,
which defaults to a temporary directory that exists for the lifetime of the application.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_MODULES = ("pings", "stops", "streams", "maps", "service", "models")


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
