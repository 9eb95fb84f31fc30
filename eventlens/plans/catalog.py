"""Registry of the queries and streaming jobs of all domains, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from eventlens import plans


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. Each takes a SparkSession and a data directory."""
    return _get_public_functions("queries")


def get_streaming_jobs() -> dict[str, Callable[..., None]]:
    """Return the streaming job functions by name. Each takes a ``Job`` and its sources."""
    return _get_public_functions("live")


def _get_public_functions(module_name: str) -> dict[str, Callable]:
    packages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (f"{plans.__name__}.{package}.{module_name}" for package in packages)
    return {
        name: function
        for module in filter(find_spec, modules)
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
