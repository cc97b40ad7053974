"""Discovery of the named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in all topic packages, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = member
    return queries
