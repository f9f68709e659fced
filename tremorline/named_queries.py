"""Discover named queries: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "revisions",
    "seismicity",
    "sketches",
    "models",
    "streaming",
)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def discover_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries keyed by function name, in package order."""
    queries = {}
    for package in (
        importlib.import_module(f"tremorline.{name}") for name in _QUERY_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_query(function)
                ):
                    queries[name] = function
    return queries
