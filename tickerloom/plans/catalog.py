"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "loading",
    "fundamentals",
    "audits",
    "market",
    "companies",
    "texts",
    "research",
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the topic packages' modules, keyed by name."""
    packages = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load the query's DuckDB reference SQL, or return None if it has no SQL equivalent.

    A ``${other}`` placeholder in a file is replaced with the contents of ``other.sql``.
    """
    for topic in TOPICS:
        sql_file = resources.files(__package__) / topic / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\$\{(\w+)\}",
                lambda match: load_reference_sql(match[1]),
                sql_file.read_text("utf-8"),
            )
    return None
