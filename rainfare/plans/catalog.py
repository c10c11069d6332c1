"""Query discovery and lookup of equivalent SQL definitions."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables.

    Returns None if there is no SQL file, as is the case for queries without an exact expected result.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    if _PLANS_DIR not in sql_path.parents:
        return sql_path.read_text()
    return f"{(_PLANS_DIR / 'common.sql').read_text()}\nSELECT * FROM (\n{sql_path.read_text()})"
