"""Predefined queries. Each takes a session and a folder of landed tables, and returns a DataFrame.

Queries that run a job give it a new scratch folder and return the output written there. Where a
query can be expressed in SQL, ``sql/NAME.sql`` provides an independent reference implementation
in DuckDB's dialect, which the tests compare the query against.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _expand_sql(name: str) -> str:
    """Read a SQL file, recursively replacing each ``${OTHER}`` with that file as a subquery."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: f"(\n{_expand_sql(match[1])})", sql)


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL definitions by query name. They read landed tables as same-named views."""
    names = sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
    return {name: _expand_sql(name) for name in names}
