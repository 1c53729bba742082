"""Registry of named queries and their reference SQL.

A named query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module. Most
have an equivalent DuckDB statement in a ``.sql`` file of the same name. The library never runs the SQL;
it is a reference implementation that the tests compare the Spark results against.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

QUERY_PACKAGES = [
    "claims",
    "routing",
    "held_bills",
    "alerts",
    "masking",
    "enrollment",
    "billing",
    "locks",
    "models",
    "plans",
    "streaming",
]


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries keyed by name, in package order."""
    modules = [
        import_module(f"claimflow.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _find_sql_files(name: str) -> list[Traversable]:
    candidates = (
        resources.files("claimflow") / package / f"{name}.sql"
        for package in ["sources", *QUERY_PACKAGES]
    )
    return [file for file in candidates if file.is_file()]


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and models can't be reproduced in SQL."""
    return bool(_find_sql_files(name))


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining each ``{{other}}`` placeholder as a subquery."""
    (file,) = _find_sql_files(name)
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1])})",
        file.read_text("utf-8"),
    )
