"""Catalog of named queries and the reference SQL available for most of them.

A named query is a public function taking `(spark, data_dir)` in a package's `queries` module. Its reference
SQL is stored next to that module in `sql/<name>.sql`. The SQL targets DuckDB, favours clarity over
scalability, and reads views named after the dataset's tables. The tests validate each query against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "reports", "quality", "trends", "impact", "models", "streaming")

# Shared CTEs from operators/sql, in dependency order: each may reference earlier ones.
_SHARED_CTES = (
    "cleaned",
    "transformed",
    "daily_summaries",
    "measured",
    "measured_days",
    "admission_days",
    "csv_cells",
    "csv_records",
    "csv_outcomes",
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = [import_module(f"hazeline.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_duckdb_sql(query: Query) -> str | None:
    """Return a named query's reference SQL, or None for a query with no fixed expected result."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return with_shared_ctes(sql_path.read_text("utf-8")) if sql_path.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the definitions of the shared CTEs that a SQL statement depends on."""
    ctes = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", "\n".join([statement, *ctes])):
            body = (
                resources.files("hazeline.operators") / "sql" / f"{name}.sql"
            ).read_text("utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
