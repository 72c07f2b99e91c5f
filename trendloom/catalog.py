"""Query discovery by name, and reference SQL for the queries that have it."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trendloom import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return all `(spark, data_dir)` functions in the batch and streaming packages, by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def _collect_ctes(sql: str, ctes: dict[str, str]) -> str:
    """Recursively add `-- uses:` dependencies to `ctes` and return `sql` without those lines."""
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in ctes:
                cte_file = files("trendloom.operators") / "sql" / f"{name}.sql"
                ctes[name] = _collect_ctes(cte_file.read_text(encoding="utf-8"), ctes)
    return _USES_PATTERN.sub("", sql).strip()


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in the statement's `-- uses:` line."""
    ctes: dict[str, str] = {}
    body = _collect_ctes(sql, ctes)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH\n{cte_sql}\nSELECT * FROM (\n{body}\n)" if ctes else body


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none.

    The SQL is written for clarity rather than scale, and tests compare each query against it. It
    lives in the `sql` directory next to the query's module; shared CTEs are in `operators/sql`.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
