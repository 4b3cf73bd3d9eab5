"""Look up named queries and their SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wardlog.plans import (
    detection,
    ingest,
    investigations,
    models,
    parsing,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (parsing, ingest, detection, streams, investigations, reports, models)
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def sql_definitions() -> dict[str, str]:
    """Return a self-contained DuckDB statement over the recorded tables for each query with a SQL file.

    A ``-- uses:`` directive lists the SQL files that a file depends on, which are included as CTEs.
    ``a as b`` aliases file ``a`` as ``b``, so one rule definition can be reused with several inputs.
    """
    sql_dir = resources.files(__package__) / "sql"
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }

    def resolve_ctes(file: str, cte_name: str) -> dict[str, str]:
        ctes: dict[str, str] = {}
        for dep in (
            dep
            for line in _USES_DIRECTIVE_PATTERN.findall(sql_by_name[file])
            for dep in line.split(", ")
        ):
            dep_file, _, alias = dep.partition(" as ")
            ctes |= resolve_ctes(dep_file, alias or dep_file)
        return ctes | {cte_name: sql_by_name[file]}

    def build_statement(query_name: str) -> str:
        cte_sql = ",\n".join(
            f"{name} AS (\n{sql})"
            for name, sql in resolve_ctes(query_name, query_name).items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {query_name}"

    return {
        name: build_statement(name) for name in named_queries() if name in sql_by_name
    }
