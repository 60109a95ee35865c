"""Registry of named queries and the reference SQL that specifies their results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    cardholders,
    feed,
    fraud,
    learning,
    live,
    rates,
    reports,
    stages,
    store,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__package__) / "sql"


def queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            stages,
            feed,
            store,
            rates,
            reports,
            cardholders,
            fraud,
            live,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB statement over the input tables, or None if SQL cannot express it."""
    sql_path = _SQL_DIR / f"{name}.sql"
    return (
        with_views(sql_path.read_text(encoding="utf-8")) if sql_path.is_file() else None
    )


def with_views(statement: str) -> str:
    """Make a statement self-contained by inlining definitions from `sql/views`.

    `${name}` expands to the SQL of that view or query. Tables named `v_...` refer to view files and are added
    as CTEs.
    """
    statement = _expand_placeholders(statement)
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{sql})"
        for view, sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _expand_placeholders(sql: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: _load_view_sql(match[1]), sql)


def _load_view_sql(name: str) -> str:
    view_path = _SQL_DIR / "views" / f"{name}.sql"
    query_path = _SQL_DIR / f"{name}.sql"
    return _expand_placeholders(
        (view_path if view_path.is_file() else query_path).read_text(encoding="utf-8")
    )


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return the SQL of every view a statement depends on, in topological order."""
    views = {}
    for view in re.findall(r"\bv_\w+", statement):
        sql = _load_view_sql(view)
        views |= _resolve_view_dependencies(sql) | {view: sql}
    return views
