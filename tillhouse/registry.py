"""Registry of named queries and their reference SQL.

A query is a function ``(spark, origin, ...) -> DataFrame`` that computes a result end to end from
the raw tables. Where plain SQL can express that result, ``sql/<name>.sql`` next to the query holds
the DuckDB equivalent, and the tests compare the two. A ``-- uses: a, b`` line in such a file makes
the statements ``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = (
    "analytics",
    "loads",
    "models",
    "plans",
    "quality",
    "sources",
    "streaming",
)
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_queries: dict[str, Query] = {}


def query[Q: Query](function: Q) -> Q:
    """Register a function as a CLI query under its own name and return it unchanged."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_sql(name: str) -> str | None:
    """Return a query's SQL as a self-contained statement over the raw tables, or ``None`` if it has no SQL."""
    if name not in _load_statements():
        return None
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    paths = (
        path
        for package in _QUERY_PACKAGES
        for path in _PACKAGE_DIR.glob(f"{package}/sql/*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by its own name."""
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
