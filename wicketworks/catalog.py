"""Finding the ready-made queries: functions that take a session and the folder of an extract."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# Every public function of these modules is a query.
QUERY_MODULES = (
    "plans.queries",
    "streaming.queries",
    "layers.queries",
    "audits.queries",
    "reports.queries",
    "models.queries",
    "profiles.files",
    "profiles.raw",
    "profiles.clean",
    "profiles.star",
)


@dataclass(frozen=True)
class Query:
    """`sql` restates the result for DuckDB, where SQL can: the query's name in capitals in its package's `sql`."""

    package: str
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Every query by name, in the order of `MODULES`."""
    found = {}
    for path in QUERY_MODULES:
        package = path.partition(".")[0]
        module = import_module(f"wicketworks.{path}")
        sql = import_module(f"wicketworks.{package}.sql")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                found[name] = Query(package, member, getattr(sql, name.upper(), None))
    return found
