"""Helpers for building SQL expression strings and converting them to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `select`, `groupBy` and `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping, for `withColumns`."""
    return {name: expr(sql) for name, sql in expressions.items()}


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def is_in(value: str, candidates: Iterable[str]) -> str:
    return f"{value} IN ({', '.join(map(literal, candidates))})"


def struct(*names: str, **expressions: str) -> str:
    """Build a struct from the named columns, followed by the expressions aliased by keyword."""
    return "struct({})".format(
        ", ".join(
            [*names, *(f"{sql} AS `{name}`" for name, sql in expressions.items())]
        )
    )


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def first_matching_label(conditions: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def over(
    partition_by: Iterable[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause for a window function."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`. The value is evaluated once, however often it is referenced.

    SQL has no local variables, but `aggregate` over an empty array passes its initial value to the finish lambda
    without copying it.
    """
    return f"aggregate(array(), {value}, ({name}, _none) -> {name}, {name} -> {body})"
