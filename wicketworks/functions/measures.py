"""Aggregates and defaults that follow the warehouse's null-handling conventions."""

from __future__ import annotations

from collections.abc import Iterable


def or_zero(value: str) -> str:
    return f"coalesce({value}, 0)"


def or_na(value: str) -> str:
    """Replace null with `NA`, the placeholder for a missing attribute such as a city."""
    return f"coalesce({value}, 'NA')"


def or_none_label(value: str) -> str:
    """Replace null with the label `None`, used when a delivery has no extra or no dismissal."""
    return f"coalesce({value}, 'None')"


def only_if(condition: str, value: str) -> str:
    """Return `value` when `condition` is true, otherwise null."""
    return f"IF({condition}, {value}, NULL)"


def count(condition: str) -> str:
    return f"count_if({condition})"


def total(value: str, condition: str | None = None) -> str:
    """Sum the non-null values, optionally filtered by `condition`, returning 0 if there are none."""
    return or_zero(f"sum({only_if(condition, value) if condition else value})")


def sums(names: Iterable[str]) -> dict[str, str]:
    """Sum pre-aggregated measures, keeping their column names."""
    return {name: f"sum({name})" for name in names}


def ratio(numerator: str, denominator: str, multiplier: int = 1) -> str:
    """Return `multiplier * numerator / denominator`, or null if the denominator is 0."""
    return f"try_divide({multiplier} * ({numerator}), {denominator})"
