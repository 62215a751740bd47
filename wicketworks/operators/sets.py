"""Union, label and count multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return df.selectExpr(
        *(f"{literal(label)} AS {name}" for name, label in labels.items()), "*"
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        with_labels(df.selectExpr("count(*) AS row_count"), table_name=name)
        for name, df in tables.items()
    )
