"""Deduplicate rows to one version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order`.

    Spark plans a `row_number = 1` filter as a window group limit on both sides of the shuffle. Each map task
    emits at most one row per key, so keys with many versions do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by `order` with nulls lowest."""
    return first_per_key(rows, key, [desc_nulls_last(column) for column in order])
