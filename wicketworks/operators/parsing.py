"""Parse a JSON column once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wicketworks.functions import json_text
from wicketworks.options import ReadOptions


def decode(df: DataFrame, column: str, json_schema: json_text.Shape) -> DataFrame:
    """Replace a JSON string column with its parsed value. Malformed fields become null; other fields are preserved."""
    return with_column_computed_once(
        df, column, json_text.read(column, json_schema, ReadOptions.of(df).null_tokens)
    )


def with_column_computed_once(df: DataFrame, column: str, expression: str) -> DataFrame:
    """Add or replace a column, evaluating an expensive expression only once per row.

    The optimiser inlines a plain column's expression into every filter on it, but never inlines a generator's input.
    """
    return df.withColumn(column, expr(f"explode_outer(array({expression}))"))
