"""Not-null, key and size constraint checks. Each check returns its results as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import array, literal, aliased_columns, struct


def any_null(columns: Iterable[str]) -> str:
    return "({})".format(" OR ".join(f"{column} IS NULL" for column in columns))


def size_of(column: str, dtype: str) -> str:
    """Return a SQL expression for the length of a string column or the absolute value of a numeric column."""
    return f"bigint({'length' if dtype == 'string' else 'abs'}({column}))"


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column in a single pass, returning `column_name`, `rows_checked` and `violations`."""
    findings = [
        struct(
            column_name=literal(column),
            rows_checked="count(*)",
            violations=f"count(*) - count({column})",
        )
        for column in columns
    ]
    return _unpivot_findings(df, findings)


def count_oversized_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Check column size limits in a single pass, returning `column_name`, `allowed`, `violations` and `largest`."""
    size_exprs = {
        column: size_of(column, dtype)
        for column, dtype in df.dtypes
        if column in limits
    }
    findings = [
        struct(
            column_name=literal(column),
            allowed=f"{limits[column]}L",
            violations=f"count_if({size_expr} > {limits[column]})",
            largest=f"max({size_expr})",
        )
        for column, size_expr in size_exprs.items()
    ]
    return _unpivot_findings(df, findings)


def broken_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain a null, with their `row_count`."""
    return (
        df.groupBy(*key)
        .agg(*aliased_columns(row_count="count(*)"))
        .filter(f"row_count > 1 OR {any_null(key)}")
    )


def orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key with no matching parent as `missing_id`, with its `orphan_rows` count."""
    non_null_df = child_df.filter(f"{foreign_key} IS NOT NULL")
    counts = non_null_df.groupBy(*aliased_columns(missing_id=foreign_key)).agg(
        *aliased_columns(orphan_rows="count(*)")
    )
    return counts.join(
        parent_df.select(*aliased_columns(missing_id=parent_key)).distinct(),
        "missing_id",
        "left_anti",
    )


def _unpivot_findings(df: DataFrame, findings: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"{array(findings)} AS findings").selectExpr(
        "inline(findings)"
    )
