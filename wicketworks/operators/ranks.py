"""Rank rows within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wicketworks.functions.expressions import over
from wicketworks.session import materialize


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add `standing`, the rank within each group by the non-null `score_cols` descending. Ties leave gaps.

    The window runs over one count per distinct score, which suits low-cardinality scores such as points.
    """
    df = materialize(df)
    running_count = (
        f"sum(count) {over(group_cols, [f'{score} DESC' for score in score_cols])}"
    )
    ranks = (
        df.groupBy(*group_cols, *score_cols)
        .count()
        .selectExpr(
            *group_cols, *score_cols, f"{running_count} - count + 1 AS standing"
        )
    )
    return df.join(ranks, [*group_cols, *score_cols]).selectExpr(
        *df.columns, "standing"
    )
