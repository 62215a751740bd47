"""Surrogate key generation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id

from wicketworks.session import materialize

ROWS_PER_RANGE = 1_000_000


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the highest ID in use, or 0 if there is no positive ID. New IDs start after this value."""
    return df.selectExpr(f"greatest(max({id_column}), 0)").collect()[0][0]


def assign_ids(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    after: int = 0,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Assign consecutive IDs to already distinct rows in `order_by` order, starting at `after` + 1.

    Rows are split into range partitions of about `rows_per_range`, which are numbered in parallel and then
    offset by the row count of the preceding partitions. The IDs are deterministic for a given set of rows.
    """
    df = materialize(df)
    # Adaptive query execution leaves a single partition only if it measured the input to be small.
    num_ranges = (
        1 if df.rdd.getNumPartitions() <= 1 else math.ceil(df.count() / rows_per_range)
    )
    if num_ranges <= 1:
        partitioned_df = df.coalesce(1).withColumns(
            {"_range": spark_partition_id(), "_offset": lit(0)}
        )
    else:
        # Range boundaries are sampled, so materialize the result to keep them stable across task retries.
        partitioned_df = materialize(
            df.repartitionByRange(num_ranges, *order_by).withColumn(
                "_range", spark_partition_id()
            )
        )
        partitioned_df = partitioned_df.join(
            broadcast(_range_offsets(partitioned_df)), "_range"
        )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("_range").orderBy(*order_by))
        .cast("bigint")
    )
    return partitioned_df.select(
        (row_number + col("_offset") + after).alias(id_column), *df.columns
    )


def _range_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return each range partition's offset: the total row count of the preceding partitions."""
    running_total = F.sum("count").over(Window.orderBy("_range"))
    return (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", (running_total - col("count")).alias("_offset"))
    )
