"""Size shuffles by measured data volume when compressed sizes are a poor estimate of memory use."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# By default, Spark writes shuffles with up to this many partitions directly to disk. Above that, it buffers rows first.
UNBUFFERED_PARTITIONS = 200
MAX_LOAD_MULTIPLIER = 5


def estimate_task_count(spark: SparkSession, total_size: int, portion: int) -> int:
    """Return the task count for `total_size`, targeting `portion` per task and at least one task per core.

    For large inputs, each task may handle up to `MAX_LOAD_MULTIPLIER` times the target.
    """
    target_tasks = math.ceil(total_size / portion)
    min_tasks = math.ceil(target_tasks / MAX_LOAD_MULTIPLIER)
    return max(
        min(target_tasks, UNBUFFERED_PARTITIONS),
        min_tasks,
        spark.sparkContext.defaultParallelism,
    )
