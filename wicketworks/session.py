"""Spark session configuration, checkpointing, scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wicketworks.sources.folders import HadoopFileSystem

# Duplicate keys are valid JSON. Keep the last value instead of failing to parse the whole document.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Optional performance settings to apply when creating a session. They do not affect results.
TUNING_SETTINGS = {
    # Lets a task write valid and quarantined rows concurrently, without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Ball-by-ball Parquet expands 10x or more in memory, so a file of a few megabytes is worth splitting and is
    # too large to broadcast.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "10",
    # Most grouping keys are file and player names, for which the first-level hash map costs more than it saves.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Keeps one sketch per team in memory instead of falling back to sort-based aggregation at 128 teams per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Lets identical stages of an iterative job reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Splits skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets Spark remove the checkpoints that a long-running stream no longer needs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles about 300 classes; keep them cached for the next refresh.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_session(app_name: str = "wicketworks") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and partition counts come from `spark-submit`."""
    settings = TUNING_SETTINGS | {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
    }
    return configure(
        SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS`, which are needed for correct results. The library changes no other session config."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wicketworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating its lineage. The result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a scratch directory as Parquet and read it back.

    Slower up front than `materialize`, but faster for repeated scans, and gives Spark size statistics.
    """
    return _materialize_as_parquet(
        rows, new_scratch_dir(rows.sparkSession, "table"), compression
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_as_table`, but delete the files on exit. Write out any results needed after the block."""
    with HadoopFileSystem(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ).temporary("table") as temp_dir:
        yield _materialize_as_parquet(rows, f"{temp_dir}/rows")


def _materialize_as_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, since running small jobs sequentially underutilizes the cluster."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
