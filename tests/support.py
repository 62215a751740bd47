"""Test helpers for comparing results, inspecting query plans, overriding Spark config and injecting failures."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from wicketworks.operators.sets import count_table_rows
from wicketworks.schema import WAREHOUSE_TABLES, Table
from wicketworks.sources.folders import HadoopFileSystem
from wicketworks.sources.warehouse import Warehouse


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run DuckDB SQL over an extract."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                f"{table}/*.parquet" if table.is_dir() else str(table)
            ).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    if isinstance(result, DataFrame):
        result = result.selectExpr(*columns or "*").toArrow()
    records = zip(*(column.to_pylist() for column in result.columns))
    return sorted(records, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    return (
        value is not None,
        repr(value) if isinstance(value, (list, dict)) else value,
    )


def assert_results_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def rows_read(spark: SparkSession):
    """Yield a function to call after the block for the total input record count of the jobs it ran."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def count_input_records() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            store.lastStageAttempt(stage).inputRecords()
            for stage in stages
            if tracker.getStageInfo(stage)
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield count_input_records
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def counts(warehouse: Warehouse, tables: Iterable[Table]) -> dict[str, int]:
    return dict(
        rows(count_table_rows({table.name: warehouse.read(table) for table in tables}))
    )


def list_published_parts(
    warehouse: Warehouse, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> list[str]:
    """List the paths of the tables' published parts, for checking that a run wrote nothing."""
    return [part.path for table in tables for part in warehouse.parts(table)]


@contextmanager
def failing_at(table: Table):
    """Inject a failure just before the write to `table` is committed, and assert that the block raises it."""
    original_move = HadoopFileSystem.move

    def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        if f"/{table.name}/" in target:
            raise OSError("the power went off")
        original_move(fs, source, target)

    with patch.object(HadoopFileSystem, "move", failing_move), pytest.raises(
        Exception, match="the power went off"
    ):
        yield
