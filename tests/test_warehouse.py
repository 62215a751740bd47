"""Tests for table appends, overwrites, resumed loads and compaction."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import failing_at, list_published_parts, rows, settings
from wicketworks import session
from wicketworks.schema import Table, bigint_columns
from wicketworks.sources.warehouse import MATCHES_PER_RANGE, Warehouse

NUMBERS = Table("test", "numbers", {"id": "bigint", "note": "string"})
ODD_NUMBERS = Table("test", "odd_numbers", bigint_columns("id"))


def ids(warehouse, table=NUMBERS) -> list[int]:
    return [value for (value,) in rows(warehouse.read(table), "id")]


def test_write_resolves_columns_by_name_and_fills_missing_with_null(spark, warehouse):
    assert warehouse.read(NUMBERS).dtypes == list(NUMBERS.columns.items())
    warehouse.increment().write(NUMBERS, spark.sql("SELECT 'x' AS ignored, '7' AS id"))
    assert rows(warehouse.read(NUMBERS)) == [(7, None)]


def test_write_rejects_missing_required_column(spark, warehouse):
    with pytest.raises(ValueError, match="note"):
        warehouse.increment().write(
            replace(NUMBERS, required=("note",)), spark.range(1)
        )


def test_increment_appends_and_rebuild_can_overwrite_its_source_table(spark, warehouse):
    warehouse.increment().write(NUMBERS, spark.range(2))
    warehouse.increment().write(NUMBERS, spark.range(2, 4))
    parts_before = list_published_parts(warehouse, [NUMBERS])
    warehouse.rebuild().write(NUMBERS, warehouse.read(NUMBERS).filter("id > 0"))
    warehouse.increment().write(NUMBERS, spark.range(9, 10))
    assert ids(warehouse) == [1, 2, 3, 9]
    assert warehouse.superseded(NUMBERS) == parts_before


def test_empty_increment_writes_nothing_and_empty_rebuild_truncates(spark, warehouse):
    warehouse.increment().write(NUMBERS, spark.range(0))
    warehouse.increment().write_split(
        NUMBERS, spark.range(0), "id % 2 = 1", ODD_NUMBERS
    )
    assert list_published_parts(warehouse, [NUMBERS, ODD_NUMBERS]) == []
    warehouse.increment().write_split(
        NUMBERS, spark.range(4), "id % 2 = 1", ODD_NUMBERS
    )
    warehouse.rebuild().write_split(NUMBERS, spark.range(1), "id % 2 = 1", ODD_NUMBERS)
    assert (ids(warehouse), ids(warehouse, ODD_NUMBERS)) == ([0], [])


def test_failed_rebuild_leaves_table_unchanged(spark, warehouse, tmp_path):
    warehouse.rebuild().write(NUMBERS, spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.rebuild().write(
            NUMBERS, spark.range(0, 50, 1, 1).selectExpr("1 div (id - 49) AS id")
        )
    assert ids(warehouse) == [0, 1]
    assert [path.name for path in (tmp_path / "warehouse").iterdir()] == ["test"]


@pytest.mark.parametrize(
    "failing", [NUMBERS, ODD_NUMBERS], ids=lambda table: table.name
)
def test_retry_with_same_label_is_idempotent(spark, warehouse, failing):
    def run_load() -> None:
        warehouse.increment("night-1").write_split(
            NUMBERS, spark.range(4), "id % 2 = 1", ODD_NUMBERS
        )

    with failing_at(failing):
        run_load()
    run_load()
    run_load()
    assert (ids(warehouse), ids(warehouse, ODD_NUMBERS)) == ([0, 2], [1, 3])
    assert warehouse.increment("night-1").starts_empty(NUMBERS)


def test_label_must_be_valid_directory_name(warehouse):
    with pytest.raises(ValueError, match="label"):
        warehouse.increment("../up")


def test_upsert_keeps_latest_rows_before_and_after_compaction(spark, warehouse):
    stock_table = Table(
        "test",
        "stock",
        bigint_columns("id", "amount"),
        upsert_key=("id",),
        live_if="amount > 0",
    )
    for values in ("(1, 5), (2, 5), (3, 5)", "(2, 7), (3, 0)"):
        warehouse.increment().write(
            stock_table, spark.sql(f"VALUES {values} AS stock(id, amount)")
        )
    assert rows(warehouse.read(stock_table)) == [(1, 5), (2, 7)]
    warehouse.compact(stock_table)
    assert rows(warehouse.read(stock_table)) == [(1, 5), (2, 7)]
    assert len(warehouse.superseded(stock_table)) == 2


def test_dimension_is_compacted_automatically(spark, warehouse, monkeypatch):
    monkeypatch.setattr("wicketworks.sources.warehouse.MAX_PARTS", 2)
    dim_table = Table("test", "members", bigint_columns("id"), natural_key=("id",))
    for label in ("0", "1", "2", "2"):
        warehouse.increment(label).write(
            dim_table, spark.range(int(label), int(label) + 1)
        )
    assert ids(warehouse, dim_table) == [0, 1, 2]
    assert [part.kind for part in warehouse.parts(dim_table)] == [
        "added",
        "added",
        "compacted",
        "added",
    ]


def test_appended_parts_are_compacted_only_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr("wicketworks.sources.warehouse.MAX_PARTS", 2)
    for number in range(5):
        warehouse.increment().write(NUMBERS, spark.range(number, number + 1))
    assert ids(warehouse) == [0, 1, 2, 3, 4]
    active_parts = [
        part
        for part in warehouse.parts(NUMBERS)
        if part.path not in warehouse.superseded(NUMBERS)
    ]
    assert [warehouse.read_parts(NUMBERS, [part]).count() for part in active_parts] == [
        2,
        2,
        1,
    ]


def test_patch_overwrites_or_clears_only_target_range_partitions(spark, warehouse):
    table = replace(NUMBERS, ranged_by="id")
    range_1_id = MATCHES_PER_RANGE
    range_2_id = 2 * MATCHES_PER_RANGE

    def create_ids_df(*values: int):
        return spark.sql("SELECT explode(?) AS id", [list(values)])

    warehouse.increment().write(table, create_ids_df(1, 2, range_1_id, range_2_id))
    warehouse.patch(create_ids_df(1, range_1_id)).write(table, create_ids_df(3))
    warehouse.increment().write(table, create_ids_df(4))
    assert ids(warehouse, table) == [3, 4, range_2_id]
    assert [path.rpartition("/")[2] for path in warehouse.superseded(table)] == [
        "match_range=0",
        "match_range=1",
    ]
    assert rows(warehouse.increment().before(table, near=create_ids_df(9)), "id") == [
        (3,),
        (4,),
    ]
    with pytest.raises(ValueError, match="outside the ranges"):
        warehouse.patch(create_ids_df(1)).write(table, create_ids_df(range_2_id))


def test_documents_are_stored_in_small_row_groups(spark, warehouse, tmp_path):
    documents_table = Table(
        "test", "documents", bigint_columns("id"), holds_documents=True
    )
    warehouse.rebuild().write(documents_table, spark.range(0, 600, 1, 1))
    (parquet_path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(parquet_path).num_row_groups == 3


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert Path(session.new_scratch_dir(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(cluster_session)


def test_warehouse_init_sets_only_required_spark_config(spark, tmp_path):
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        conf_before = spark.conf.getAll
        Warehouse(spark, str(tmp_path))
        assert spark.conf.getAll == conf_before | {
            "spark.sql.variant.allowDuplicateKeys": "true"
        }
