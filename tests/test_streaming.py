"""Streaming results must match a single batch build, regardless of micro-batch boundaries, failures and restarts."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest

from tests.samples import START, append_file, document, land, create_raw_df
from tests.support import (
    assert_results_equal,
    counts,
    failing_at,
    list_published_parts,
    rows,
    rows_read,
    run_sql,
)
from wicketworks import schema
from wicketworks.audits.constraints import count_constraint_violations
from wicketworks.layers import views
from wicketworks.plans import build, ingest, ledger
from wicketworks.sources.extract import EXPORT_NAMES, Extract
from wicketworks.sources.landing import LandingZone, filter_match_files
from wicketworks.sources.warehouse import Warehouse
from wicketworks.streaming import monitors, refresh, sql, totals
from wicketworks.streaming.runner import await_queries

DATA_TABLES = [
    table
    for table in schema.WAREHOUSE_TABLES
    if table is not schema.CONSTRAINT_VIOLATIONS
]


def land_first_batch(root) -> None:
    land(root, "1.json", document(1), minute=1.23456789)
    # Synthetic empty file.
    land(root, "empty.json", "", minute=2)


def land_second_batch(root) -> None:
    """Land a new team, format, venue and earlier date, a re-sent match, and a file that arrives years late."""
    new_match = document(
        2, ("Adders", "Wrens"), match_type="ODI", dates=["2024-02-20"], city=None
    )
    land(
        root,
        "bulk/2.json",
        [new_match, document(1, played=[], revision=2), document(None)],
        minute=3,
    )
    land(root, "late.json", document(3, outcome={"result": "tie"}), minute=-2_000_000)
    land(root, "_hidden.json", document(4), minute=4)


def snapshot_warehouse(warehouse) -> tuple:
    deliveries_df = views.deliveries(
        warehouse.read(schema.DELIVERY_FACT), warehouse.read
    )
    return (
        counts(warehouse, DATA_TABLES),
        rows(views.scoreboard(warehouse.read)),
        rows(deliveries_df),
    )


@pytest.fixture(scope="module")
def built_at_once(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    land_first_batch(root)
    land_second_batch(root)
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(LandingZone(spark, str(root)), warehouse)
    return snapshot_warehouse(warehouse)


def test_refresh_matches_batch_build_after_repeated_failures(
    landing, landing_root, warehouse, built_at_once
):
    def run_refresh() -> None:
        await_queries(refresh.refresh_warehouse(landing, warehouse))

    land_first_batch(landing_root)
    run_refresh()
    initial_members = {
        table: rows(warehouse.read(table)) for table in schema.DIMENSIONS
    }

    land_second_batch(landing_root)
    for table in (
        schema.MATCH_RAW,
        schema.DELIVERY_CLEAN,
        schema.PLAYER_DIM,
        schema.DELIVERY_FACT,
    ):
        with failing_at(table):
            run_refresh()
    run_refresh()

    assert snapshot_warehouse(warehouse) == built_at_once
    assert all(
        set(members) <= set(rows(warehouse.read(table)))
        for table, members in initial_members.items()
    )
    assert count_constraint_violations(warehouse.read, DATA_TABLES).isEmpty()

    parts_before = list_published_parts(warehouse)
    run_refresh()
    assert list_published_parts(warehouse) == parts_before


def test_batch_and_streaming_loads_skip_already_loaded_files(
    landing, landing_root, warehouse, built_at_once
):
    land_first_batch(landing_root)
    build.build_warehouse(landing, warehouse)
    land_second_batch(landing_root)
    await_queries(refresh.refresh_warehouse(landing, warehouse))
    parts_before = list_published_parts(warehouse)
    build.load_warehouse_incrementally(landing, warehouse)
    assert list_published_parts(warehouse) == parts_before
    assert snapshot_warehouse(warehouse) == built_at_once

    land(landing_root, "empty.json", document(5), minute=9)
    with failing_at(schema.MATCH_FACT):
        build.load_warehouse_incrementally(landing, warehouse)
    build.load_warehouse_incrementally(landing, warehouse)
    assert rows(warehouse.read(schema.MATCH_FACT), "match_id")[-1] == (5,)


def test_micro_batches_keep_files_with_equal_timestamps_together(
    landing, landing_root, warehouse
):
    for match_number, minute in enumerate([1, 1, 1, 2]):
        land(landing_root, f"{match_number}.json", document(match_number), minute)
    query = refresh.ingest_raw(
        landing, warehouse, every="1 second", max_files_per_batch=1
    )
    try:
        while not query.lastProgress:
            assert not query.awaitTermination(0.2)
        land(landing_root, "_later.json", document(9), minute=3)
        start_batch_id = query.lastProgress.batchId
        while query.lastProgress.batchId < start_batch_id + 2:
            assert not query.awaitTermination(0.2)
    finally:
        query.stop()
    raw_table = schema.MATCH_RAW
    assert [
        warehouse.read_parts(raw_table, [part]).count()
        for part in warehouse.parts(raw_table)
    ] == [3, 1, 1]


@pytest.mark.parametrize("max_files", [None, 1])
def test_hidden_file_loads_in_timestamp_order(
    landing, landing_root, warehouse, max_files
):
    for minute, (file_name, match_number) in enumerate(
        {"a.json": 1, "b.json": 2, "_c.json": 2}.items()
    ):
        land(landing_root, file_name, document(match_number), minute)
    await_queries(
        refresh.refresh_warehouse(landing, warehouse, max_files_per_batch=max_files)
    )
    source_files = rows(warehouse.read(schema.MATCH_CLEAN), "stg_file_name")
    assert source_files == [("cricket/json/a.json",), ("cricket/json/b.json",)]


def test_upload_loads_once_after_rename(landing, landing_root, warehouse):
    land(landing_root, "1.json._COPYING_", document(1))
    await_queries(refresh.ingest_raw(landing, warehouse))
    assert list_published_parts(warehouse) == []
    (landing_root / "cricket/json/1.json._COPYING_").rename(
        landing_root / "cricket/json/1.json"
    )
    await_queries(refresh.ingest_raw(landing, warehouse))
    assert rows(warehouse.read(schema.MATCH_RAW), "stg_file_name") == [
        ("cricket/json/1.json",)
    ]


def test_interrupted_load_resumes_after_source_file_is_deleted(
    landing, landing_root, warehouse
):
    land_first_batch(landing_root)
    with failing_at(schema.REJECTED_DOCUMENTS):
        ledger.load_new_files(landing, warehouse, ingest.load_raw)
    (landing_root / "cricket/json/empty.json").unlink()
    ledger.load_new_files(landing, warehouse, ingest.load_raw)
    assert warehouse.read(schema.MATCH_RAW).count() == 1


def test_incremental_load_avoids_full_history_scan(
    spark, landing, landing_root, warehouse
):
    old_documents = [document(match_number) for match_number in range(5000)]
    land(landing_root, "old.json", old_documents, minute=-10_000)
    build.build_warehouse(landing, warehouse)
    land(landing_root, "new.json", document(100_000))
    with rows_read(spark) as get_scanned_row_count:
        build.load_warehouse_incrementally(landing, warehouse)
    assert 0 < get_scanned_row_count() < 500
    assert warehouse.read(schema.MATCH_FACT).count() == len(old_documents) + 1


def test_empty_file_is_quarantined_then_loaded_after_rewrite(
    landing, landing_root, warehouse
):
    land(landing_root, "1.json", "", minute=1)
    await_queries(refresh.ingest_raw(landing, warehouse))
    land(landing_root, "1.json", document(1), minute=2)
    land(landing_root, "2.json", document(2), minute=3)
    await_queries(refresh.ingest_raw(landing, warehouse))
    assert list(
        counts(warehouse, [schema.MATCH_RAW, schema.REJECTED_DOCUMENTS]).values()
    ) == [2, 1]


def test_raw_table_consumers_track_offsets_independently(spark, warehouse):
    def run_consumer(table) -> list:
        await_queries(
            refresh.start_clean_table_stream(
                warehouse.stream(schema.MATCH_RAW), warehouse, table
            )
        )
        return [
            match_number
            for (match_number,) in rows(warehouse.read(table), "match_type_number")
        ]

    assert run_consumer(schema.MATCH_CLEAN) == []
    warehouse.increment().write(schema.MATCH_RAW, create_raw_df(spark, document(1)))
    assert run_consumer(schema.MATCH_CLEAN) == [1]
    warehouse.increment().write(schema.MATCH_RAW, create_raw_df(spark, document(2)))
    warehouse.compact(schema.MATCH_RAW)
    assert run_consumer(schema.MATCH_CLEAN) == [1, 2]
    with failing_at(schema.DELIVERY_CLEAN):
        run_consumer(schema.DELIVERY_CLEAN)
    assert run_consumer(schema.DELIVERY_CLEAN) == [1, 1, 2, 2]

    parts_before = list_published_parts(warehouse)
    assert run_consumer(schema.MATCH_CLEAN) == [1, 2]
    assert list_published_parts(warehouse) == parts_before


def test_arrival_monitor_streams_from_landing_zone(landing, landing_root, warehouse):
    # The second file is intentionally truncated.
    for minute, text in ((0, "{}"), (4, '{"é'), (5, "[]")):
        land(landing_root, f"a b/{minute}.json", text, minute)
    await_queries(
        monitors.arrival_windows(filter_match_files(landing.arrivals()), warehouse)
    )
    assert rows(warehouse.read(monitors.ARRIVAL_WINDOWS)) == [
        (START, 2, 6, 4, 1),
        (START.replace(minute=5), 1, 2, 2, 0),
    ]


def make_job_starter(job: totals.RunningTotals):
    return lambda source, warehouse: job.start(source.stream(job.source), warehouse)


MAINTAINED_TABLES = [
    (
        totals.BATTING_TOTALS.table,
        make_job_starter(totals.BATTING_TOTALS),
        sql.STREAM_BATTING_TOTALS,
    ),
    (
        totals.TEAM_STANDINGS.table,
        make_job_starter(totals.TEAM_STANDINGS),
        sql.STREAM_TEAM_STANDINGS,
    ),
    (
        monitors.LOAD_STATUS,
        lambda source, warehouse: monitors.load_status(source.stream, warehouse),
        sql.STREAM_LOAD_COMPLETENESS,
    ),
    (
        monitors.ARRIVAL_WINDOWS,
        lambda source, warehouse: monitors.arrival_windows(
            filter_match_files(source.stream(schema.LANDED_FILES)), warehouse
        ),
        sql.STREAM_ARRIVAL_WINDOWS,
    ),
]


@pytest.mark.parametrize(
    ("table", "start", "expected"),
    MAINTAINED_TABLES,
    ids=[case[0].name for case in MAINTAINED_TABLES],
)
def test_stream_handles_out_of_order_data_and_restart(
    spark, messy_extract, warehouse, tmp_path, table, start, expected
):
    source = Extract(spark, str(tmp_path / "source"))
    num_batches = 3
    for batch_index in range(num_batches):
        for source_table in (schema.LANDED_FILES, *schema.CLEAN_TABLES):
            file_name = f"{EXPORT_NAMES[source_table]}.parquet"
            records = pq.read_table(messy_extract / file_name).to_pylist()
            Random(0).shuffle(records)
            append_file(
                tmp_path / "source" / file_name,
                source_table,
                records[batch_index::num_batches],
            )
        if batch_index == 1:
            with failing_at(table):
                await_queries(start(source, warehouse))
        await_queries(start(source, warehouse))
    assert_results_equal(warehouse.read(table), run_sql(expected, messy_extract))
