"""Incremental loads from the landing zone and the raw table, reusing the batch transformations.

Spark's file source is not used for the landing zone: it lists in a single process, tracks every file name, and skips
empty, hidden and overwritten files. Instead, executors list it once per trigger and the ledger identifies new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wicketworks import schema
from wicketworks.plans import build, ingest, ledger
from wicketworks.schema import Table
from wicketworks.sources.landing import LandingZone
from wicketworks.sources.warehouse import Warehouse
from wicketworks.streaming import runner


def refresh_warehouse(
    landing: LandingZone,
    warehouse: Warehouse,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load each new file into the raw, clean, dimension and fact tables exactly once."""
    return _poll_landing_zone(
        build.load_files, landing, warehouse, every, max_files_per_batch
    )


def ingest_raw(
    landing: LandingZone,
    warehouse: Warehouse,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load each new file into the raw table or its quarantine table exactly once."""
    return _poll_landing_zone(
        ingest.load_raw, landing, warehouse, every, max_files_per_batch
    )


def start_clean_table_stream(
    raw_stream: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append to a clean table from a stream of raw documents, such as `warehouse.stream(MATCH_RAW)`."""
    return runner.start(
        table.name,
        raw_stream,
        warehouse,
        partial(ingest.load_clean, tables=[table]),
        every,
    )


def get_receipts_table(consumer: str) -> Table:
    """Return the audit table where `record_receipts` stores the lineage of the documents a consumer received."""
    return Table("audit", f"{consumer}_receipts", schema.LINEAGE_COLUMNS)


def record_receipts(
    raw_stream: DataFrame, warehouse: Warehouse, consumer: str, every: str | None = None
) -> StreamingQuery:
    """Read a stream of raw documents from the consumer's own checkpoint and record the lineage of each."""
    table = get_receipts_table(consumer)
    lineage = raw_stream.select(*schema.LINEAGE_COLUMNS)
    return runner.start(
        table.name, lineage, warehouse, lambda load, df: load.write(table, df), every
    )


def _poll_landing_zone(
    load_files: ledger.LoadFiles,
    landing: LandingZone,
    warehouse: Warehouse,
    every: str | None,
    max_files: int | None,
) -> StreamingQuery:
    return runner.poll(
        landing.spark,
        partial(ledger.load_new_files, landing, warehouse, load_files, max_files),
        every,
    )
