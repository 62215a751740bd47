"""Streaming jobs that maintain monitoring tables for incoming data.

There is no watermark, because late data must always be counted. Each micro-batch writes only the groups it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wicketworks import schema
from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.functions.json_text import is_json
from wicketworks.functions.measures import count, sums
from wicketworks.layers.history import filter_by_loads
from wicketworks.operators.lookups import prefilter_by_keys
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.schema import (
    DOCUMENT_KEY,
    LINEAGE_COLUMNS,
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    Table,
    bigint_columns,
)
from wicketworks.session import materialize
from wicketworks.sources.warehouse import Load, Warehouse
from wicketworks.streaming import runner

# Maps each per-load row count column to the clean table it counts.
_TABLES_BY_COUNT_COLUMN = dict(
    zip(("headers", "roster_rows", "delivery_rows"), schema.CLEAN_TABLES)
)

ARRIVAL_WINDOWS = Table(
    "audit",
    "arrival_windows",
    {
        "window_start": "timestamp_ntz",
        **bigint_columns("files", "total_bytes", "largest_bytes", "invalid_files"),
    },
    upsert_key=("window_start",),
)
LOAD_STATUS = Table(
    "audit",
    "load_status",
    {
        MATCH_NUMBER: "bigint",
        **{name: LINEAGE_COLUMNS[name] for name in DOCUMENT_KEY},
        **bigint_columns(*_TABLES_BY_COUNT_COLUMN),
        "is_complete": "boolean",
    },
    upsert_key=MATCH_LOAD_KEY,
    ranged_by=MATCH_NUMBER,
)


def arrival_windows(
    files: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert file counts, sizes and invalid JSON counts per refresh interval into `ARRIVAL_WINDOWS`."""
    file_metrics = files.select(
        "modified_ts",
        *aliased_columns(
            size="bigint(octet_length(file_text))", is_json=is_json("file_text")
        ),
    )
    window_metrics = (
        file_metrics.groupBy(
            *aliased_columns(period=f"window(modified_ts, '{runner.REFRESH_INTERVAL}')")
        )
        .agg(
            *aliased_columns(
                files="count(*)",
                total_bytes="sum(size)",
                largest_bytes="max(size)",
                invalid_files=count("NOT is_json"),
            )
        )
        .withColumns(columns(window_start="period.start"))
    )
    table = ARRIVAL_WINDOWS
    return runner.start(
        table.name,
        window_metrics,
        warehouse,
        lambda load, df: load.write(table, df),
        trigger_interval,
        "update",
    )


def load_status(
    read_stream: Callable[[Table], DataFrame],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LOAD_STATUS`, which tracks whether each document has been loaded into all three clean tables.

    The streams are unioned rather than joined, and each micro-batch adds its counts to the stored counts for the
    same documents, so the query is stateless.
    """
    arrivals = union_all(
        with_labels(read_stream(table).select(*MATCH_LOAD_KEY), kind=name)
        for name, table in _TABLES_BY_COUNT_COLUMN.items()
    )
    return runner.start(
        LOAD_STATUS.name,
        arrivals.filter(f"{MATCH_NUMBER} IS NOT NULL"),
        warehouse,
        _update_load_status,
        trigger_interval,
    )


def _update_load_status(load: Load, arrivals: DataFrame) -> None:
    counts = arrivals.groupBy(*MATCH_LOAD_KEY).agg(
        *aliased_columns(
            **{name: count(f"kind = '{name}'") for name in _TABLES_BY_COUNT_COLUMN}
        )
    )
    if not load.starts_empty(LOAD_STATUS):
        counts = materialize(counts)
        candidates = prefilter_by_keys(
            load.before(LOAD_STATUS, near=counts.select(MATCH_NUMBER)),
            counts,
            MATCH_NUMBER,
        )
        existing_counts = filter_by_loads(candidates, counts).select(*counts.columns)
        counts = (
            counts.union(existing_counts)
            .groupBy(*MATCH_LOAD_KEY)
            .agg(*aliased_columns(**sums(_TABLES_BY_COUNT_COLUMN)))
        )
    load.write(
        LOAD_STATUS,
        counts.withColumns(
            columns(is_complete=f"least({', '.join(_TABLES_BY_COUNT_COLUMN)}) > 0")
        ),
    )
