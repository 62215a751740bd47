"""Load the raw and clean layers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wicketworks import schema
from wicketworks.functions.expressions import (
    columns,
    first_matching_label,
    aliased_columns,
)
from wicketworks.functions.measures import or_zero, total
from wicketworks.layers import clean, raw, revisions
from wicketworks.layers.documents import with_info
from wicketworks.layers.history import History
from wicketworks.operators.constraints import any_null
from wicketworks.operators.lookups import broadcast_if_small
from wicketworks.operators.portions import estimate_task_count
from wicketworks.operators.sieve import KeyFilter
from wicketworks.schema import (
    LOAD_KEY,
    MATCH_CLEAN,
    MATCH_LOAD_KEY,
    MATCH_NUMBER,
    Table,
)
from wicketworks.session import run_concurrently, materialize
from wicketworks.sources.warehouse import Load

# Destination tables for rows with a null in a required column.
QUARANTINE_TABLES = {
    schema.PLAYER_CLEAN: schema.REJECTED_PLAYERS,
    schema.DELIVERY_CLEAN: schema.REJECTED_DELIVERIES,
}
# Sorting the delivery rows takes about three times as much memory as their innings JSON.
INNINGS_BYTES_PER_TASK = 64 * 1024 * 1024


def load_raw(load: Load, files: DataFrame) -> None:
    """Parse files once, writing valid documents to the raw table and quarantining the rest."""
    parsed = raw.split_documents(files)
    load.write_split(
        schema.MATCH_RAW, parsed, "reason IS NOT NULL", schema.REJECTED_DOCUMENTS
    )


def filter_new_matches(load: Load, documents: DataFrame) -> DataFrame:
    """Record documents with a duplicate or missing match number as skipped, and return the rest."""
    if not load.has_written(schema.SKIPPED_DOCUMENTS):
        index = revisions.build_lineage_index(documents)
        existing = (
            None
            if load.starts_empty(MATCH_CLEAN)
            else load.before(MATCH_CLEAN, near=index.select(MATCH_NUMBER))
        )
        load.write(
            schema.SKIPPED_DOCUMENTS, revisions.find_documents_to_skip(index, existing)
        )
    return KeyFilter(load.written(schema.SKIPPED_DOCUMENTS).select(*LOAD_KEY)).outside(
        documents
    )


def load_clean(
    load: Load, documents: DataFrame, tables: Sequence[Table] = schema.CLEAN_TABLES
) -> None:
    """Flatten documents into the clean tables."""
    run_concurrently(
        load.spark,
        *(partial(_flatten_and_write, load, table, documents) for table in tables),
    )


def route_documents(load: Load, documents: DataFrame) -> None:
    """Write each match's first document to `FIRST_DOCUMENTS` and the rest, with a status, to `DUPLICATE_DOCUMENTS`."""
    duplicate_index = materialize(
        revisions.classify_documents(documents).filter("status <> 'first'")
    )
    key_filter = KeyFilter(duplicate_index.select(*LOAD_KEY))
    originals = with_info(
        key_filter.outside(documents).withColumns(columns(info_text="info"))
    )
    originals = originals.withColumns(
        columns(info="info_text", status="'first'", first_file_name="stg_file_name")
    )
    duplicates = key_filter.candidates(documents).join(
        broadcast_if_small(duplicate_index), list(LOAD_KEY)
    )
    run_concurrently(
        load.spark,
        partial(load.write, schema.FIRST_DOCUMENTS, originals),
        partial(load.write, schema.DUPLICATE_DOCUMENTS, duplicates),
    )


def merge_revisions(
    load: Load,
    existing: History,
    documents: DataFrame,
    tables: Sequence[Table] = schema.CLEAN_TABLES,
) -> DataFrame:
    """Upsert the latest incoming revision of each match by rewriting the clean tables.

    `load` must be a rebuild, or a patch of the documents' ranges with `existing` as the rows it replaces. Quarantined
    rows of other matches are preserved. Returns each `match_id` with its `change`: inserted, updated or kept.
    """
    if load.adds:
        raise ValueError(
            "a merge rewrites its tables, so it needs a rebuild or a patch"
        )
    latest = materialize(revisions.get_latest_revisions(documents))
    incoming = _filter_to_loads(documents, latest)
    incoming_keys = latest.selectExpr(MATCH_NUMBER, "true AS is_incoming")
    unchanged = materialize(
        existing.matches.join(incoming_keys, MATCH_NUMBER, "left_anti")
    )

    def upsert_table(table: Table) -> None:
        retained = (
            unchanged
            if table is MATCH_CLEAN
            else _filter_to_loads(existing.read(table), unchanged, MATCH_LOAD_KEY)
        )
        if table in QUARANTINE_TABLES:
            retained = retained.unionByName(
                load.replaced(QUARANTINE_TABLES[table]).join(
                    incoming_keys, MATCH_NUMBER, "left_anti"
                )
            )
        _write_clean(load, table, retained.unionByName(_flatten(table, incoming)))

    run_concurrently(load.spark, *(partial(upsert_table, table) for table in tables))
    all_matches = existing.matches.selectExpr(MATCH_NUMBER, "true AS was_stored").join(
        incoming_keys, MATCH_NUMBER, "full"
    )
    change = first_matching_label(
        {"kept": "is_incoming IS NULL", "updated": "was_stored"}, otherwise="'inserted'"
    )
    return all_matches.select(*aliased_columns(match_id=MATCH_NUMBER, change=change))


def _filter_to_loads(
    df: DataFrame, included_loads: DataFrame, key: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """Keep rows from `included_loads`. Most loads match, so anti-join the rest to avoid shuffling retained rows."""
    excluded_keys = materialize(
        df.select(*key).distinct().join(included_loads, list(key), "left_anti")
    )
    return KeyFilter(excluded_keys).outside(df)


def _flatten_and_write(load: Load, table: Table, documents: DataFrame) -> None:
    _write_clean(load, table, _flatten(table, documents))


def _flatten(table: Table, documents: DataFrame) -> DataFrame:
    return clean.FLATTENERS[table](
        _repartition_by_innings_size(documents)
        if table is schema.DELIVERY_CLEAN
        else documents
    )


def _repartition_by_innings_size(documents: DataFrame) -> DataFrame:
    """Range-partition the documents by match if any partition holds too much innings JSON.

    Each task sorts all its rows by output partition before writing, and a file split expands to hundreds of times
    its size when flattened into delivery rows.
    """
    sizes = documents.groupBy(spark_partition_id()).agg(
        *aliased_columns(size=total("octet_length(innings)"))
    )
    max_bytes, total_bytes = sizes.selectExpr(
        or_zero("max(size)"), total("size")
    ).collect()[0]
    if max_bytes <= INNINGS_BYTES_PER_TASK:
        return documents
    num_partitions = estimate_task_count(
        documents.sparkSession, total_bytes, INNINGS_BYTES_PER_TASK
    )
    keyed_df = with_info(documents.withColumns(columns(info_text="info"))).withColumns(
        columns(info="info_text")
    )
    return keyed_df.repartitionByRange(num_partitions, *MATCH_LOAD_KEY).select(
        *documents.columns
    )


def _write_clean(load: Load, table: Table, df: DataFrame) -> None:
    if table.required:
        load.write_split(table, df, any_null(table.required), QUARANTINE_TABLES[table])
    else:
        load.write(table, df)
