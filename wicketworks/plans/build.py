"""Jobs that load an entire layer, or the whole warehouse, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.functions.expressions import columns
from wicketworks.functions.json_text import TEXT
from wicketworks.functions.measures import only_if
from wicketworks.layers.clean import RESULT_DECLARED
from wicketworks.layers.documents import officials, with_info
from wicketworks.layers.history import History
from wicketworks.operators.lookups import prefilter_by_keys, allow_skew_join
from wicketworks.operators.sieve import KeyFilter
from wicketworks.options import ReadOptions
from wicketworks.plans import ingest, ledger, star, violations
from wicketworks.schema import LOAD_KEY, MATCH_NUMBER
from wicketworks.session import materialize
from wicketworks.sources.landing import LandingZone
from wicketworks.sources.warehouse import Load, ReadTable, Warehouse


def load_files(load: Load, files: DataFrame) -> None:
    """Load files into the raw, clean, dimension and fact tables. Each step reads the previous step's output."""
    ingest.load_raw(load, files)
    if not load.has_written(schema.MATCH_RAW):
        return
    documents = ingest.filter_new_matches(
        load, ReadOptions.of(files).attach(load.written(schema.MATCH_RAW))
    )
    ingest.load_clean(load, documents)
    if load.has_written(schema.MATCH_CLEAN):
        star.load_star(load, _read_clean_history(load.written), officials(documents))


def _read_clean_history(read_table: ReadTable) -> History:
    """Read clean tables built from documents, replacing the "no winner" placeholder with null.

    The check uses the match result because a real team may be named NA.
    """
    winner = columns(winner=only_if(f"match_result = '{RESULT_DECLARED}'", "winner"))
    return History(
        lambda table: (
            read_table(table).withColumns(winner)
            if table is schema.MATCH_CLEAN
            else read_table(table)
        )
    )


def build_warehouse(landing: LandingZone, warehouse: Warehouse) -> None:
    """Rebuild every table from the landed files, and record the constraint violations."""
    if warehouse.parts(schema.PROCESSED_DOCUMENTS):
        # A rebuild restores the first version of each match, so mark all revisions as unprocessed.
        warehouse.rebuild().write(
            schema.PROCESSED_DOCUMENTS,
            warehouse.read(schema.PROCESSED_DOCUMENTS).limit(0),
        )
    ledger.load_all_files(landing, warehouse, load_files)


def load_warehouse_incrementally(
    landing: LandingZone, warehouse: Warehouse, max_files_per_load: int | None = None
) -> None:
    """Resume the last load if it was interrupted, then load new files, identified by name and modification time."""
    ledger.load_new_files(landing, warehouse, load_files, max_files_per_load)


def apply_revisions(
    warehouse: Warehouse, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Replace each match re-sent since the last run with its latest revision, preserving all ids.

    A document with the same match number but a different format is not a revision. Only the affected match ranges are
    read and rewritten in the clean and fact tables. Returns each `match_id` in those ranges with its `change`.
    """
    violations.backfill_violations(warehouse)
    resent = warehouse.read(schema.SKIPPED_DOCUMENTS).filter("reason = 'resent'")
    resent = materialize(
        resent.join(
            warehouse.read(schema.PROCESSED_DOCUMENTS), list(LOAD_KEY), "left_anti"
        )
    )
    patch = warehouse.patch(resent.select(MATCH_NUMBER))
    increment = warehouse.increment()
    existing = History(patch.replaced)
    if not patch.ranges:
        return existing.headers.selectExpr(
            f"{MATCH_NUMBER} AS match_id", "'kept' AS change"
        )

    affected_matches = materialize(
        existing.matches.join(
            resent.select(MATCH_NUMBER).distinct(), MATCH_NUMBER, "left_semi"
        )
    )
    load_keys = resent.select(*LOAD_KEY).union(affected_matches.select(*LOAD_KEY))
    raw = prefilter_by_keys(
        warehouse.read(schema.MATCH_RAW), load_keys, "stg_file_name"
    )
    versions = options.attach(materialize(KeyFilter(load_keys).inside(raw)))
    match_types = allow_skew_join(affected_matches.select(MATCH_NUMBER, "match_type"))
    collisions = with_info(versions, match_type=TEXT).join(match_types, MATCH_NUMBER)
    collisions = collisions.filter(
        "info.match_type IS DISTINCT FROM match_type"
    ).select(*LOAD_KEY)
    documents = KeyFilter(materialize(collisions)).outside(versions)

    changes = ingest.merge_revisions(patch, existing, documents)
    star.load_star(
        increment, _read_clean_history(patch.written), officials(documents), patch
    )
    increment.write(schema.PROCESSED_DOCUMENTS, resent)
    return changes


def build_clean_layer(documents: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the clean tables from all given documents, including re-sent ones, and record constraint violations."""
    ingest.load_clean(warehouse.rebuild(), documents)
    violations.record_violations(warehouse, schema.CLEAN_TABLES)


def build_star_schema(history: History, warehouse: Warehouse) -> None:
    """Rebuild the dimension and fact tables, and record the constraint violations."""
    star.load_star(warehouse.rebuild(), history)
