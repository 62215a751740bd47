"""Maintain the stored constraint violation report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wicketworks.audits.constraints import count_constraint_violations
from wicketworks.functions.expressions import columns, aliased_columns
from wicketworks.layers.facts import get_loaded_match_ids
from wicketworks.operators.sets import union_all
from wicketworks.schema import (
    CONSTRAINT_VIOLATIONS,
    DELIVERY_FACT,
    MATCH_FACT,
    STAR_TABLES,
    Table,
)
from wicketworks.sources.warehouse import Load, Warehouse


def record_violations(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Overwrite the report with violation counts for all current rows of `tables`."""
    backfill_violations(warehouse)
    warehouse.rebuild().write(
        CONSTRAINT_VIOLATIONS, count_constraint_violations(warehouse.read, tables)
    )


def update_violations(load: Load, ledger: DataFrame | None = None) -> None:
    """Add violation counts for the star schema rows a load wrote, and subtract those for the rows it replaced.

    Only keys are read from other rows. Matches that `ledger` lists for the match fact are treated as already loaded.
    """
    written_tables = [table for table in STAR_TABLES if load.has_written(table)]
    if not written_tables or load.has_written(CONSTRAINT_VIOLATIONS):
        return
    existing_dfs = {
        table: load.before(table)
        for table in STAR_TABLES
        if table.primary_key and not load.starts_empty(table)
    }
    if MATCH_FACT in existing_dfs:
        referenced_ids = union_all(
            load.written(fact).select("match_id")
            for fact in (MATCH_FACT, DELIVERY_FACT)
        )
        existing_dfs[MATCH_FACT] = load.before(MATCH_FACT, near=referenced_ids)
    if ledger is not None:
        existing_ids = existing_dfs.get(MATCH_FACT, load.before(MATCH_FACT)).select(
            "match_id"
        )
        existing_dfs[MATCH_FACT] = existing_ids.union(
            get_loaded_match_ids(MATCH_FACT, ledger).subtract(existing_ids)
        )

    violation_dfs = [
        load.before(CONSTRAINT_VIOLATIONS),
        count_constraint_violations(load.written, written_tables, existing_dfs),
    ]
    if load.ranges:
        replaced_violations = count_constraint_violations(
            load.replaced, written_tables, existing_dfs
        )
        violation_dfs.append(
            replaced_violations.withColumns(columns(violations="-violations"))
        )
    by_constraint = union_all(violation_dfs).groupBy(
        "table_name", "constraint_kind", "column_name"
    )
    report = by_constraint.agg(*aliased_columns(violations="sum(violations)")).filter(
        "violations > 0"
    )
    load.replacing().write(CONSTRAINT_VIOLATIONS, report)


def backfill_violations(warehouse: Warehouse, ledger: DataFrame | None = None) -> None:
    """Record violations for incremental or patch loads that were interrupted before updating the report."""
    for load in dict.fromkeys(map(warehouse.last_load, STAR_TABLES)):
        if load and (load.adds or load.ranges):
            update_violations(load, ledger)
