"""Validation of the constraints declared in `wicketworks.schema`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wicketworks import schema
from wicketworks.functions.expressions import (
    array,
    columns,
    literal,
    aliased_columns,
    over,
)
from wicketworks.functions.measures import count, only_if, or_zero, total
from wicketworks.layers import clean, legacy
from wicketworks.layers.facts import get_loaded_match_ids
from wicketworks.operators import constraints
from wicketworks.operators.sets import with_labels, union_all
from wicketworks.schema import MATCH_LOAD_KEY, MATCH_NUMBER, Table
from wicketworks.sources.warehouse import ReadTable

# Header columns that populate the match fact's required key and string columns.
MATCH_FACT_REQUIRED_COLUMNS = (
    MATCH_NUMBER,
    "event_date",
    "first_team",
    "second_team",
    "match_type",
    "venue",
    "toss_winner",
    "toss_decision",
)


class _ConstraintCheck(NamedTuple):
    """A constraint whose `value` expression yields, per row, a key of the `owner` table or a violation marker."""

    table_name: str
    constraint_kind: str
    column_name: str
    owner: str
    value: str


def count_constraint_violations(
    read_table: ReadTable,
    tables: Sequence[Table],
    existing_dfs: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Count the rows that violate each declared constraint of `tables`, omitting constraints with no violations.

    Every table is scanned once, and all constraints share the same shuffles: primary and foreign keys are
    partitioned together by owning table and key value. Not-null and width violation markers have no owner,
    so they never match a primary key and are always counted.

    If the rows are appended to `existing_dfs`, the result is the increase in each count. Foreign keys that
    reference a table in neither `tables` nor `existing_dfs` aren't checked.
    """
    existing_dfs = existing_dfs or {}
    available_tables = list(dict.fromkeys([*tables, *existing_dfs]))
    checks, value_dfs = [], []
    for table in available_tables:
        table_checks = list(_build_checks(table, available_tables))
        if table in tables:
            explode_expr = f"posexplode_outer({array(check.value for check in table_checks)}) AS (place, value)"
            new_row_columns = aliased_columns(
                check_no=f"place + {len(checks)}", value="value", is_new="true"
            )
            value_dfs.append(
                read_table(table).selectExpr(explode_expr).select(*new_row_columns)
            )
        if table in existing_dfs:
            existing_row_columns = aliased_columns(
                check_no=str(len(checks)), value=table.primary_key, is_new="false"
            )
            value_dfs.append(existing_dfs[table].select(*existing_row_columns))
        checks += table_checks
    label_exprs = {
        name: f"{array(literal(getattr(check, name)) for check in checks)}[check_no]"
        for name in _ConstraintCheck._fields[:-1]
    }
    key_exists = f"max(constraint_kind = 'primary_key') {over(['owner', 'value'])}"
    new_duplicates = (
        "IF(added + earlier > 1, added + earlier, 0) - IF(earlier > 1, earlier, 0)"
    )
    return (
        union_all(value_dfs)
        .filter("value IS NOT NULL")
        .groupBy("check_no", "value")
        .agg(*aliased_columns(added=count("is_new"), earlier=count("NOT is_new")))
        .withColumns(columns(**label_exprs))
        .withColumns(
            columns(
                violations=f"IF(constraint_kind = 'primary_key', {new_duplicates}, IF({key_exists}, 0, added))"
            )
        )
        .filter("violations > 0")
        .groupBy("table_name", "constraint_kind", "column_name")
        .agg(*aliased_columns(violations="sum(violations)"))
    )


def _build_checks(
    table: Table, available_tables: Sequence[Table]
) -> Iterator[_ConstraintCheck]:
    """Yield the constraint checks for `table`, starting with the primary key."""
    required_columns = table.required
    if table.primary_key:
        required_columns = (table.primary_key, *required_columns)
        yield _ConstraintCheck(
            table.name, "primary_key", table.primary_key, table.name, table.primary_key
        )
    for column in required_columns:
        yield _ConstraintCheck(
            table.name, "not_null", column, "", only_if(f"{column} IS NULL", "0L")
        )
    for fk in table.foreign_keys:
        if fk.parent in available_tables:
            yield _ConstraintCheck(
                table.name, "foreign_key", fk.column, fk.parent.name, fk.column
            )
    for column, limit in table.limits.items():
        exceeds_limit = (
            f"{constraints.size_of(column, table.columns[column])} > {limit}"
        )
        yield _ConstraintCheck(
            table.name, "width", column, "", only_if(exceeds_limit, "0L")
        )


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count nulls in each required column of the rows flattened from raw documents."""
    result_dfs = []
    for table, flatten in clean.FLATTENERS.items():
        null_counts_df = constraints.count_nulls(
            flatten(raw_df), table.required or MATCH_FACT_REQUIRED_COLUMNS
        )
        result_dfs.append(with_labels(null_counts_df, table_name=table.name))
    return union_all(result_dfs)


def find_key_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return duplicate or null primary and natural key values as the string columns `key_1` and `key_2`."""
    result_dfs = []
    for kind, key_columns in {
        "primary": (table.primary_key,),
        "natural": table.natural_key,
    }.items():
        if key_columns:
            key_1, key_2 = (*key_columns, "NULL")[:2]
            output_columns = aliased_columns(
                key_kind=literal(kind),
                key_1=f"string({key_1})",
                key_2=f"string({key_2})",
            )
            result_dfs.append(
                constraints.broken_keys(df, key_columns).select(
                    *output_columns, "row_count"
                )
            )
    return union_all(result_dfs)


def find_orphan_keys(read_table: ReadTable, tables: Sequence[Table]) -> DataFrame:
    """Return each foreign key value with no parent row as `missing_id`, with its `orphan_rows` count."""
    result_dfs = []
    for table in tables:
        for fk in table.foreign_keys:
            orphans_df = constraints.orphans(
                read_table(table),
                fk.column,
                read_table(fk.parent),
                fk.parent.primary_key,
            )
            result_dfs.append(with_labels(orphans_df, constraint_name=fk.name))
    return union_all(result_dfs)


def find_orphan_ledger_entries(ledger_df: DataFrame) -> DataFrame:
    """Return matches that the ledger records as loaded into the delivery fact but not the match fact."""
    (fk,) = (
        fk for fk in schema.DELIVERY_FACT.foreign_keys if fk.parent is schema.MATCH_FACT
    )
    child_df = get_loaded_match_ids(schema.DELIVERY_FACT, ledger_df)
    parent_df = get_loaded_match_ids(schema.MATCH_FACT, ledger_df)
    return with_labels(
        constraints.orphans(child_df, "match_id", parent_df, "match_id"),
        constraint_name=fk.name,
    )


def count_column_overflows(deliveries_df: DataFrame) -> DataFrame:
    """Count the per-team row totals and delivery strings that exceed their fact column widths."""
    measures = {
        "overs_played": "last_over",
        "bowls_played": "row_count",
        "extra_bowls_played": or_zero("extras"),
        "extra_runs_scored": or_zero("extra_runs"),
        "total_score": f"{or_zero('runs')} + {or_zero('extra_runs')}",
        "wicket_lost": "wickets",
    }
    side_totals_df = deliveries_df.groupBy(*MATCH_LOAD_KEY, "country").agg(
        *aliased_columns(**legacy.ROW_TOTALS)
    )
    limits = {name: schema.SIDE_MEASURES[name] for name in measures}
    overflows_df = constraints.count_oversized_values(
        side_totals_df.select(*aliased_columns(**measures)), limits
    )
    return overflows_df.unionByName(
        constraints.count_oversized_values(deliveries_df, schema.DELIVERY_FACT.limits)
    )


def summarise_load(
    clean_df: DataFrame, rejected_df: DataFrame | None = None
) -> DataFrame:
    """Return one row with a clean table's counts of rows, quarantined rows, matches and matches loaded repeatedly."""
    per_load_df = clean_df.groupBy(*MATCH_LOAD_KEY).count()
    per_match_df = per_load_df.groupBy(MATCH_NUMBER).agg(
        *aliased_columns(row_count="sum(count)", loads="count(*)")
    )
    summary_aggs = aliased_columns(
        row_count=total("row_count"),
        match_count=f"count({MATCH_NUMBER})",
        repeated_matches=count(f"{MATCH_NUMBER} IS NOT NULL AND loads > 1"),
    )
    rejected_count = (
        expr("0L")
        if rejected_df is None
        else rejected_df.selectExpr("count(*)").scalar()
    )
    return per_match_df.agg(*summary_aggs).select(
        "row_count",
        rejected_count.alias("rejected_rows"),
        "match_count",
        "repeated_matches",
    )
